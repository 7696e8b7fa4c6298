"""Depth-limited two-stage suffix sorting, based on Itoh and Tanaka (1999)."""

from __future__ import annotations

import numpy as np

from skuloom.llm.kernels.ragged import run_start_mask, lengths_to_offsets, concat_ranges

_BYTE_WEIGHTS = np.uint64(256) ** np.arange(8, dtype=np.uint64)


def uint64_sort_keys(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return an 8-byte big-endian sort key for every position, plus ``padding`` positions past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


def is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return whether each suffix sorts before the next one, based on the first differing byte."""
    run_starts = np.flatnonzero(run_start_mask(data))
    is_ascending = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_ascending, np.diff(run_starts, append=len(data)))


def _radix_sort_suffixes(
    sort_keys: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Stable-sort suffixes eight bytes at a time, refining only the ties on each pass."""
    suffixes, tied = suffixes.copy(), np.arange(len(suffixes))
    is_group_start = tied == 0
    for offset in range(0, depth, 8):
        keys = sort_keys[suffixes[tied] + offset]
        if len(
            inversions := np.flatnonzero((keys[1:] < keys[:-1]) & ~is_group_start[1:])
        ):
            groups = np.cumsum(is_group_start)
            unsorted = np.flatnonzero(np.isin(groups, groups[inversions], kind="table"))
            by_key = unsorted[np.lexsort((keys[unsorted], groups[unsorted]))]
            keys[unsorted], suffixes[tied[unsorted]] = (
                keys[by_key],
                suffixes[tied[by_key]],
            )
        is_group_start |= run_start_mask(keys)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        is_group_start = is_group_start[still_tied]
    return suffixes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of non-empty ``data``, sorted by their first ``depth`` bytes.

    Stage one sorts only the S-type suffixes (smaller than their successors) and places them at the
    tail of their first byte's bucket. Stage two scans the buckets in order and induces the L-type
    suffixes (larger than their successors): each goes to its bucket's head when its successor is scanned.
    """
    is_s_type = is_smaller_than_successor(data)
    s_type = _radix_sort_suffixes(
        uint64_sort_keys(data, depth), np.flatnonzero(is_s_type)[::-1], depth
    )
    buckets = lengths_to_offsets(np.bincount(data, minlength=256))
    n_s_type = np.bincount(data[s_type], minlength=256)
    tails = buckets[1:] - n_s_type
    order = np.empty(len(data), np.int64)
    heads = buckets[:-1].copy()
    order[concat_ranges(tails, n_s_type)] = s_type

    def induce(suffixes: np.ndarray) -> None:
        l_type = suffixes[suffixes > 0] - 1
        l_type = l_type[~is_s_type[l_type]]
        first_bytes = data[l_type]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(heads, counts)] = l_type[
            np.argsort(first_bytes, kind="stable")
        ]
        np.add(heads, counts, out=heads)

    induce(np.array([len(data)]))  # The empty suffix sorts before all buckets.
    for byte in np.flatnonzero(np.diff(buckets)):
        # Runs of a repeated byte append to the bucket being scanned, so loop until it stops growing.
        cursor = buckets[byte]
        while cursor < heads[byte]:
            pending = order[cursor : heads[byte]]
            cursor = heads[byte]
            induce(pending)
        induce(order[tails[byte] : buckets[byte + 1]])
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor in ``order``, capped at ``depth``."""
    sort_keys = uint64_sort_keys(data, depth)
    lcp = np.zeros(len(order), np.int64)
    ranks = np.arange(1, len(order))
    previous = order[:-1]
    current = order[1:]
    for offset in range(0, depth, 8):
        difference = sort_keys[previous + offset] ^ sort_keys[current + offset]
        equal = difference == 0
        lcp[ranks[~equal]] = (
            offset + 8 - np.searchsorted(_BYTE_WEIGHTS, difference[~equal], "right")
        )
        ranks = ranks[equal]
        previous = previous[equal]
        current = current[equal]
    lcp[ranks] = depth
    return np.minimum(
        lcp, np.minimum(len(data) - np.maximum(order, np.roll(order, 1)), depth)
    )
