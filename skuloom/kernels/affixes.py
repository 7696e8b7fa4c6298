"""Compute rolling hashes of all prefixes and suffixes of each text in linear time.

Each character is hashed with its offset from the start of the text (for prefixes) or the end (for suffixes).
An affix hash is the sum of those values, so cumulative sums produce all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel code point for a gap between characters or a position beyond either end of a text.
NOTHING = -1

_CUTS_PER_BATCH = 1 << 17

Batches = Iterable[pa.RecordBatch]


class _Splits(NamedTuple):
    """Every split position (``place``) in each text, with the code points and hashes on both sides."""

    row: np.ndarray
    place: np.ndarray
    previous: np.ndarray
    following: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray


def _hash_pairs(offsets: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Hash each (offset, code point) pair with the SplitMix64 finalizer."""
    values = ((offsets << 22) + code_points + 2).view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> 31)).view(np.int64)


def _compute_splits(texts: list[str]) -> _Splits:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    row = np.repeat(np.arange(len(texts)), sizes)
    last = np.cumsum(sizes) - 1
    following = np.frombuffer(
        ("\0".join(texts) + "\0").encode("utf-32-le"), np.int32
    ).copy()
    following[last] = NOTHING
    indices = np.arange(len(row))
    first = last - sizes + 1
    prefix_terms, suffix_terms = (
        _hash_pairs(indices - origin[row], following) for origin in (first, last)
    )
    prefix_sums, suffix_sums = (
        np.cumsum(terms) - terms for terms in (prefix_terms, suffix_terms)
    )
    pos = (indices - first[row]).astype(np.int32)
    return _Splits(
        row,
        pos,
        np.roll(following, 1),
        following,
        prefix_sums - prefix_sums[first][row],
        suffix_sums[last][row] - suffix_sums,
    )


def _iter_batch_splits(batches: Batches) -> Iterator[tuple[pa.RecordBatch, _Splits]]:
    """Slice batches to bound the character count of ``text``, and yield each slice with its splits."""
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(pc.utf8_length(batch["text"]).to_numpy() + 1, dtype=np.int64)
            // _CUTS_PER_BATCH
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(batch)]
        ):
            yield batch[start:end], _compute_splits(
                batch["text"][start:end].to_pylist()
            )


def wildcard_patterns(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For ``(id, text)`` rows, emit a ``pattern`` hash for every single-wildcard insertion and substitution.

    ``place`` is the wildcard's offset, ``previous`` the preceding character and ``letter`` the replaced one.
    """
    for batch, splits in _iter_batch_splits(batches):
        gap_idx = np.arange(len(splits.row))
        char_idx = np.flatnonzero(splits.following != NOTHING)
        for idx, width, letter in (
            (gap_idx, 0, np.full_like(splits.place, NOTHING)),
            (char_idx, 1, splits.following),
        ):
            yield pa.record_batch(
                {
                    "id": batch["id"].take(splits.row[idx]),
                    "pattern": splits.prefix[idx] + splits.suffix[idx + width],
                    "place": splits.place[idx],
                    "previous": splits.previous[idx],
                    "letter": letter[idx],
                }
            )


def continuations(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For ``(id, group, text)`` rows, emit an ``affix`` hash combining the group with each prefix and suffix.

    ``place`` is the split offset, and ``letter`` is the character after the prefix or before the suffix.
    """
    for batch, splits in _iter_batch_splits(batches):
        group = batch["group"].to_numpy()[splits.row]
        sides = (False, splits.prefix + group, splits.following), (
            True,
            splits.suffix + ~group,
            splits.previous,
        )
        for is_suffix, affix, letter in sides:
            yield pa.record_batch(
                {
                    "id": batch["id"].take(splits.row),
                    "affix": affix,
                    "is_suffix": pa.repeat(is_suffix, len(affix)),
                    "place": splits.place,
                    "letter": letter,
                }
            )
