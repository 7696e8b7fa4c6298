"""Compare fingerprints by Hamming distance within size-bounded tiles; see ``llm.hamming_join`` for the schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from skuloom.llm.kernels.ragged import (
    run_start_mask,
    segment_ids,
    split_by_size,
    concat_ranges,
)
from skuloom.llm.kernels.texts import Batches

TILE_KEY = ("bucket", "table_no", "low_chunk", "high_chunk")

Rows = dict[str, np.ndarray]
Pairs = tuple[np.ndarray, np.ndarray]

_PAIRS_PER_STEP = 1 << 18
_BLOCK_WASTE = (
    4  # Maximum ratio of pairs compared in a dense block to actual candidate pairs.
)


def _rebatch_by_tile(batches: Batches) -> Iterator[Rows]:
    """Regroup batches that are sorted by tile so that no tile spans two batches."""
    pending: Rows = {}
    for batch in filter(len, batches):
        rows = {name: batch[name].to_numpy() for name in batch.column_names}
        rows = (
            {name: np.concatenate([pending[name], rows[name]]) for name in rows}
            if pending
            else rows
        )
        last_tile_start = np.flatnonzero(
            run_start_mask(*(rows[name] for name in TILE_KEY))
        )[-1]
        yield {name: values[:last_tile_start] for name, values in rows.items()}
        pending = {name: values[last_tile_start:] for name, values in rows.items()}
    if pending:
        yield pending


def _run_ends(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        np.cumsum(is_run_start)
    ]


def _pairs_within_radius(
    points: np.ndarray,
    row_slice: slice,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Pairs:
    """Pair each row in ``row_slice`` with its candidates in ``[starts, ends)`` whose points are within the radius."""
    n_candidates = ends - starts
    low = starts.min()
    high = ends.max()
    if not 0 < len(starts) * (high - low) <= _BLOCK_WASTE * n_candidates.sum():
        left = segment_ids(n_candidates) + row_slice.start
        right = concat_ranges(starts, n_candidates)
        matches = np.bitwise_count(points[left] ^ points[right]) <= radius
        return left[matches], right[matches]

    # Compare rows that share most of their candidates as one dense block, without materializing the pairs.
    matches = np.flatnonzero(
        np.bitwise_count(points[row_slice, None] ^ points[low:high]) <= radius
    )
    row = matches // (high - low)
    right = matches % (high - low) + low
    is_candidate = (starts[row] <= right) & (right < ends[row])
    return row[is_candidate] + row_slice.start, right[is_candidate]


def _find_near_pairs(rows: Rows, masks: Sequence[int], radius: int) -> Iterator[Pairs]:
    """Yield row indices of pairs within the radius; with ``masks``, only in the first table where each pair collides."""
    points = rows["point"].view(np.uint64)
    fingerprints = rows["fingerprint"].view(np.uint64)
    is_tile_start = run_start_mask(*(rows[name] for name in TILE_KEY))
    next_chunk_start = _run_ends(is_tile_start | run_start_mask(rows["chunk"]))
    first_candidate = np.where(
        rows["low_chunk"] == rows["high_chunk"],
        np.arange(len(points)) + 1,
        next_chunk_start,
    )
    tile_end = _run_ends(is_tile_start)

    for row_slice in split_by_size(tile_end - first_candidate, _PAIRS_PER_STEP):
        left, right = _pairs_within_radius(
            points, row_slice, first_candidate[row_slice], tile_end[row_slice], radius
        )
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        left = left[within_radius]
        right = right[within_radius]
        diff_bits = points[left] ^ points[right]
        table_no = rows["table_no"][left]
        is_new = np.ones(len(left), bool)
        for earlier_table_no, mask in enumerate(masks[: table_no.max(initial=0)]):
            is_new &= (table_no <= earlier_table_no) | (
                diff_bits & np.uint64(mask) != 0
            )
        yield left[is_new], right[is_new]


def list_pairs(
    batches: Batches, masks: Sequence[int], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(fingerprint, other)`` for each pair within the radius, with the smaller fingerprint first."""
    for rows in _rebatch_by_tile(batches):
        for pairs in _find_near_pairs(rows, masks, radius):
            left, right = (rows["fingerprint"][indices] for indices in pairs)
            yield pa.record_batch(
                {
                    "fingerprint": np.minimum(left, right),
                    "other": np.maximum(left, right),
                }
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair, compressing paths so that every node points to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def summarize_links(
    batches: Batches, masks: Sequence[int], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(fingerprint, root, n_links)`` instead of pairs, preserving connected components in linear space.

    ``root`` is the smallest fingerprint reachable within the batch, and ``n_links`` is the total
    document count of the fingerprint's neighbours in that batch.
    """
    for rows in _rebatch_by_tile(batches):
        fingerprints, nodes = np.unique(rows["fingerprint"], return_inverse=True)
        roots = np.arange(len(fingerprints))
        n_links = np.zeros(len(fingerprints), np.int64)
        for left, right in _find_near_pairs(rows, masks, radius):
            _union_sets(roots, nodes[left], nodes[right])
            np.add.at(n_links, nodes[left], rows["n_documents"][right])
            np.add.at(n_links, nodes[right], rows["n_documents"][left])
        links = pa.record_batch(
            {
                "fingerprint": fingerprints,
                "root": fingerprints[roots],
                "n_links": n_links,
            }
        )
        yield links.filter(n_links > 0)
