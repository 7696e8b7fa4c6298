"""Split texts into anchored fragments and find the repeated windows in a shard of fragments.

A window's anchor is its minimizer: the smallest hash of its substrings of a given length. Equal windows
therefore have equal anchors. A fragment is a run of consecutive windows with the same anchor. Pieces and
fragments are ``(key, start, text)`` rows holding a byte range of a document and its start offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skuloom.llm.kernels.ragged import (
    run_start_mask,
    segment_ids,
    segment_ids_at,
    concat_ranges,
    find_true_runs,
)
from skuloom.llm.kernels.texts import Batches, as_bytes, slice_batches
from skuloom.llm.kernels.two_stage import (
    build_lcp_array,
    uint64_sort_keys,
    build_suffix_array,
)

_SLICE_BYTES = 1 << 17
_PART_BYTES = 8 * _SLICE_BYTES
_MAX_WINDOWS = (
    1024  # Only periodic text has the same anchor for this many consecutive windows.
)
_MULTIPLIER = np.uint64(
    0x9E3779B97F4A7C15
)  # 2**64 divided by the golden ratio, as in multiplicative hashing.


class Fragments(NamedTuple):
    """The fragments of a batch of texts, in order. ``recurs`` flags those that contain their anchor more than once."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _doubling_shifts(span: int, wanted: int) -> Iterator[int]:
    """Yield the shifts that grow a range from ``span`` to ``wanted`` items by repeated doubling."""
    while span < wanted:
        yield min(span, wanted - span)
        span *= 2


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = (uint64_sort_keys(data) >> np.uint64(64 - 8 * width)) * _MULTIPLIER
    for shift in _doubling_shifts(width, length):
        hashes = (
            (hashes[:-shift] ^ hashes[:-shift] >> 29) + hashes[shift:]
        ) * _MULTIPLIER
    return hashes[: max(len(data) - length + 1, 0)]


def cut(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Fragments:
    """Split texts so that each window belongs to exactly one fragment."""
    anchors = hashes = _substring_hashes(data, anchor_bytes)
    for shift in _doubling_shifts(1, window - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])

    after_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(run_start_mask(anchors)), offsets, after_last_window]
        )
    )
    rows = segment_ids_at(boundaries[:-1], offsets)
    n_fragments = np.where(
        boundaries[:-1] < after_last_window[rows],
        -(-np.diff(boundaries) // _MAX_WINDOWS),
        0,
    )
    run_ids = segment_ids(n_fragments)
    starts = boundaries[run_ids] + _MAX_WINDOWS * concat_ranges(
        0 * n_fragments, n_fragments
    )
    ends = np.minimum(starts + _MAX_WINDOWS, boundaries[run_ids + 1])

    # If the anchor slides out of the window and the next window has the same anchor, it must occur again.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    recurs = np.searchsorted(anchor_exits, ends - 1) > np.searchsorted(
        anchor_exits, starts
    )
    return Fragments(
        rows[run_ids],
        starts,
        ends - starts + window - 1,
        anchors[starts].view(np.int64),
        recurs,
    )


def _iter_fragment_chunks(
    batches: Batches, window: int, anchor_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Fragments]]:
    """Yield batch slices with their bytes, offsets and fragments, for a bounded number of windows at a time.

    Only the last text in a slice can be long. Its chunk boundaries are relative to its own start, so it
    is split the same way regardless of the other rows in the slice.
    """
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = as_bytes(batch["text"])
        boundaries = range(
            offsets[-2] + _PART_BYTES, len(data) - window + 1, _PART_BYTES
        )
        for start, boundary in pairwise([0, *boundaries, len(data)]):
            end = min(boundary + window - 1, len(data))
            fragments = cut(
                data[start:end], offsets.clip(start, end) - start, window, anchor_bytes
            )
            yield batch, data, offsets, fragments._replace(
                starts=fragments.starts + start
            )


def list_anchors(
    batches: Batches, window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(anchor, piece_id, position, n_bytes, recurs)`` for each fragment, without its bytes."""
    for batch, _, offsets, fragments in _iter_fragment_chunks(
        batches, window, anchor_bytes
    ):
        yield pa.record_batch(
            {
                "anchor": fragments.anchors,
                "piece_id": batch["piece_id"].take(fragments.rows),
                "position": (fragments.starts - offsets[fragments.rows]).astype(
                    np.int32
                ),
                "n_bytes": fragments.sizes.astype(np.int32),
                "recurs": fragments.recurs,
            }
        )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    buffer = data.data
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([buffer[start:end].tobytes() for start, end in bounds], pa.binary())


def extract_fragments(
    batches: Batches, window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(key, start, text, anchor)`` for the fragments at each piece's ``wanted`` positions."""
    for batch, data, offsets, fragments in _iter_fragment_chunks(
        batches, window, anchor_bytes
    ):
        n_requested = pc.list_value_length(batch["wanted"]).to_numpy()
        is_requested = np.isin(
            fragments.starts,
            batch["wanted"].flatten().to_numpy() + np.repeat(offsets[:-1], n_requested),
        )
        rows = fragments.rows[is_requested]
        starts = fragments.starts[is_requested]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": batch["start"].to_numpy()[rows] + starts - offsets[rows],
                "text": _extract_substrings(
                    data, starts, fragments.sizes[is_requested]
                ),
                "anchor": fragments.anchors[is_requested],
            }
        )


def _flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, window: int
) -> np.ndarray:
    """Return two flags per byte: whether the window starting there is repeated, and whether it is the first occurrence."""
    suffixes = build_suffix_array(data, window)
    group_ids = np.cumsum(build_lcp_array(data, suffixes, window) < window)

    # Exclude windows that cross a fragment boundary, since they do not come from any document.
    weights = np.repeat(counts, np.diff(offsets))
    weights[
        concat_ranges(offsets[1:] - window + 1, np.full(len(counts), window - 1))
    ] = 0
    is_valid = weights[suffixes] > 0
    suffixes = suffixes[is_valid]
    group_starts = np.flatnonzero(run_start_mask(group_ids[is_valid]))

    is_repeated, is_first = flags = np.zeros((2, len(data)), bool)
    is_repeated[suffixes] = np.repeat(
        np.add.reduceat(weights[suffixes], group_starts) > 1,
        np.diff(group_starts, append=len(suffixes)),
    )
    is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    return flags


def search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the ranges covered by repeated windows as ``(key, start, end, text)`` rows with a null ``text``.

    Fragments with a salted anchor may have matches in other shards. For these, one occurrence of each
    window is also forwarded, as pieces with ``text`` populated.
    """
    encoded = shard["text"].combine_chunks().dictionary_encode()
    (data, offsets), text_ids = as_bytes(encoded.dictionary), encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(text_ids, return_index=True, return_counts=True)
    is_repeated, is_first = _flag_repeated_windows(data, offsets, counts, window)

    def to_document_ranges(
        rows: np.ndarray, buffer_starts: np.ndarray, sizes: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        starts = (
            shard["start"].to_numpy()[rows] + buffer_starts - offsets[text_ids[rows]]
        )
        return pa.table(
            {
                "key": shard["key"].take(rows),
                "start": starts,
                "end": starts + sizes,
                "text": texts,
            }
        )

    run_starts, run_ends = find_true_runs(is_repeated, offsets)
    run_offsets = np.searchsorted(run_starts, offsets)
    n_runs = np.diff(run_offsets)[text_ids]
    run_ids = concat_ranges(run_offsets[text_ids], n_runs)
    sizes = run_ends[run_ids] - run_starts[run_ids] + window - 1
    repeated_ranges = to_document_ranges(
        segment_ids(n_runs),
        run_starts[run_ids],
        sizes,
        pa.nulls(len(run_ids), pa.binary()),
    )

    is_salted = shard["salted"].to_numpy()[first_rows]
    run_starts, run_ends = find_true_runs(
        is_first & np.repeat(is_salted, np.diff(offsets)), offsets
    )
    sizes = run_ends - run_starts + window - 1
    forwarded_pieces = to_document_ranges(
        first_rows[segment_ids_at(run_starts, offsets)],
        run_starts,
        sizes,
        _extract_substrings(data, run_starts, sizes),
    )
    return pa.concat_tables([repeated_ranges, forwarded_pieces]).combine_chunks()
