"""Helpers for ragged arrays stored as flat values and offsets; segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_ids_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the segment ids of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is within ``target_size``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at segment boundaries."""
    before = np.concatenate([[False], mask])
    after = np.concatenate([mask, [False]])
    is_boundary = ~(before & after)
    is_boundary[offsets] = True
    return np.flatnonzero(after & is_boundary), np.flatnonzero(before & is_boundary)


def build_struct_lists(
    row_ids: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``n_rows`` lists of structs. ``row_ids`` gives each struct's row and must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32), structs
    )
