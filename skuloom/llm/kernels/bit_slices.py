"""Find words at edit distance 1 using a bitmap index on position and letter.

Rows are grouped into blocks whose words match outside a window of ``width`` positions. The shorter
words in a block are indexed with one bit each. Every word then probes the index with the letters in
its ``window``. A word that is one letter longer has one ``extra`` letter in its window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skuloom.llm.kernels.ragged import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    split_by_size,
    concat_ranges,
)
from skuloom.llm.kernels.texts import Batches, as_bytes

_LETTERS_PER_INDEX = 1 << 15
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def _letter_matrix(windows: pa.Array, width: int) -> np.ndarray:
    """Return a matrix whose row ``p`` holds each window's dense letter id at position ``p``; 0 is padding."""
    code_points = np.frombuffer(
        as_bytes(windows)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(windows).to_numpy()
    matrix = np.zeros((len(windows), width + 1), np.int64)
    matrix[np.arange(width + 1) < lengths[:, None]] = np.cumsum(
        np.bincount(code_points) > 0
    )[code_points]
    return np.ascontiguousarray(matrix.T)


def build_position_index(letters: np.ndarray, n_letters: int) -> np.ndarray:
    """Build ``index[position, letter]``, the bitset of words with that letter at that position, in 64-bit lanes."""
    width, n_words = letters.shape
    index = np.zeros((width, n_letters, -(-n_words // 64)), np.uint64)
    word_ids = np.arange(n_words)
    flat_indices = (np.arange(width)[:, None] * n_letters + letters) * index.shape[
        2
    ] + (word_ids >> 6)
    np.add.at(
        index.reshape(-1),
        flat_indices.ravel(),
        np.tile(_LOW_BIT_MASKS[word_ids & 63] + np.uint64(1), width),
    )
    return index


def _find_set_bits(lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lane index and bit position of every set bit."""
    lane_indices = [np.empty(0, np.int64)]
    bit_positions = [np.empty(0, np.int64)]
    active = np.flatnonzero(lanes)
    lanes = lanes[active]
    while len(active):
        decremented = lanes - np.uint64(1)
        lane_indices.append(active)
        bit_positions.append(np.bitwise_count(decremented & ~lanes))
        lanes &= decremented
        active = active[lanes != 0]
        lanes = lanes[lanes != 0]
    return np.concatenate(lane_indices), np.concatenate(bit_positions)


def find_one_edit_matches(
    index: np.ndarray,
    probes: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    extra: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(probe, indexed word)`` pairs at edit distance 1, within each probe's word range ``[start, end)``.

    Two bitsets are updated together, 64 words per operation: the words that match exactly so far, and
    those that match with one edit. After skipping its extra letter, a probe is read one position ahead.
    """
    n_lanes = np.where(end > start, ((end - 1) >> 6) - (start >> 6) + 1, 0)
    probe = segment_ids(n_lanes)
    lane = concat_ranges(start >> 6, n_lanes)
    exact = (
        _LOW_BIT_MASKS[(end[probe] - 64 * lane).clip(0, 64)]
        & ~_LOW_BIT_MASKS[(start[probe] - 64 * lane).clip(0, 64)]
    )
    one_edit = np.zeros_like(exact)
    for position, bitsets in enumerate(index):
        letter_matches = bitsets[probes[position][probe], lane]
        if extra:
            one_edit = (one_edit | exact) & bitsets[probes[position + 1][probe], lane]
        else:
            one_edit = (one_edit & letter_matches) | exact
        exact &= letter_matches
    # Exclude exact matches: each is the probe itself, or first differs after the window and belongs to another block.
    hits, bit_positions = _find_set_bits(one_edit & ~exact)
    return probe[hits], 64 * lane[hits] + bit_positions


def _find_near_pairs(
    rows: pa.RecordBatch, block_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs at edit distance 1, in both directions, within complete blocks of equal width numbered from 0."""
    letters = _letter_matrix(rows["window"], rows["width"][0].as_py())
    is_longer = rows["extra"].to_numpy() > 0
    shorter = np.flatnonzero(~is_longer)
    longer = np.flatnonzero(is_longer)
    index = build_position_index(letters[:-1, shorter], letters.max() + 1)
    bounds = lengths_to_offsets(
        np.bincount(block_ids[shorter], minlength=block_ids[-1] + 1)
    )

    def find_matches(
        probe_rows: np.ndarray, extra: int
    ) -> tuple[np.ndarray, np.ndarray]:
        blocks = block_ids[probe_rows]
        probe, word = find_one_edit_matches(
            index, letters[:, probe_rows], bounds[blocks], bounds[blocks + 1], extra
        )
        return probe_rows[probe], shorter[word]

    (subst_source, subst_target), (long, short) = find_matches(
        shorter, 0
    ), find_matches(longer, 1)
    return np.concatenate([subst_source, long, short]), np.concatenate(
        [subst_target, short, long]
    )


def _summarize_pairs(
    rows: pa.RecordBatch, words: np.ndarray, neighbours: np.ndarray, min_ratio: float
) -> pa.RecordBatch:
    """Return each matched word's neighbour count, and its most frequent neighbour if that meets ``min_ratio``."""
    by_frequency = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(rows), len(rows) - 1)
    np.minimum.at(best_rank, words, np.argsort(by_frequency)[neighbours])
    n_near = np.bincount(words, minlength=len(rows))
    counts = rows["n"].to_numpy()
    matched = np.flatnonzero(n_near)
    best = by_frequency[best_rank[matched]]
    form = pa.array(best, mask=counts[best] < min_ratio * counts[matched])
    columns = (
        rows["word"].take(matched),
        counts[matched],
        n_near[matched],
        rows["word"].take(form),
        rows["n"].take(form),
    )
    return pa.record_batch(list(columns), ["word", "n", "n_near", "form", "form_n"])


def _rebatch_by_block(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``block`` so that no block is split. Yield each batch with its block offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            run_start_mask(rows["block"].dictionary_encode().indices.to_numpy())
        )
        pending = [rows[starts[-1] :]]
        yield rows[: starts[-1]], starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def summarize_neighbours(
    batches: Batches, min_ratio: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``(word, n, n_near, form, form_n)`` for each word and each block in which it has neighbours."""
    for batch, offsets in _rebatch_by_block(batches):
        starts, sizes = offsets[:-1], np.diff(offsets)
        widths = batch["width"].to_numpy()[starts]
        n_longer = np.diff(lengths_to_offsets(batch["extra"].to_numpy())[offsets])
        has_candidates = (sizes > 1) & (sizes > n_longer)
        for width in np.unique(widths[has_candidates]):
            same_width_blocks = np.flatnonzero(has_candidates & (widths == width))
            for chunk in split_by_size(
                sizes[same_width_blocks] * (width + 1), _LETTERS_PER_INDEX
            ):
                blocks = same_width_blocks[chunk]
                rows = batch.drop_columns("block").take(
                    concat_ranges(starts[blocks], sizes[blocks])
                )
                yield _summarize_pairs(
                    rows, *_find_near_pairs(rows, segment_ids(sizes[blocks])), min_ratio
                )
