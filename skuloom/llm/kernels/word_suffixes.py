"""Word-level suffix array search for matching test item suffixes against a shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from skuloom.llm.kernels.ragged import (
    run_start_mask,
    segment_ids,
    segment_ids_at,
    split_by_size,
    concat_ranges,
    build_struct_lists,
    find_true_runs,
)
from skuloom.llm.kernels.texts import (
    ALPHANUMERIC,
    Batches,
    iter_overlapping_chunks,
    separate_long_texts,
    slice_batches,
    split_words,
)

_CELLS_PER_STEP = (
    1 << 20
)  # Limits the words or occurrences processed in one vectorized step.


class WordSequence:
    """Texts dictionary-encoded as word indices into ``vocabulary``, with a -1 separator after each text."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, ALPHANUMERIC)
        encoded = words.column().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = np.insert(encoded.indices.to_numpy(), words.offsets[1:], -1)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.n_words = np.diff(words.offsets)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text's row index and its word index within that text."""
        rows = segment_ids_at(positions, self.offsets)
        return rows, positions - self.offsets[rows]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Symbols must be in ``range(len(symbols))`` and the last must be unique."""
    size = len(symbols)
    order = np.arange(size)
    rank = symbols.astype(np.int64)
    tied, prefix_length = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_length, mode="clip")
        by_key = np.argsort(keys)
        order[tied] = suffixes = suffixes[by_key]
        is_group_start = run_start_mask(keys[by_key])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length = 2 * prefix_length
    return order


class Occurrences(NamedTuple):
    """Occurrences of test windows in a shard. Identical windows are deduplicated into one passage.

    ``heads`` indexes the test suffixes whose window matches, and ``head_passages`` holds their passage ids.
    ``slots`` (suffix array indices), ``positions``, ``passages`` and ``widths`` have one entry per occurrence.
    """

    heads: np.ndarray
    head_passages: np.ndarray
    slots: np.ndarray
    positions: np.ndarray
    passages: np.ndarray
    widths: np.ndarray


class ShardSearch:
    """Suffix array search over one shard. ``longest`` holds the longest match length for each of the test ``suffixes``."""

    def __init__(self, texts: pa.Array, test: WordSequence):
        self.shard, self.test = WordSequence(texts), test
        # End each document with a unique sentinel so matches cannot cross document boundaries.
        self._text = self.shard.symbols
        self._text[self.shard.offsets[1:] - 1] = len(self.shard.vocabulary) + np.arange(
            len(texts)
        )
        self._order = build_suffix_array(self._text)
        shard_word_ids = (
            pc.index_in(test.vocabulary, self.shard.vocabulary).fill_null(-1).to_numpy()
        )
        self._query = np.append(shard_word_ids, -1)[test.symbols]

        self.suffixes = np.flatnonzero(self._query >= 0)
        item_rows, item_words = test.locate(self.suffixes)
        lengths = test.n_words[item_rows] - item_words
        self._slots = self._bisect(self.suffixes, lengths, after=False)
        neighbours = (
            self._order.take(self._slots + step, mode="clip") for step in (-1, 0)
        )
        self.longest = np.maximum(
            *(
                self._shared(positions, self.suffixes, lengths)
                for positions in neighbours
            )
        )

    def _shared(
        self, positions: np.ndarray, suffixes: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length in words of each shard position and test suffix, capped at ``limits``."""
        lcp = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        width = 1
        while len(active):
            offsets = lcp[active, None] + np.arange(width)
            shard_symbols = self._text.take(
                positions[active, None] + offsets, mode="clip"
            )
            equal = shard_symbols == self._query.take(
                suffixes[active, None] + offsets, mode="clip"
            )
            all_equal = equal.all(axis=1)
            lcp[active] += np.where(all_equal, width, equal.argmin(axis=1))
            active = active[all_equal & (lcp[active] < limits[active])]
            width = min(2 * width, 1 + _CELLS_PER_STEP // (1 + len(active)))
        return np.minimum(lcp, limits)

    def _bisect(
        self, suffixes: np.ndarray, lengths: np.ndarray, after: bool
    ) -> np.ndarray:
        """Binary search for the lower bound (upper if ``after``) of the first ``lengths`` words of each suffix."""
        low = np.zeros(len(suffixes), np.int64)
        high = np.full(len(suffixes), len(self._order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            starts = suffixes[active]
            positions = self._order[middle]
            lcp = self._shared(positions, starts, lengths[active])
            is_smaller = self._text[positions + lcp] < self._query[starts + lcp]
            go_right = np.where(lcp == lengths[active], after, is_smaller)
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
        return low

    def _bounds(self, suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self._bisect(suffixes, lengths, after) for after in (False, True)]
        )

    def first_positions(self) -> np.ndarray:
        """Return the earliest shard position of each suffix's longest match."""
        return _range_minima(self._order, self._bounds(self.suffixes, self.longest))

    def occurrences(self, window: int) -> Occurrences:
        """Find all occurrences of ``window`` consecutive test words, or of the whole item if it is shorter."""
        min_lengths = np.minimum(
            self.test.n_words[self.test.locate(self.suffixes)[0]], window
        )
        heads = np.flatnonzero(self.longest >= min_lengths)
        ranges = np.column_stack(
            [self._bounds(self.suffixes[heads], min_lengths[heads]), min_lengths[heads]]
        )
        unique_ranges, head_passages = np.unique(ranges, axis=0, return_inverse=True)
        low, high, widths = unique_ranges.T
        slots = concat_ranges(low, high - low)
        passages = segment_ids(high - low)
        return Occurrences(
            heads,
            head_passages.ravel(),
            slots,
            self._order[slots],
            passages,
            widths[passages],
        )

    def longest_by_document(self, hits: Occurrences) -> np.ndarray:
        """Return candidate positions, suffixes and lengths, including the first longest match per document and item.

        Each test suffix is paired once with each document containing its window, regardless of the number
        of occurrences: its longest match is with one of that document's two suffixes adjacent in sort order.
        """
        size = len(self._order)
        n_rows = len(self.shard.n_words)
        rows = self.shard.locate(hits.positions)[0]
        row_slots = np.unique(rows * size + hits.slots)
        postings = np.unique(hits.passages * n_rows + rows)
        start, end = (
            np.searchsorted(postings, (hits.head_passages + step) * n_rows)
            for step in (0, 1)
        )

        matches = [np.empty((3, 0), np.int64)]
        for chunk in split_by_size(end - start, _CELLS_PER_STEP):
            n_docs = end[chunk] - start[chunk]
            head = hits.heads[chunk][segment_ids(n_docs)]
            row = postings[concat_ranges(start[chunk], n_docs)] % n_rows
            suffix, index, length = (
                self.suffixes[head],
                np.searchsorted(row_slots, row * size + self._slots[head]),
                0,
            )
            for neighbour in (
                row_slots.take(index + step, mode="clip") for step in (-1, 0)
            ):
                limit = self.longest[head] * (neighbour // size == row)
                length = np.maximum(
                    length, self._shared(self._order[neighbour % size], suffix, limit)
                )
            is_longest = _is_group_max(
                length, self.test.locate(suffix)[0] * n_rows + row
            )
            suffix = suffix[is_longest]
            length = length[is_longest]
            row_offset = row[is_longest, None] * size
            match_bounds = np.searchsorted(
                row_slots, row_offset + self._bounds(suffix, length)
            )
            matches.append(
                np.stack(
                    [
                        _range_minima(self._order[row_slots % size], match_bounds),
                        suffix,
                        length,
                    ]
                )
            )
        return np.concatenate(matches, axis=1)


def _range_minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the minimum value within each pair of bounds, evaluating duplicate ranges only once."""
    unique_bounds, inverse = np.unique(bounds, axis=0, return_inverse=True)
    return np.array([values[low:high].min() for low, high in unique_bounds], np.int64)[
        inverse.ravel()
    ]


def _is_group_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return whether each value is the maximum of its group."""
    unique_groups, group_ids = np.unique(groups, return_inverse=True)
    group_max = np.zeros(len(unique_groups), values.dtype)
    np.maximum.at(group_max, group_ids, values)
    return values == group_max[group_ids]


def _iter_shard_searches(
    texts: pa.Array, test: WordSequence, shard_bytes: int
) -> Iterator[tuple[ShardSearch, int, int]]:
    """Yield searches covering the texts, each with its first row index and its word offset in that row.

    A text longer than a shard is split into overlapping shards so that every match is fully contained in one.
    """
    short_texts, long_texts = separate_long_texts(texts, shard_bytes)
    yield ShardSearch(short_texts, test), 0, 0
    for row, text in long_texts.items():
        for first_word, chunk in iter_overlapping_chunks(
            text, test.n_words.max(initial=1) - 1, shard_bytes
        ):
            yield ShardSearch(chunk, test), row, first_word


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row and return them in sorted order."""
    stride = ends.max(initial=0) + 1
    start_keys = np.sort(rows * stride + starts)
    end_keys = np.sort(rows * stride + ends)
    is_first = start_keys > np.append(-1, end_keys)[:-1]
    return (
        start_keys[is_first] // stride,
        start_keys[is_first] % stride,
        end_keys[np.roll(is_first, -1)] % stride,
    )


def holds_window(
    texts: pa.Array, items: Broadcast, window: int, shard_bytes: int
) -> pa.Array:
    """Return whether each text contains a window from any test item."""
    _, test = items.value
    hit_masks = [np.empty(0, bool)]
    for batch in slice_batches(pa.table({"text": texts}).to_batches(), shard_bytes):
        is_hit = np.zeros(len(batch), bool)
        for search, first_row, _ in _iter_shard_searches(
            batch["text"], test, shard_bytes
        ):
            is_hit[
                first_row + search.shard.locate(search.occurrences(window).positions)[0]
            ] = True
        hit_masks.append(is_hit)
    return pa.array(np.concatenate(hit_masks))


def report_documents(
    batches: Batches, items: Broadcast, window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word count, matched word spans and longest match per item for each ``(key, text)`` row."""
    item_ids, test = items.value
    for batch in slice_batches(batches, shard_bytes):
        n_words = np.zeros(len(batch), np.int64)
        spans = []
        candidates = []
        for search, first_row, first_word in _iter_shard_searches(
            batch["text"], test, shard_bytes
        ):
            shard, hits = search.shard, search.occurrences(window)
            n_words[first_row : first_row + len(shard.n_words)] = (
                first_word + shard.n_words
            )

            boundaries = hits.positions, hits.positions + hits.widths
            start_counts, end_counts = (
                np.bincount(indices, minlength=len(shard.symbols))
                for indices in boundaries
            )
            starts, ends = find_true_runs(
                np.cumsum(start_counts - end_counts) > 0, shard.offsets
            )
            rows, words = shard.locate(starts)
            spans.append(
                np.stack(
                    [
                        first_row + rows,
                        first_word + words,
                        first_word + words + ends - starts,
                    ]
                )
            )

            positions, suffixes, lengths = search.longest_by_document(hits)
            rows, words = shard.locate(positions)
            candidates.append(
                np.stack(
                    [
                        first_row + rows,
                        first_word + words,
                        *test.locate(suffixes),
                        lengths,
                    ]
                )
            )

        span_rows, starts, ends = _merge_spans(*np.hstack(spans))
        rows, doc_words, item_rows, item_words, lengths = np.hstack(candidates)
        ranked = np.lexsort((item_words, doc_words, -lengths, item_rows, rows))
        best = ranked[run_start_mask(rows[ranked], item_rows[ranked])]
        matches = {
            "item_word": item_words[best],
            "doc_word": doc_words[best],
            "length": lengths[best],
        }
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": n_words,
                "spans": build_struct_lists(
                    span_rows, len(batch), start=starts, end=ends
                ),
                "matches": build_struct_lists(
                    rows[best],
                    len(batch),
                    item_id=item_ids.take(item_rows[best]),
                    **matches,
                ),
            }
        )


def report_suffixes(
    batches: Batches, items: Broadcast, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each test suffix's longest match per shard, unless an earlier shard in the task had a longer one."""
    item_ids, test = items.value
    best_lengths = np.zeros(len(test.symbols), np.int64)
    for batch in slice_batches(batches, shard_bytes):
        batch = batch.sort_by("doc_id", null_placement="at_start")
        for search, first_row, first_word in _iter_shard_searches(
            batch["text"], test, shard_bytes
        ):
            is_candidate = search.longest >= best_lengths[search.suffixes]
            suffixes = search.suffixes[is_candidate]
            best_lengths[suffixes] = search.longest[is_candidate]
            rows, doc_words = search.shard.locate(
                search.first_positions()[is_candidate]
            )
            item_rows, item_words = test.locate(suffixes)
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(item_rows),
                    "item_word": item_words,
                    "length": best_lengths[suffixes],
                    "doc_id": batch["doc_id"].take(first_row + rows),
                    "doc_word": first_word + doc_words,
                }
            )
