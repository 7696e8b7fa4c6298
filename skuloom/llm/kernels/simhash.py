"""Charikar's SimHash: 64-bit fingerprints computed by a per-bit majority vote over a text's feature hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from skuloom.llm.kernels.ragged import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from skuloom.llm.kernels.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    Words,
    iter_overlapping_chunks,
    mix64,
    separate_long_texts,
    slice_batches,
    split_words,
)

SEED = 42  # Matches Spark's xxhash64 seed, so SQL can compute the same hashes.

_PART_BYTES = 1 << 19
_SPACE = re.compile(rb"\s")
_MAX_TERM_BYTES = 31
_HASH_BOUNDARIES = np.arange(1, 64, dtype=np.uint64) << 58
_SIGNED_BITS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def _hash_features(features: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, features, repeat(SEED)), np.uint64)


def _signed_bit_sums(
    hashes: np.ndarray,
    row_ids: np.ndarray,
    n_rows: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Sum hash weights per row and bit position, adding where the bit is set and subtracting where it is not.

    Weights are integers, so the sums are exact and independent of summation order.
    """
    bin_offsets = row_ids * 256
    sums_per_byte = [
        np.bincount(bin_offsets + byte, weights, 256 * n_rows).reshape(n_rows, 256)
        @ _SIGNED_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.hstack(sums_per_byte)


def _to_fingerprints(bit_sums: np.ndarray) -> np.ndarray:
    return np.packbits(bit_sums > 0, axis=1, bitorder="little").view("<i8").ravel()


def _shingle_bit_sums(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, NOT_SPACE)
    normalized = np.insert(words.letters, np.cumsum(words.lengths), ord(" ")).tobytes()
    word_starts = lengths_to_offsets(words.lengths + 1)
    n_words = np.diff(words.offsets)

    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    row_ids = segment_ids(n_shingles)
    bounds = zip(
        word_starts[first_words].tolist(),
        (word_starts[first_words + widths[row_ids]] - 1).tolist(),
    )
    return _signed_bit_sums(
        _hash_features([normalized[start:end] for start, end in bounds]),
        row_ids,
        len(texts),
    )


def _iter_shingle_chunks(text: memoryview, shingle_words: int) -> Iterator[bytes]:
    """Yield overlapping chunks of words so that each shingle falls in exactly one chunk."""
    words, start, has_shingle = [], 0, False
    while start < len(text):
        separator = _SPACE.search(text, start + _PART_BYTES)
        end = separator.end() if separator else len(text)
        words = words + bytes(text[start:end]).split()
        start = end
        if len(words) >= shingle_words:
            yield b" ".join(words)
            words = words[len(words) - shingle_words + 1 :]
            has_shingle = True
    if not has_shingle:
        yield b" ".join(words)


def of_shingles(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute SimHash fingerprints from equally weighted, space-joined shingles of ``shingle_words`` words.

    A text with fewer words is treated as a single shingle.
    """
    short_texts, long_texts = separate_long_texts(texts, _PART_BYTES)
    bit_sums = _shingle_bit_sums(short_texts, shingle_words)
    for row, text in long_texts.items():
        for chunk in _iter_shingle_chunks(text, shingle_words):
            bit_sums[row] += _shingle_bit_sums(pa.array([chunk]), shingle_words)[0]
    return _to_fingerprints(bit_sums)


def _hash_terms(words: Words) -> np.ndarray:
    """Return interleaved hashes of the unigram and bigram starting at each word."""
    encoded = words.column().dictionary_encode()
    hashes = _hash_features(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]

    # The last word of a text gets a bigram with no second word, so every word yields exactly two terms.
    has_next = np.roll(~run_start_mask(segment_ids(np.diff(words.offsets))), -1)
    bigrams = mix64(hashes) + np.roll(hashes, -1) * has_next
    lengths = np.column_stack(
        [words.lengths, words.lengths + np.roll(words.lengths, -1) * has_next]
    )

    # Pack each term's length into the low bits so it is preserved when terms are sorted for counting.
    return (
        np.column_stack([hashes, bigrams]) << 5
        | np.minimum(lengths, _MAX_TERM_BYTES).astype(np.uint64)
    ).ravel()


def _weighted_bit_sums(
    terms: np.ndarray, counts: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    return _signed_bit_sums(
        mix64(terms),
        row_ids,
        n_rows,
        np.rint(16 * np.sqrt(counts)) * (terms & _MAX_TERM_BYTES),
    )


def _term_bit_sums(texts: pa.Array) -> np.ndarray:
    words = split_words(texts, ALPHANUMERIC)
    terms = _hash_terms(words)
    row_ids = segment_ids(2 * np.diff(words.offsets))
    for row_terms in np.split(terms, 2 * words.offsets[1:-1]):
        row_terms.sort()
    starts = np.flatnonzero(run_start_mask(terms, row_ids))
    return _weighted_bit_sums(
        terms[starts], np.diff(starts, append=len(terms)), row_ids[starts], len(texts)
    )


def _chunked_term_bit_sums(text: memoryview) -> np.ndarray:
    """Compute ``_term_bit_sums`` for one long text in chunks.

    To limit memory, only each chunk's distinct terms are stored, and counts are merged one hash range at a time.
    """

    def count_by_hash_range(terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        distinct, counts = np.unique(terms, return_counts=True)
        split_points = np.searchsorted(distinct, _HASH_BOUNDARIES)
        return list(
            zip(
                np.split(distinct, split_points),
                np.split(counts.astype(np.int32), split_points),
            )
        )

    partial_counts = []
    for _, chunk in iter_overlapping_chunks(text, 1, _PART_BYTES):
        # Defer the last word to the next chunk, which has the second word of its bigram.
        terms = _hash_terms(split_words(chunk, ALPHANUMERIC))
        partial_counts.append(count_by_hash_range(terms[:-2]))
    partial_counts.append(count_by_hash_range(terms[-2:]))

    bit_sums = np.zeros(64)
    for range_counts in zip(*partial_counts):
        terms, counts = map(np.concatenate, zip(*range_counts))
        distinct, inverse = np.unique(terms, return_inverse=True)
        bit_sums += _weighted_bit_sums(
            distinct, np.bincount(inverse, counts), np.zeros(len(distinct), np.int64), 1
        )[0]
    return bit_sums


def of_weighted_terms(texts: pa.Array) -> np.ndarray:
    """Compute SimHash fingerprints from distinct unigrams and bigrams, weighted by ``length * sqrt(count)``."""
    short_texts, long_texts = separate_long_texts(texts, _PART_BYTES)
    bit_sums = _term_bit_sums(short_texts)
    for row, text in long_texts.items():
        bit_sums[row] = _chunked_term_bit_sums(text)
    return _to_fingerprints(bit_sums)


def make_sliced_udf(
    fingerprint: Callable[[pa.Array], np.ndarray],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a fingerprint function as an Arrow UDF that processes its input in size-bounded slices."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = [
            fingerprint(batch["text"])
            for batch in slice_batches(pa.table({"text": texts}).to_batches())
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return compute_fingerprints
