"""Count hashed character n-grams by language and score them in sparse batches."""

from __future__ import annotations

import codecs
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from skuloom.llm.kernels.ragged import run_start_mask, segment_ids
from skuloom.llm.kernels.texts import Batches, separate_long_texts, slice_batches

_SLICE_BYTES = 1 << 18
_MULTIPLIER = np.uint32(
    0x9E3779B1
)  # 2**32 divided by the golden ratio, as in multiplicative hashing.
_SPACE = ord(" ")


def _pad_texts(texts: pa.Array) -> list[str]:
    return [f" {text or ''} " for text in texts.to_pylist()]


def _normalize_code_points(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse everything between words into a single space.

    Return the code points, their row indices, and a mask of the rows that contain a letter.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    rows = segment_ids(list(map(len, texts))).astype(np.uint32)

    code_counts = np.bincount(codes)
    lowercase_map = np.full(len(code_counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(code_counts), bool)
    for code in np.flatnonzero(code_counts).tolist():
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            lowercase_map[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )

    letters = lowercase_map[codes]
    is_row_start = run_start_mask(rows)
    keep_mask = (letters != _SPACE) | run_start_mask(letters) | is_row_start
    return (
        letters[keep_mask],
        rows[keep_mask],
        np.logical_or.reduceat(is_letter[codes], np.flatnonzero(is_row_start)),
    )


def _hash_ngrams(
    letters: np.ndarray, rows: np.ndarray, labels: np.ndarray, max_order: int, bits: int
) -> np.ndarray:
    """Return ``label << bits | bucket`` for every n-gram that does not cross a row boundary."""
    dtype = np.promote_types(np.uint32, np.min_scalar_type(int(labels.max()) << bits))
    label_bits = (labels.astype(dtype) << bits)[rows]
    hashes = np.ones(len(letters) + 1, np.uint32)
    cells = []
    for offset in range(min(max_order, len(letters))):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ letters[offset:]) * _MULTIPLIER
        cells.append(
            (label_bits[offset:] | hashes >> (32 - bits))[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
    return np.concatenate(cells) if cells else label_bits


def _count_in_chunks(
    text: memoryview, max_order: int, bits: int
) -> tuple[np.ndarray, bool]:
    """Return the n-gram count per bucket for one long text, and whether the text contains a letter."""
    counts = np.zeros(1 << bits, np.int64)
    label = np.zeros(1, int)
    overlap = ""
    has_letter = False
    chunks = (
        bytes(text[start : start + _SLICE_BYTES])
        for start in range(0, len(text), _SLICE_BYTES)
    )
    for chunk in chain(" ", codecs.iterdecode(chunks, "utf-8"), " "):
        letters, rows, chunk_has_letter = _normalize_code_points([overlap + chunk])
        np.add.at(counts, _hash_ngrams(letters, rows, label, max_order, bits), 1)
        if (
            overlap
        ):  # The n-grams within the overlap were already counted in the previous chunk.
            np.add.at(
                counts,
                _hash_ngrams(
                    letters[: len(overlap)],
                    rows[: len(overlap)],
                    label,
                    max_order,
                    bits,
                ),
                -1,
            )
        overlap = "".join(map(chr, letters[-max_order:].tolist()))
        has_letter = has_letter or chunk_has_letter[0]
    return counts, has_letter


def count_cells(
    batches: Batches, languages: list[str], max_order: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(cell, n)`` for a task's non-zero counts in the language-by-bucket matrix."""
    counts = np.zeros(len(languages) << bits, np.int64)
    known_languages = pa.array(languages, pa.string())
    for batch in slice_batches(batches, _SLICE_BYTES):
        short_texts, long_texts = separate_long_texts(batch["text"], _SLICE_BYTES)
        letters, rows, has_letter = _normalize_code_points(_pad_texts(short_texts))
        labels = pc.index_in(batch["lang"], known_languages).to_numpy()
        valid_mask = has_letter[rows]
        np.add.at(
            counts,
            _hash_ngrams(
                letters[valid_mask], rows[valid_mask], labels, max_order, bits
            ),
            1,
        )
        for row, text in long_texts.items():
            text_counts, text_has_letter = _count_in_chunks(text, max_order, bits)
            counts.reshape(len(languages), -1)[labels[row]] += (
                text_counts * text_has_letter
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})


def classify(
    batches: Batches, model: Broadcast, max_order: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, lang_pred, score)`` for each text. The prediction and score are null if it has no letters."""
    languages, log_priors, log_likelihoods = model.value
    bits = log_likelihoods.shape[1].bit_length() - 1
    for batch in slice_batches(batches, _SLICE_BYTES):
        short_texts, long_texts = separate_long_texts(batch["text"], _SLICE_BYTES)
        letters, rows, has_letter = _normalize_code_points(_pad_texts(short_texts))

        # Build the batch's count matrix in compressed sparse row (CSR) format; every row has at least a space.
        cells = np.sort(
            _hash_ngrams(letters, rows, np.arange(len(batch)), max_order, bits)
        )
        run_starts = np.flatnonzero(run_start_mask(cells))
        counts, cells = np.diff(run_starts, append=len(cells)).astype(
            np.float64
        ), cells[run_starts].astype(np.int64)
        row_starts, buckets = np.flatnonzero(run_start_mask(cells >> bits)), cells & (
            2**bits - 1
        )
        dot_products = [
            np.add.reduceat(weights[buckets] * counts, row_starts)
            for weights in log_likelihoods
        ]

        log_joint = np.column_stack(dot_products) + log_priors
        for row, text in long_texts.items():
            text_counts, has_letter[row] = _count_in_chunks(text, max_order, bits)
            log_joint[row] = log_priors + [
                weights @ text_counts for weights in log_likelihoods
            ]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(languages).take(
                    pa.array(log_joint.argmax(axis=1), mask=~has_letter)
                ),
                "score": pa.array(posterior, mask=~has_letter),
            }
        )
