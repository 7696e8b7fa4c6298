"""Process Arrow text columns as bytes and words, in chunks that bound task memory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skuloom.llm.kernels.ragged import lengths_to_offsets, split_by_size, find_true_runs

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_ROW_BYTES = (
    128  # Per-row overhead, which keeps slices bounded even when texts are tiny.
)

# Lookup tables marking word bytes, one for each word-splitting mode.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
_NOT_ALPHANUMERIC = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")


def slice_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices with about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in split_by_size(sizes + _ROW_BYTES, target_bytes)
        )


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def separate_long_texts(
    texts: pa.Array, max_bytes: int
) -> tuple[pa.Array, dict[int, memoryview]]:
    """Separate texts longer than ``max_bytes`` for chunked processing.

    Return the column with those texts replaced by nulls, and their bytes keyed by row index.
    """
    is_long = pc.binary_length(texts).fill_null(0).to_numpy() > max_bytes
    long_texts = {
        row: as_bytes(texts[row : row + 1])[0].data
        for row in np.flatnonzero(is_long).tolist()
    }
    return (
        texts.take(pa.array(np.arange(len(texts)), mask=is_long))
        if long_texts
        else texts
    ), long_texts


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets; the inverse of ``as_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_class_mask(data: np.ndarray, byte_class: np.ndarray) -> np.ndarray:
    """Compute ``byte_class[data]`` for a 256-entry boolean lookup table, several times faster than indexing."""
    return np.frombuffer(data.tobytes().translate(byte_class.tobytes()), bool)


class Words(NamedTuple):
    """Flattened words of a batch: bytes without separators, word lengths, and the index of each text's first word."""

    letters: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def column(self) -> pa.Array:
        """Return a binary column with one value per word."""
        return binary_column(self.letters, lengths_to_offsets(self.lengths))


def split_words(texts: pa.Array, byte_class: np.ndarray) -> Words:
    """Split each text into maximal runs of bytes in ``byte_class``, lowercasing ASCII letters."""
    data, offsets = as_bytes(texts)
    is_word_byte = byte_class_mask(data, byte_class)
    starts, ends = find_true_runs(is_word_byte, offsets)
    word_bytes = np.frombuffer(data[is_word_byte].tobytes().lower(), np.uint8)
    return Words(word_bytes, ends - starts, np.searchsorted(starts, offsets))


def iter_overlapping_chunks(
    text: memoryview, overlap: int, target_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Split a long text at ``ALPHANUMERIC`` word boundaries into chunks of about ``target_bytes`` new bytes.

    Each chunk starts with the preceding ``overlap`` words. Yield the index of its first word and
    the chunk as a single-element column.
    """
    overlap_words, word_offset, start = [], 0, 0
    while start < len(text):
        separator = _NOT_ALPHANUMERIC.search(text, start + target_bytes)
        end = separator.end() if separator else len(text)
        chunk = pa.array([b" ".join([*overlap_words, text[start:end]])])
        yield word_offset, chunk
        words = split_words(chunk, ALPHANUMERIC).column()
        n_consumed = max(len(words) - overlap, 0)
        overlap_words = words[n_consumed:].to_pylist()
        word_offset = word_offset + n_consumed
        start = end


def deflate(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace the binary ``text`` column with ``n_bytes`` and zstd-compressed ``deflated`` to reduce shuffle size."""
    codec = pa.Codec("zstd", 1)
    for batch in slice_batches(batches):
        texts = batch["text"].fill_null(b"").to_pylist()
        yield (
            batch.drop_columns("text")
            .append_column("n_bytes", pa.array(map(len, texts), pa.int64()))
            .append_column(
                "deflated",
                pa.array([codec.compress(text, asbytes=True) for text in texts]),
            )
        )


def inflate(table: pa.Table) -> list[bytes]:
    """Decompress the texts in rows produced by ``deflate``."""
    codec = pa.Codec("zstd")
    rows = zip(table["deflated"].to_pylist(), table["n_bytes"].to_pylist())
    return [
        codec.decompress(compressed, n_bytes, asbytes=True)
        for compressed, n_bytes in rows
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
