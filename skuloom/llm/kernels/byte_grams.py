"""Count integer-encoded byte n-grams, and score texts against the model rows they require.

An n-gram is encoded as the integer whose base-256 digits are a leading 1 followed by its bytes. The
encoding therefore includes the length, is collision-free, and ``gram >> 8`` gives the context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skuloom.llm.kernels.ragged import lengths_to_offsets, split_by_size, concat_ranges
from skuloom.llm.kernels.texts import Batches, inflate, mix64, slice_batches

# Start and end markers for a text. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF
MAX_ORDER = 7

_SLICE_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 1 << 20
_PASSAGE_GRAMS = 32


def extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, and each text's offset into that array."""
    prefix = bytes([START]) * (order - 1)
    suffix = bytes([END])
    stream = prefix + (suffix + prefix).join(texts) + suffix + bytes(8 - order)
    grams = np.ndarray(len(stream) - 7, ">u8", stream, strides=(1,)) >> np.uint64(
        64 - 8 * order
    )
    grams |= np.uint64(1 << 8 * order)

    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    boundaries = offsets[1:-1] + (order - 1) * np.arange(len(texts) - 1)
    return (
        np.delete(
            grams, concat_ranges(boundaries, np.full(len(boundaries), order - 1))
        ).view(np.int64),
        offsets,
    )


def _ngram_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    marker = 1 << 8 * length
    return grams & (marker - 1) | marker


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.select(["lang", "gram", "n_sum"]).rename_columns(["lang", "gram", "n"])


def count_grams(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    """Yield ``(lang, gram, n)`` counts for ``(lang, text)`` rows, partially aggregated per task in bounded memory."""
    pending: list[pa.Table] = []
    for batch in slice_batches(batches, _SLICE_BYTES):
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            grams, counts = pc.value_counts(extract_ngrams(texts, order)[0]).flatten()
            pending.append(
                pa.table(
                    {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
                )
            )
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            pending = [_sum_counts(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from _sum_counts(pending).to_batches()


def _iter_ngram_slices(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in split_by_size(block["n_bytes"].to_numpy() + order, _SLICE_BYTES):
        yield extract_ngrams(inflate(block[chunk]), order)


def required_ngrams(block: pa.Table, order: int) -> pa.Table:
    """Return ``(block, lang, gram)`` for the distinct n-grams and contexts of all lengths in a block of texts."""
    longest = pc.unique(
        pa.chunked_array(
            [pc.unique(grams) for grams, _ in _iter_ngram_slices(block, order)]
        )
    ).to_numpy()
    grams = pc.unique(
        pa.chunked_array(
            [_ngram_suffixes(longest, length) for length in range(1, order + 1)]
        )
    )
    required = pc.unique(pa.chunked_array([grams, pc.shift_right(grams, 8)]))
    return pa.table(
        {name: pa.repeat(block[name][0], len(required)) for name in ("block", "lang")}
        | {"gram": required}
    )


def _minhash_texts(grams: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
    """Return the MinHash of each text's shingles, which most of its near-duplicates share.

    A shingle is ``_PASSAGE_GRAMS`` consecutive n-grams, or the whole text if it is shorter.
    """
    sums = mix64(grams.dictionary.to_numpy().view(np.uint64)).view(np.int64)[
        grams.indices.to_numpy()
    ]
    text_hashes = np.add.reduceat(sums, offsets[:-1])
    lengths = np.diff(offsets)
    np.cumsum(sums, out=sums)
    sums[_PASSAGE_GRAMS:] = sums[_PASSAGE_GRAMS:] - sums[:-_PASSAGE_GRAMS]
    sums[concat_ranges(offsets[:-1], np.minimum(lengths, _PASSAGE_GRAMS - 1))] = (
        np.iinfo(np.int64).max
    )
    return np.where(
        lengths < _PASSAGE_GRAMS, text_hashes, np.minimum.reduceat(sums, offsets[:-1])
    )


def score_block(block: pa.Table, model: pa.Table, order: int) -> pa.Table:
    """Score a block against its required model rows, replacing the texts with ``perplexity`` and ``family``."""
    passthrough = {
        name: block[name]
        for name in block.column_names
        if name not in ("block", "deflated")
    }
    if not len(model):
        nulls = pa.nulls(len(block))
        return pa.table(
            passthrough
            | {"perplexity": nulls.cast(pa.float64()), "family": nulls.cast(pa.int64())}
        )

    # An unseen n-gram has zero weight, and an unseen context backs off fully to the lower order.
    vocabulary = model["gram"].combine_chunks()
    weights = np.append(model["weight"].to_numpy(), 0.0)
    backoffs = np.append(model["backoff"].to_numpy(), 1.0)

    entropies, minhashes = [], []
    for grams, offsets in _iter_ngram_slices(block, order):
        encoded = pa.array(grams).dictionary_encode()
        minhashes.append(_minhash_texts(encoded, offsets))
        suffixes = np.stack(
            [
                _ngram_suffixes(encoded.dictionary.to_numpy(), length)
                for length in range(1, order + 1)
            ]
        )
        model_indices = (
            pc.index_in(np.concatenate([suffixes, suffixes >> 8]).ravel(), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        probabilities = 1 / 256
        for gram, context in zip(*model_indices.reshape(2, order, -1)):
            probabilities = weights[gram] + backoffs[context] * probabilities
        neg_log_probs = -np.log(probabilities)[encoded.indices.to_numpy()]
        entropies.append(
            np.add.reduceat(neg_log_probs, offsets[:-1]) / np.diff(offsets)
        )
    return pa.table(
        passthrough
        | {
            "perplexity": np.exp(np.concatenate(entropies)),
            "family": np.concatenate(minhashes),
        }
    )
