"""Tests that processing long texts in chunks bounds task memory without changing results."""

import tracemalloc
from collections import deque
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skuloom.llm.decontamination import SHARD_BYTES
from skuloom.llm.kernels import char_grams, fragments, simhash, word_suffixes
from tests.llm.support import generate_prose, make_documents
from tests.llm.test_decontamination import expected_report
from tests.llm.test_near_dedup import simhash as plain_simhash
from tests.llm.test_substring_dedup import assert_matches_brute_force

TEXT_FRAGMENTS = [*" \n\t\v7!aZİż漢🙂\N{COMBINING ACUTE ACCENT}", "word", "    "]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=4,
)
SMALL_VOCABULARY_TEXTS = st.lists(
    st.sampled_from(["a ", "B, ", "é\n", "a", "." * 30]), max_size=40
).map("".join)
MODEL = SimpleNamespace(
    value=(
        ["aa", "zz"],
        np.zeros(2),
        -np.random.default_rng(0).random((2, 1 << 10), np.float32),
    )
)


def make_record_batch(texts):
    ids = list(range(len(texts)))
    columns = {
        "doc_id": ids,
        "piece_id": ids,
        "key": ids,
        "start": ids,
        "wanted": [[0]] * len(ids),
    }
    return pa.record_batch(
        columns | {"lang": ["zz"] * len(ids), "text": pa.array(texts, pa.string())}
    )


def make_benchmark(*items):
    ids = pa.array(range(len(items)), pa.int64())
    texts = pa.array(items, pa.string())
    return SimpleNamespace(value=(ids, word_suffixes.WordSequence(texts)))


@settings(deadline=None, max_examples=60)
@given(TEXTS, st.integers(1, 12))
def test_weighted_term_simhash_is_independent_of_chunk_size(texts, chunk_bytes):
    expected = simhash.of_weighted_terms(pa.array(texts, pa.string())).tolist()
    with patch.object(simhash, "_PART_BYTES", chunk_bytes):
        assert (
            simhash.of_weighted_terms(pa.array(texts, pa.string())).tolist() == expected
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(SMALL_VOCABULARY_TEXTS, min_size=1, max_size=3),
    st.lists(SMALL_VOCABULARY_TEXTS, max_size=3),
    st.integers(1, 200),
)
def test_finds_benchmark_matches_across_shard_boundaries(texts, items, shard_bytes):
    batch = make_record_batch(texts)
    benchmark = make_benchmark(*items)
    expected = [
        expected_report({"doc_id": doc_id, "text": text}, enumerate(items), 3)
        for doc_id, text in enumerate(texts)
    ]
    reports = pa.Table.from_batches(
        word_suffixes.report_documents([batch], benchmark, 3, shard_bytes)
    )
    assert reports.rename_columns({"key": "doc_id"}).to_pylist() == expected
    has_match = word_suffixes.holds_window(batch["text"], benchmark, 3, shard_bytes)
    assert has_match.to_pylist() == [bool(report["spans"]) for report in expected]

    def find_longest_matches(size):
        matches = [
            row
            for report_batch in word_suffixes.report_suffixes([batch], benchmark, size)
            for row in report_batch.to_pylist()
        ]
        matches.sort(key=lambda row: (row["length"], -row["doc_id"], -row["doc_word"]))
        return {(row["item_id"], row["item_word"]): row for row in matches}

    assert find_longest_matches(shard_bytes) == find_longest_matches(1 << 20)


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(1, 12))
def test_shingle_simhash_is_independent_of_chunk_size(texts, chunk_bytes):
    with patch.object(simhash, "_PART_BYTES", chunk_bytes):
        fingerprints = simhash.of_shingles(pa.array(texts, pa.string()), 4)
    assert fingerprints.view(np.uint64).tolist() == list(map(plain_simhash, texts))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 12))
def test_char_ngram_counts_and_scores_are_independent_of_chunk_size(texts, chunk_bytes):
    def count_and_classify():
        (counts,) = char_grams.count_cells(
            [make_record_batch(texts)], MODEL.value[0], 4, 10
        )
        predictions = pa.Table.from_batches(
            char_grams.classify([make_record_batch(texts)], MODEL, 4)
        )
        return (
            counts.to_pylist(),
            predictions["lang_pred"].to_pylist(),
            predictions["score"].to_pylist(),
        )

    counts, languages, scores = count_and_classify()
    with patch.object(char_grams, "_SLICE_BYTES", chunk_bytes):
        assert count_and_classify() == (counts, languages, pytest.approx(scores))


def test_finds_repeated_substrings_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(fragments, "_SLICE_BYTES", 150)
    monkeypatch.setattr(fragments, "_PART_BYTES", 170)
    passage = generate_prose(0, 50)
    texts = [
        f"{generate_prose(seed, 20 + seed)} {passage} {generate_prose(seed + 50, 60)}"
        for seed in range(1, 12)
    ]
    assert_matches_brute_force(
        spark,
        make_documents(
            *texts,
            "short",
            generate_prose(99, 80) * 2,
            "ab" * 400,
            generate_prose(98, 300),
        ),
        200,
    )


@pytest.mark.parametrize(
    "kernel",
    [
        lambda batch: simhash.of_shingles(batch["text"], 4),
        lambda batch: simhash.of_weighted_terms(batch["text"]),
        lambda batch: word_suffixes.report_documents(
            [batch], make_benchmark("kalominesu " * 10), 10, SHARD_BYTES
        ),
        lambda batch: char_grams.count_cells([batch], MODEL.value[0], 4, 18),
        lambda batch: char_grams.classify([batch], MODEL, 4),
        lambda batch: fragments.list_anchors([batch], 200, 51),
        lambda batch: fragments.extract_fragments([batch], 200, 51),
    ],
    ids=[
        "shingles",
        "terms",
        "suffixes",
        "counting",
        "classifying",
        "anchors",
        "fragments",
    ],
)
def test_peak_memory_overhead_is_under_50_mb_for_20_mb_text(kernel):
    batch = make_record_batch(
        [generate_prose(1, 4000, syllables=("kalominesu", "tariporivé")) * 200]
    )
    assert batch["text"].nbytes > 20e6
    tracemalloc.start()
    try:
        deque(kernel(batch), maxlen=0)
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()
