"""Tests for the two-stage suffix sort against ``sorted``, and substring removal against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skuloom.llm import queries, substring_dedup
from skuloom.llm.kernels.two_stage import (
    build_lcp_array,
    is_smaller_than_successor,
    build_suffix_array,
)
from skuloom.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    make_documents,
)
from tests.support import assert_rows_equal, assert_scalable, stored

BYTE_STRINGS = st.binary(min_size=1) | st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=90
).map(bytes)


def expected_removal(records, window):
    texts = [(record["text"] or "").encode() for record in records]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for record, text in zip(records, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for offset in (
            i
            for i in range(len(text) - window + 1)
            if window_counts[text[i : i + window]] > 1
        ):
            keep_mask[offset : offset + window] = bytes(window)
        kept_bytes, spans = bytes(compress(text, keep_mask)), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ]
        yield {
            "doc_id": record["doc_id"],
            "n_bytes": len(text),
            "spans": [{"start": start, "end": end} for start, end in spans],
            "kept": kept_bytes,
            "n_removed": len(text) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }


def assert_matches_brute_force(spark, records, window, **options):
    result_df = remove_repeated_substrings(documents(spark, records), window, **options)
    assert_rows_equal(result_df.drop("text"), expected_removal(records, window))


@settings(deadline=None, max_examples=400)
@given(BYTE_STRINGS, st.integers(1, 100))
def test_suffix_and_lcp_arrays_match_brute_force_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    assert is_smaller_than_successor(data).tolist() == [
        text[i:] < text[i + 1 :] for i in range(len(text))
    ]
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@pytest.mark.parametrize("window", [1, 5, 14])
def test_small_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abé"[: 2 + i % 2], k=rng.randint(0, 70)))
        for i in range(2 + 4 * window)
    ]
    assert_matches_brute_force(spark, make_documents(*texts, "xyz"), window)


def test_removes_window_length_repeats_within_and_across_documents(spark):
    passage = generate_prose(1, 99).replace("é", "e")
    repeat_unit = generate_prose(2, 99).replace("é", "e")[:70]
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{passage[201:400]}F",
        f"G{passage[201:400]}H",
    ]
    assert_matches_brute_force(
        spark,
        make_documents(
            *texts,
            passage[:100],
            passage[100:200],
            (repeat_unit * 4)[:270],
            "q" * 200,
            "r" * 201,
        ),
        200,
    )


def test_high_frequency_passage_uses_bounded_shards_and_matches_brute_force(
    spark, monkeypatch
):
    original_search_shard = substring_dedup.search_shard
    rng = random.Random(0)
    passage = generate_prose(1, 9)

    def search_with_size_check(shard, window):
        assert sum(map(len, shard["text"].to_pylist())) < 8 * 2000
        return original_search_shard(shard, window)

    monkeypatch.setattr(substring_dedup, "search_shard", search_with_size_check)
    contexts = ["".join(rng.choices("ab", k=30)) for _ in range(601)]
    assert_matches_brute_force(
        spark,
        make_documents(*(left + passage + right for left, right in pairwise(contexts))),
        36,
        shard_bytes=2000,
    )


def test_handles_edge_case_rows_without_broadcasts(spark, no_broadcasts):
    assert_matches_brute_force(spark, make_edge_case_documents(), 200)


def test_split_utf8_character_decodes_to_replacement_character(spark):
    result_df = remove_repeated_substrings(
        documents(spark, make_documents("abcé!", "abcè?")), window=4
    )
    assert_rows_equal(
        result_df,
        [{"kept": b"\xa9!", "text": "�!"}, {"kept": b"\xa8?", "text": "�?"}],
        ["kept", "text"],
    )


def test_query_matches_brute_force(spark, tiny_dir):
    result_df = assert_scalable(queries.repeated_substrings(spark, tiny_dir))
    assert_rows_equal(result_df, expected_removal(stored(tiny_dir, "documents"), 200))
