"""Tests for weighted SimHash fingerprints and the block table join, checked against brute-force references."""

import math
import re
from collections import Counter
from itertools import combinations, zip_longest

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skuloom.llm.fingerprints import (
    block_table_join,
    hamming_similarity,
    find_near_fingerprints,
    term_simhash,
    with_neighbours,
)
from skuloom.llm.kernels.texts import mix64
from tests.llm.support import (
    make_clustered_fingerprints,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_rows_equal, make_df, rows, collect_tuples


def simhash(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    term_counts = Counter(
        [(word,) for word in words] + list(zip_longest(words, words[1:], fillvalue=b""))
    )
    bit_weights = np.zeros(64)
    for term, count in term_counts.items():
        first_hash, *other_hashes = (
            np.array([xxh64_intdigest(word, 42) if word else 0], np.uint64)
            for word in term
        )
        length = min(sum(map(len, term)), 31)
        term_hash = mix64(
            (mix64(first_hash) + other_hashes[0] if other_hashes else first_hash) << 5
            | length
        )
        bit_weights += (
            np.where(term_hash >> np.arange(64, dtype=np.uint64) & 1, 1, -1)
            * round(16 * math.sqrt(count))
            * length
        )
    return (sum(1 << bit for bit in range(64) if bit_weights[bit] > 0) ^ 2**63) - 2**63


def test_fingerprints_match_reference_simhash(spark):
    result_df = documents(spark, make_edge_case_documents()).select(
        "doc_id", term_simhash("text").alias("fingerprint")
    )
    assert_rows_equal(
        result_df,
        [
            {**record, "fingerprint": simhash(record["text"])}
            for record in make_edge_case_documents()
        ],
    )


def test_similarity_decreases_as_more_text_changes(spark):
    def compute_mean_similarity(n_changed):
        pairs = [
            (
                generate_prose(seed, 400),
                generate_prose(seed, 400 - n_changed)
                + " "
                + generate_prose(seed + 99, n_changed),
            )
            for seed in range(30)
        ]
        fingerprints_df = make_df(spark, "a string, b string", pairs).select(
            *(term_simhash(column).alias(column) for column in "ab")
        )
        return np.mean(fingerprints_df.select(hamming_similarity("a", "b")).collect())

    identical, slightly_changed, quarter_changed, unrelated = map(
        compute_mean_similarity, (0, 4, 100, 400)
    )
    assert (
        identical == 1
        and slightly_changed > 0.93 > quarter_changed > 0.75
        and unrelated < 0.6
    )


@pytest.mark.parametrize(
    "radius, claimed_size, chunk_rows",
    [(0, 700, 9), (3, 700, 2048), (3, 10**11, 16), (6, 700, 50)],
)
def test_block_table_join_finds_each_pair_within_radius_once(
    spark, radius, claimed_size, chunk_rows
):
    values = make_clustered_fingerprints(radius)
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint, n_documents bigint",
        [(value, 1) for value in values],
    )
    distances = (
        (a, b, ((a ^ b) % 2**64).bit_count()) for a, b in combinations(values, 2)
    )
    pairs_df = block_table_join(
        fingerprints_df, claimed_size, radius, chunk_rows
    ).pairs()
    assert collect_tuples(pairs_df, *pairs_df.columns) == [
        pair for pair in distances if pair[2] <= radius
    ]


def test_neighbour_search_handles_nulls_and_duplicate_rows(spark):
    records = [
        (5, 0b0),
        (5, 0b0),
        (None, 0b111),
        (2, 0b111111),
        (3, None),
        (4, None),
        (None, -1),
    ]
    source_df = make_df(spark, "doc_id bigint, fingerprint bigint", records).selectExpr(
        "*", "'x' AS n_links", "'y' AS key"
    )
    result = rows(with_neighbours(source_df))
    assert collect_tuples(result, "doc_id", "n_links", "component_id") == [
        (None, 0, None),
        (None, 3, 2),
        (2, 1, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 2, 2),
        (5, 2, 2),
    ]
    assert {row["key"] for row in result} == {"y"}
    assert collect_tuples(
        find_near_fingerprints(source_df), "fingerprint", "other"
    ) == [(0, 0b111), (0b111, 0b111111)]
    assert with_neighbours(source_df.limit(0)).count() == 0
