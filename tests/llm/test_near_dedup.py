"""Tests for SimHash near-duplicate grouping against bit-by-bit reference fingerprints and all-pairs comparison."""

import re

import pytest
from pyspark.sql.functions import format_string
from xxhash import xxh64_intdigest

from skuloom.llm import queries
from skuloom.llm.corpus import CORPUS_SCHEMAS, as_hex, read_documents
from skuloom.llm.hamming_join import BucketJoin
from skuloom.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    build_grid_join,
    popcount_point,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    find_hamming_components,
    make_clustered_fingerprints,
    documents,
    make_edge_case_documents,
    generate_prose,
    make_documents,
)
from tests.support import (
    assert_rows_equal,
    assert_scalable,
    make_df,
    stored,
    collect_tuples,
)


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def expected_groups(records):
    fingerprints = [simhash(record["text"]) for record in records]
    for record, fingerprint, (component, n_links) in zip(
        records, fingerprints, find_hamming_components(fingerprints, 4)
    ):
        min_doc_id = min(
            (
                records[i]["doc_id"]
                for i in component
                if records[i]["doc_id"] is not None
            ),
            default=None,
        )
        yield {
            "doc_id": record["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min_doc_id,
            "n_links": n_links,
        }


def test_popcount_point_encodes_bit_count_per_segment(spark):
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(value,) for value in make_clustered_fingerprints(0)[::20]],
    )
    for value, point in collect_tuples(
        fingerprints_df.withColumn("point", popcount_point("fingerprint", 8)),
        "fingerprint",
        "point",
    ):
        assert [point >> shift & 255 for shift in range(0, 64, 8)] == [
            2 ** (value >> shift & 255).bit_count() - 1 for shift in range(0, 64, 8)
        ]


@pytest.mark.parametrize(
    "segment_bits, claimed_size, chunk_rows",
    [(2, 700, 2048), (2, 10**8, 16), (8, 700, 40)],
)
def test_grid_join_finds_all_links(spark, segment_bits, claimed_size, chunk_rows):
    values = make_clustered_fingerprints(segment_bits)
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint, n_documents bigint",
        [(value, 1) for value in values],
    )
    join = build_grid_join(fingerprints_df, claimed_size, 4, segment_bits, chunk_rows)
    expected = [
        (value, n_links, values[min(component)])
        for value, (component, n_links) in zip(
            values, find_hamming_components(values, 4)
        )
        if n_links
    ]
    assert (
        collect_tuples(join.components(), "fingerprint", "n_links", "root") == expected
    )
    assert collect_tuples(join.roots(), "fingerprint", "root") == [
        (value, root) for value, _, root in expected
    ]


def test_connects_dense_cluster_without_cross_chunk_comparisons(spark, monkeypatch):
    shuffle_row_counts = []
    original_compare = BucketJoin._compare

    def spy_compare(join, tiles_df, *args):
        shuffle_row_counts.append(tiles_df.count())
        return original_compare(join, tiles_df, *args)

    monkeypatch.setattr(BucketJoin, "_compare", spy_compare)
    cluster_df = spark.range(4096).selectExpr("id AS fingerprint", "1L AS n_documents")
    roots_df = build_grid_join(cluster_df, 4096, 4, chunk_rows=128).roots()
    assert collect_tuples(roots_df, "fingerprint", "root") == [
        (value, 0) for value in range(4096)
    ]
    assert shuffle_row_counts == [15 * 4096, 0]


@pytest.mark.parametrize("count_links", [False, True])
def test_edge_case_rows_match_brute_force(spark, count_links):
    result_df = find_near_duplicates(
        documents(spark, make_edge_case_documents()), count_links=count_links
    )
    assert ("n_links" in result_df.columns) == count_links
    assert_rows_equal(
        result_df.withColumn("fingerprint", format_string("%016x", "fingerprint")),
        expected_groups(make_edge_case_documents()),
    )


def test_keeps_exactly_one_row_per_group(spark, no_broadcasts):
    article = generate_prose(7, 2000)
    near_duplicates = [
        {**record, "doc_id": 100 + record["doc_id"]}
        for record in make_documents(*(f"{article} {i % 9}" for i in range(60)))
    ]
    records = make_edge_case_documents()
    source_df = documents(
        spark, records + near_duplicates + [{**near_duplicates[0], "doc_id": None}]
    )
    deduplicated_df = drop_near_duplicates(source_df)
    assert_rows_equal(
        deduplicated_df,
        [records[0], *records[3:9], *records[10:12], records[13], near_duplicates[0]],
        ["doc_id", "text"],
    )
    assert_extra_columns_preserved(deduplicated_df, source_df)


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    duplicates = [
        make_documents("the same text", source=f"site {i}")[0] for i in range(6)
    ]
    forward_df, reversed_df = (
        make_df(spark, CORPUS_SCHEMAS["documents"], records)
        for records in (duplicates, duplicates[::-1])
    )
    (retained_row,) = collect_tuples(drop_near_duplicates(forward_df), "source")
    assert collect_tuples(drop_near_duplicates(reversed_df), "source") == [retained_row]


def test_query_matches_brute_force(spark, data_dir):
    expected = list(expected_groups(stored(data_dir, "documents")))
    assert_rows_equal(
        assert_scalable(queries.simhash_components(spark, data_dir)), expected
    )
    link_counts_df = find_near_duplicates(
        read_documents(spark, data_dir), count_links=True
    )
    assert_rows_equal(
        link_counts_df.withColumn("fingerprint", as_hex("fingerprint")), expected
    )
