"""Tests for the filter order audit and its trie-based exact duplicate detection."""

import random
import re
from bisect import bisect_right
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skuloom.llm import exact_copies, queries
from skuloom.llm.exact_copies import flag_exact_duplicates, compute_range_boundaries
from skuloom.llm.filter_audit import audit_filters, basic_filters, compute_failure_masks
from skuloom.llm.kernels.text_tries import RadixTrie
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    make_documents,
    run_sql,
    table,
)
from tests.support import assert_rows_equal, assert_scalable, stored, collect_tuples


def expected_duplicate_flags(records):
    min_id_by_text = {}
    for record in sorted(
        (r for r in records if r["doc_id"] is not None), key=lambda r: r["doc_id"]
    ):
        min_id_by_text.setdefault(record["text"] or "", record["doc_id"])
    return [
        r["doc_id"] is not None and r["doc_id"] > min_id_by_text[r["text"] or ""]
        for r in records
    ]


def expected_audit(records, labels):
    """Compute the expected audit rows by applying the filters in every possible order."""
    good_ids, toxic_ids = (
        {label["doc_id"] for label in labels if label[name] == 1} - {None}
        for name in ("quality", "toxic")
    )
    docs_by_source = {}
    for record, is_duplicate in zip(records, expected_duplicate_flags(records)):
        text = record["text"] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        n_uppercase = len(re.findall("[A-Z]", text))
        failure_flags = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * n_uppercase > 5 * len(text),
        )
        failures = {
            letter
            for letter, failed in zip(
                "ABCDE", [*failure_flags, set(text) & set("#$%&*|"), is_duplicate]
            )
            if failed
        }
        docs_by_source.setdefault(record["source"] or "", []).append(
            (record["doc_id"], failures)
        )

    audit_rows, shapley = [], Counter()
    for source, docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = docs
            for step, letter in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if letter in failures
                ]
                remaining = [doc for doc in remaining if letter not in doc[1]]
                shapley[source, letter] += len(removed_ids)
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed_ids),
                    "redundant": sum(letter in failures for _, failures in docs)
                    - len(removed_ids),
                    "unique_fails": sum(failures == {letter} for _, failures in docs),
                    "good_lost": sum(doc_id in good_ids for doc_id in removed_ids),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed_ids),
                }
                audit_rows.append(
                    {
                        "part": source,
                        "filter_order": "".join(order),
                        "step": step,
                        **counts,
                    }
                )
    return [
        row | {"shapley": shapley[row["part"], row["filter_order"][row["step"] - 1]]}
        for row in audit_rows
    ]


@given(st.lists(st.tuples(st.text("ab\0", max_size=6), st.integers(-3, 3))))
def test_trie_flags_duplicates_of_rows_with_smaller_ids(entries):
    trie = RadixTrie()
    for row_index, (text, doc_id) in enumerate(entries):
        trie.insert(text.encode(), doc_id, row_index)
    expected = expected_duplicate_flags(
        [{"text": text, "doc_id": doc_id} for text, doc_id in entries]
    )
    assert sorted(trie.duplicates()) == [
        row_index for row_index, is_duplicate in enumerate(expected) if is_duplicate
    ]


@pytest.mark.parametrize("trie_bytes", [1, 5000, 1 << 24])
def test_duplicate_flags_are_independent_of_range_and_trie_sizes(spark, trie_bytes):
    rng = random.Random(1)
    prefix = generate_prose(1, 60)
    texts = [
        None,
        "",
        prefix,
        *(prefix + generate_prose(n, n % 4) for n in range(80)),
        *(generate_prose(n, 2) for n in range(80)),
    ]
    records = (
        make_documents(*rng.choices(texts, k=500), *[texts[9]] * 300)
        + make_edge_case_documents()
    )
    rng.shuffle(records)
    flagged_df = flag_exact_duplicates(
        documents(spark, records),
        col("text"),
        range_bytes=40_000,
        trie_bytes=trie_bytes,
    )
    expected = [
        r | {"carried": r["text"], "is_duplicate": f}
        for r, f in zip(records, expected_duplicate_flags(records))
    ]
    assert_rows_equal(flagged_df, expected)


def test_range_boundaries_are_longer_for_shared_prefixes(spark):
    texts = [f"Dear reader, {generate_prose(n, 30)}" for n in range(1500)] + [
        generate_prose(n, 32) for n in range(1500)
    ]
    boundaries = compute_range_boundaries(
        table(spark, "documents", make_documents(*texts, *[texts[0]] * 3000)),
        range_bytes=200_000,
    )
    prefixed_boundaries = [
        boundary for boundary in boundaries if boundary.startswith(b"Dear reader, ")
    ]
    assert len(prefixed_boundaries) >= 3 and all(
        len(boundary) < 13 for boundary in set(boundaries) - set(prefixed_boundaries)
    )
    range_sizes = Counter(
        bisect_right(boundaries, text.encode()) for text in texts
    ).values()
    assert max(range_sizes) < 1.5 * min(range_sizes)


def test_long_shared_prefix_does_not_skew_ranges(spark):
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "concat(repeat('Dear reader, ', 20), id) AS text"
    )
    boundaries = compute_range_boundaries(documents_df, range_bytes=2 << 20)
    range_sizes = Counter(
        bisect_right(boundaries, key)
        for (key,) in collect_tuples(documents_df.selectExpr(exact_copies._KEY), "key")
    )
    assert len(range_sizes) > 10 and max(range_sizes.values()) < 1.5 * min(
        range_sizes.values()
    )


def test_filter_threshold_boundaries(spark):
    def make_text(n_words, n_distinct):
        return "\t".join(f"w{min(i, n_distinct - 1)}" for i in range(n_words))

    expected = {
        make_text(50, 50): 0,
        make_text(49, 49): 1,
        make_text(100, 65): 0,
        make_text(100, 64): 2,
        "A" + "🙂" * 19: 1,
        "A" + "🙂" * 18: 1 + 4,
        "É|": 1 + 8,
        make_text(60, 60).replace("\t", "\N{NO-BREAK SPACE}"): 1,
    }
    masks_df = compute_failure_masks(
        documents(spark, make_documents(*expected)), basic_filters()
    )
    assert [mask for _, mask in collect_tuples(masks_df, "doc_id", "mask")] == list(
        expected.values()
    )


def test_query_matches_applying_filters_in_every_order(spark, data_dir):
    expected = expected_audit(stored(data_dir, "documents"), stored(data_dir, "labels"))
    assert_rows_equal(
        assert_scalable(queries.filter_interactions(spark, data_dir)), expected
    )
    assert_rows_equal(run_sql(data_dir, queries.FILTER_INTERACTIONS_SQL), expected)


def test_audit_handles_edge_case_rows_and_duplicate_labels(spark):
    records = [
        *make_edge_case_documents(),
        {"doc_id": 77, "text": generate_prose(2, 90), "source": ""},
    ]
    labels = [
        (1, 1, 0),
        (1, 0, 1),
        (2, None, None),
        (9, 1, 1),
        (9, 1, 1),
        (None, 1, 1),
        (77, 1, 0),
        (404, 1, 1),
    ]
    labels = [dict(zip(("doc_id", "quality", "toxic"), label)) for label in labels]
    audit_df = audit_filters(
        documents(spark, records), table(spark, "labels", labels), basic_filters()
    )
    assert_rows_equal(audit_df, expected_audit(records, labels))


def test_audit_handles_custom_filters_and_empty_input(spark):
    labels_df = table(spark, "labels", [])
    filters = {"L": col("n_chars") > 1}
    audit_df = audit_filters(
        documents(spark, make_documents("a", "bb", "bb")),
        labels_df,
        filters,
        "X",
        part="lang",
    )
    expected_steps = [
        ("LX", 1, 2, 3),
        ("LX", 2, 0, 1),
        ("XL", 1, 1, 1),
        ("XL", 2, 1, 3),
    ]
    assert (
        collect_tuples(
            audit_df.filter("part = 'en'"), "filter_order", "step", "removed", "shapley"
        )
        == expected_steps
    )
    assert audit_filters(documents(spark, []), labels_df, basic_filters()).count() == 0
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(documents(spark, []), labels_df, filters, "L")
