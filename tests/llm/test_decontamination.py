"""Tests for benchmark decontamination, checked against a brute-force search of every word window."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skuloom.llm import queries
from skuloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from skuloom.llm.kernels.word_suffixes import (
    ShardSearch,
    WordSequence,
    build_suffix_array,
)
from skuloom.runtime import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_prose,
    make_documents,
    run_sql,
    table,
    write_corpus,
)
from tests.support import (
    assert_rows_equal,
    assert_scalable,
    get_physical_plan,
    rows,
    stored,
    collect_tuples,
)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_all_matches(doc_text, item_text):
    """Return ``(length, doc_word, item_word)`` for every pair of positions with the same word."""
    doc_words = words(doc_text)
    item_words = words(item_text)
    match_lengths = {}
    for i in reversed(range(len(doc_words))):
        for j in (j for j, word in enumerate(item_words) if word == doc_words[i]):
            match_lengths[i, j] = 1 + match_lengths.get((i + 1, j + 1), 0)
    return [(length, i, j) for (i, j), length in match_lengths.items()]


def expected_report(record, items, window):
    matched_positions, matches = set(), []
    for item_id, item in sorted(set(items)):
        item_matches = [
            match
            for match in find_all_matches(record["text"], item)
            if match[0] >= min(window, len(words(item)))
        ]
        matched_positions.update(
            i for length, start, _ in item_matches for i in range(start, start + length)
        )
        if item_matches:
            length, doc_word, item_word = min(
                item_matches, key=lambda match: (-match[0], *match[1:])
            )
            matches.append(
                {
                    "item_id": item_id,
                    "item_word": item_word,
                    "doc_word": doc_word,
                    "length": length,
                }
            )
    starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
    ends = sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return {
        "doc_id": record["doc_id"],
        "n_words": len(words(record["text"])),
        "spans": spans,
        "matches": matches,
    }


@pytest.fixture(scope="module")
def dense():
    """Build documents and benchmark items from a three-word vocabulary to force overlapping and tied matches."""
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices(["a", "B", "é"], k=rng.randint(0, 40))) for _ in range(70)
    ] + ["a " * 50]
    return make_documents(*texts[:60], texts[-1]), [
        *enumerate(texts[58:]),
        (90, "b, É? b"),
        (91, "é é é b a"),
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = np.unique([*symbols, 3], return_inverse=True)[1]
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:].tolist()
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 700, "block_bytes": 600}], ids=["whole", "in_blocks"]
)
def test_spans_and_longest_matches_equal_brute_force(spark, dense, sizes):
    records, items = dense
    report_df = find_contamination(
        documents(spark, records), table(spark, "benchmark", items), window=7, **sizes
    )
    assert_rows_equal(
        report_df, [expected_report(record, items, 7) for record in records]
    )


def test_finds_longest_match_and_first_location_per_benchmark_suffix(spark, dense):
    records, items = dense
    best_matches = {}
    for record in records:
        for item_id, item in items:
            for length, doc_word, item_word in find_all_matches(record["text"], item):
                best_matches[item_id, item_word] = min(
                    best_matches.get((item_id, item_word), (0,)),
                    (-length, record["doc_id"], doc_word),
                )
    matches_df = longest_matches(
        documents(spark, records), table(spark, "benchmark", items), shard_bytes=900
    )
    assert collect_tuples(matches_df, *matches_df.columns) == sorted(
        (*suffix, -neg_length, *location)
        for suffix, (neg_length, *location) in best_matches.items()
    )


def test_matches_do_not_cross_document_boundaries(spark):
    records = make_documents("one two three four five", "six seven eight nine ten")
    benchmark_df = table(
        spark, "benchmark", [(1, "one two three four five six seven eight nine ten")]
    )
    assert (
        decontaminate(
            documents(spark, records).coalesce(1).sortWithinPartitions("doc_id"),
            benchmark_df,
        ).count()
        == 2
    )
    single_shard_df = materialize(
        documents(spark, records).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert decontaminate(single_shard_df, benchmark_df).count() == 2
    assert collect_tuples(
        find_contamination(single_shard_df, benchmark_df), "spans"
    ) == [([],), ([],)]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 700, "block_bytes": 600}], ids=["whole", "in_blocks"]
)
def test_keeps_exactly_the_uncontaminated_documents(spark, dense, sizes):
    records, items = dense
    clean_df = decontaminate(
        documents(spark, records), table(spark, "benchmark", items), window=7, **sizes
    )
    assert_rows_equal(
        clean_df,
        [r for r in records if not expected_report(r, items, 7)["spans"]],
        ["doc_id", "text"],
    )


def test_decontaminate_does_not_join_or_shuffle_corpus(spark, dense, no_broadcasts):
    records, items = dense
    plan = get_physical_plan(
        decontaminate(
            materialize(documents(spark, records)), table(spark, "benchmark", items)
        )
    )
    assert not re.search("Exchange|Join", plan) and plan.count("ArrowEvalPython") == 1


EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "WORD!"),
    (3, "WORD!"),
    (10, generate_prose(2, 12).upper()),
    (9, generate_prose(2, 30)),
    (None, generate_prose(4, 10)),
]


def test_edge_case_rows_are_filtered_by_text_not_id(spark):
    records = make_edge_case_documents()
    source_df = documents(spark, make_edge_case_documents())
    clean_df = decontaminate(source_df, table(spark, "benchmark", EDGE_CASE_ITEMS))
    assert_rows_equal(
        clean_df,
        [
            r
            for r in records
            if r["text"] not in ("word", generate_prose(2, 90), generate_prose(4, 90))
        ],
        ["doc_id", "text"],
    )
    assert_extra_columns_preserved(clean_df, source_df)


def test_empty_benchmark_yields_no_matches(spark):
    report_df = find_contamination(
        documents(spark, make_documents("some words", None)),
        table(spark, "benchmark", []),
    )
    assert collect_tuples(report_df, "n_words", "spans", "matches") == [
        (0, [], []),
        (2, [], []),
    ]


def test_query_matches_reference_sql(spark, tiny_dir, tmp_path):
    for corpus_dir in (
        tiny_dir,
        write_corpus(
            tmp_path,
            documents=make_edge_case_documents()[:6] + make_edge_case_documents()[7:10],
            benchmark=EDGE_CASE_ITEMS,
        ),
    ):
        result = rows(
            assert_scalable(queries.benchmark_contamination(spark, corpus_dir))
        )
        assert any(row["contaminated"] for row in result)
        assert_rows_equal(
            result, run_sql(corpus_dir, queries.BENCHMARK_CONTAMINATION_SQL)
        )


def test_query_matches_exhaustive_ngram_lookup(spark, data_dir):
    item_ids_by_ngram = defaultdict(set)
    for item in stored(data_dir, "benchmark"):
        tokens = words(item["text"])
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(
                str(item["item_id"])
            )
    widths = set(map(len, item_ids_by_ngram))
    expected = []
    for record in stored(data_dir, "documents"):
        tokens, matched_positions, matched_ids = words(record["text"]), set(), set()
        for start, width in (
            (start, width)
            for width in widths
            for start in range(len(tokens) - width + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(tokens[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                record["doc_id"],
                len(tokens),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert collect_tuples(result_df, *result_df.columns) == sorted(expected)


@pytest.mark.parametrize("item_words", [20, 1000])
def test_repetitive_text_yields_each_occurrence_once_regardless_of_item_length(
    item_words,
):
    search = ShardSearch(
        pa.array(["x " + "0 " * 50_000]), WordSequence(pa.array(["0 " * item_words]))
    )
    occurrences = search.occurrences(10)
    assert len(occurrences.positions) == 50_000 - 9
    assert search.longest_by_document(occurrences).T.tolist() == [[1, 0, item_words]]
