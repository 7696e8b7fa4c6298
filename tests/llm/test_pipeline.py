"""Integration tests for the five-stage corpus pipeline, and empty-input tests for the queries."""

import pytest

import corpus_pipeline
from skuloom.llm import queries
from tests.llm.support import (
    assert_extra_columns_preserved,
    find_hamming_components,
    documents,
    make_edge_case_documents,
    generate_prose,
    make_documents,
    run_sql,
    write_corpus,
)
from tests.llm.test_near_dedup import simhash
from tests.llm.test_packing import validate_sequence_lengths
from tests.support import assert_rows_equal, rows, stored, collect_tuples


def ids(records):
    return {record["doc_id"] for record in records}


def test_each_stage_processes_full_output_of_previous_stage(
    spark, data_dir, warehouse, tmp_path
):
    pieces_df = corpus_pipeline.run(spark, data_dir, warehouse)
    quality_filtered, line_deduped, near_deduped, decontaminated = (
        rows(warehouse.read(name)) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert list(decontaminated[0]) == list(stored(data_dir, "documents")[0])

    assert (
        ids(line_deduped) == ids(quality_filtered) < ids(stored(data_dir, "documents"))
    )
    assert sum(row["n_chars"] for row in line_deduped) < sum(
        row["n_chars"] for row in quality_filtered
    )

    components = find_hamming_components(
        [simhash(row["text"]) for row in line_deduped], 4
    )
    assert (
        ids(near_deduped)
        == {
            min(line_deduped[i]["doc_id"] for i in component)
            for component, _ in components
        }
        < ids(line_deduped)
    )

    corpus_dir = write_corpus(
        tmp_path, documents=near_deduped, benchmark=stored(data_dir, "benchmark")
    )
    report = run_sql(corpus_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    assert (
        ids(decontaminated)
        == ids(row for row in report if not row["contaminated"])
        < ids(near_deduped)
    )
    validate_sequence_lengths(pieces_df, decontaminated, 2048)

    assert corpus_pipeline.run(spark, data_dir, warehouse).count() == pieces_df.count()
    assert all(len(warehouse.versions(name)) == 1 for name, _ in corpus_pipeline.STAGES)


def test_dedup_stages_keep_one_intact_copy_of_near_duplicate_articles(spark, tmp_path):
    article = "\n".join(generate_prose(seed, 60) for seed in range(20))
    bodies = [f"{article}\nviews {i}" for i in range(3)] + [
        generate_prose(seed, 60) for seed in range(100, 197)
    ]
    docs_df = documents(
        spark, make_documents(*(f"Home | News\n{body}" for body in bodies))
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = stage(spark, docs_df, str(tmp_path))
    assert [text for _, text in collect_tuples(docs_df, "doc_id", "text")] == bodies[
        :1
    ] + bodies[3:]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", {0, 1, 12}),
        ("line_dedup", set()),
        ("simhash_near_dedup", {1, 2, 9, 12}),
        ("benchmark_decontamination", {10}),
    ],
)
def test_filter_stage_drops_expected_edge_case_rows(spark, tmp_path, name, dropped):
    labels = [(7, 1, 0), (7, 1, 0), (None, None, None)]
    corpus_dir = write_corpus(
        tmp_path, labels=labels, benchmark=[(1, generate_prose(3, 20)), (None, None)]
    )
    source_df = documents(spark, make_edge_case_documents())
    result_df = dict(corpus_pipeline.STAGES)[name](spark, source_df, corpus_dir)
    expected = [
        record
        for i, record in enumerate(make_edge_case_documents())
        if i not in dropped
    ]
    assert_rows_equal(result_df, expected, list(expected[0]))
    assert_extra_columns_preserved(result_df, source_df)


def test_pack_stage_packs_each_token_of_edge_case_rows_exactly_once(spark, tmp_path):
    validate_sequence_lengths(
        corpus_pipeline.pack(
            spark, documents(spark, make_edge_case_documents()), str(tmp_path)
        ),
        make_edge_case_documents(),
        2048,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.perplexity_quality,
        queries.simhash_components,
        queries.sentence_token_counts,
        queries.language_predictions,
        queries.packed_pieces,
        queries.repeated_substrings,
        queries.boilerplate_free_documents,
        queries.filter_interactions,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert rows(query(spark, write_corpus(tmp_path))) == []
