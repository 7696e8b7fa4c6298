"""Tests for boilerplate line removal based on per-site line frequency."""

import re
from collections import Counter

from pyspark.sql.functions import expr

from skuloom.llm import queries
from skuloom.llm.line_dedup import drop_boilerplate_lines, extract_host
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_prose,
    make_documents,
    run_sql,
)
from tests.support import (
    assert_rows_equal,
    assert_scalable,
    get_physical_plan,
    stored,
    collect_tuples,
)


def texts(result):
    return [text for _, text in collect_tuples(result, "doc_id", "text")]


def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark):
    small_site_texts = [f"menu\nsmall {i}" for i in range(3)] + ["small 3"]
    large_site_texts = [f"menu\nlarge {i}" for i in range(4)] + [
        f"large {i}" for i in range(4, 8)
    ]
    url = expr(
        "if(doc_id <= 4, concat('https://Small.example/', doc_id), 'http://large.example:80/?p=1')"
    )
    pages_df = documents(
        spark, make_documents(*small_site_texts, *large_site_texts)
    ).withColumn("url", url)
    assert (
        texts(drop_boilerplate_lines(pages_df, extract_host("url"), max_ratio=0.5))
        == [f"small {i}" for i in range(4)] + large_site_texts
    )


def test_ignores_surrounding_whitespace_and_preserves_blank_lines(spark):
    pages = make_documents(
        "menu\n\none\nmenu",
        " menu\r\n\ntwo\ntwo\ntwo",
        "menu\N{NO-BREAK SPACE}",
        source=None,
    )
    result_df = drop_boilerplate_lines(documents(spark, pages))
    assert collect_tuples(result_df, "doc_id", "text", "n_chars") == [
        (1, "\none", 4),
        (2, "\ntwo\ntwo\ntwo", 12),
        (3, "", 0),
    ]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    pages = ["an article\nin two lines"] * 20 + ["another"]
    assert (
        texts(drop_boilerplate_lines(documents(spark, make_documents(*pages)))) == pages
    )


def test_max_shared_preserves_near_duplicate_content_but_drops_boilerplate(spark):
    article = "\n".join(generate_prose(seed, 40) for seed in range(9))
    bodies = [f"{article}\nviews {i}" for i in range(3)] + [
        generate_prose(seed, 40) for seed in range(10, 20)
    ]
    pages_df = documents(spark, make_documents(*(f"menu\n{body}" for body in bodies)))
    assert texts(drop_boilerplate_lines(pages_df, max_shared=0.8)) == bodies
    assert texts(drop_boilerplate_lines(pages_df))[:3] == [
        "views 0",
        "views 1",
        "views 2",
    ]


def test_edge_case_rows_are_unchanged(spark):
    source_df = documents(spark, make_edge_case_documents())
    result_df = drop_boilerplate_lines(source_df)
    assert_rows_equal(result_df, source_df)
    assert_extra_columns_preserved(result_df, source_df)


def test_handles_skewed_site_and_long_page_without_broadcasts(spark, no_broadcasts):
    bodies = [f"body {i}" for i in range(300)] + ["\n".join(map(str, range(50_000)))]
    pages = make_documents(
        *("menu\n" + body.replace("\n", "\nmenu\n") for body in bodies)
    )
    assert (
        texts(drop_boilerplate_lines(documents(spark, pages + pages[-1:])))
        == bodies + bodies[-1:]
    )


def test_query_uses_no_python_udfs_and_matches_reference_sql(spark, data_dir):
    result_df = assert_scalable(queries.boilerplate_free_documents(spark, data_dir))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert_rows_equal(
        result_df, run_sql(data_dir, queries.BOILERPLATE_FREE_DOCUMENTS_SQL)
    )
    assert texts(result_df) != texts(stored(data_dir, "documents"))


def test_query_matches_brute_force(spark, data_dir):
    records = stored(data_dir, "documents")
    pages = {(record["source"], record["text"]) for record in records if record["text"]}
    site_page_counts = Counter(site for site, _ in pages)
    line_page_counts = Counter(
        (site, line)
        for site, text in pages
        for line in {line.strip() for line in text.split("\n")}
    )

    def should_keep(site, line):
        return (
            not line
            or line_page_counts[site, line] < 3
            or line_page_counts[site, line] / site_page_counts[site] <= 0.02
        )

    expected = [
        row
        | {
            "text": row["text"]
            and "\n".join(
                line
                for line in row["text"].split("\n")
                if should_keep(row["source"], line.strip())
            )
        }
        for row in records
    ]
    assert texts(queries.boilerplate_free_documents(spark, data_dir)) == texts(expected)
