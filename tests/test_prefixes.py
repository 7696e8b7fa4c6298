"""Tests for prefix search and query autocompletion."""

import pytest
from skuloom.operators.prefixes import build_word_prefixes
from skuloom.plans.current import publish_products
from skuloom.queries.search import prefix_search, query_completions
from tests.support import (
    assert_rows_equal,
    make_df,
    make_product_records,
    sql_rows,
    collect_tuples,
    write_tables,
)

LONG_WORD = "methyl" * 2000


@pytest.fixture
def indexed(spark, warehouse):
    """Return a warehouse with 40 indexed products."""
    records = make_product_records(*({"name": f"Zlewka no{i}"} for i in range(1, 41)))
    publish_products(warehouse, make_df(spark, "catalog_products", records))
    return warehouse


@pytest.mark.parametrize(
    "query", [prefix_search, query_completions], ids=lambda query: query.__name__
)
def test_edge_case_and_long_words_match_sql_without_broadcasts(
    spark, tmp_path, no_broadcasts, query
):
    names = [
        "Zlewka niska",
        "ZLEWKI zlewek zlew",
        "Żółta zlewka",
        "",
        "𝐚𝐛𝐜 漢字",
        LONG_WORD,
        LONG_WORD + "ene",
        LONG_WORD[:20] + "x",
    ]
    texts = [
        "zlew",
        "z zl ZLEWK",
        "zoł",
        "nis zlewka",
        "zlewkami",
        "ab-1000",
        "𝐚𝐛",
        "漢",
        "",
        "?",
        None,
    ]
    texts += [LONG_WORD[:length] for length in (16, 17, 21, 32, 33, 5000)] + [
        LONG_WORD + "e",
        LONG_WORD + "x",
    ]
    data_dir = write_tables(
        tmp_path,
        catalog_products=make_product_records(
            *({"name": name, "attributes": name[:6]} for name in names)
        ),
        search_queries=[
            {"query_id": i, "query": text} for i, text in enumerate(texts * 2)
        ],
    )
    assert_rows_equal(query(spark, data_dir), sql_rows(data_dir, query.__name__))


def test_long_word_prefix_count_is_logarithmic(spark):
    prefixes = build_word_prefixes(
        make_df(
            spark,
            "term string, sku string",
            [(LONG_WORD, "A"), (LONG_WORD, "A"), (LONG_WORD, "B")],
        )
    )
    sizes = collect_tuples(
        prefixes.selectExpr("length(term) AS size", "n_products"), "size", "n_products"
    )
    assert sizes == [
        (size, 2) for size in [*range(1, 17), *(2**power for power in range(5, 14))]
    ]
