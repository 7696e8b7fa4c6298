"""Search-product candidate pairs are scored in the partition that generates them."""

from skuloom.operators.postings import build_postings
from skuloom.operators.search import search_by_keywords
from skuloom.plans.indexes import save_keyword_index
from skuloom.queries import inputs
from tests.shuffles import checkpointed, get_shuffle_row_counts
from tests.support import (
    assert_rows_equal,
    make_product_records,
    sql_rows,
    write_tables,
)


def test_candidates_outside_top_k_are_not_shuffled(
    spark, tmp_path, warehouse, no_broadcasts
):
    sizes, colours = (
        [f"{prefix}{i}" for i in range(8)] for prefix in ("size", "colour")
    )
    texts = [[*words, *["x"] * i] for words in (sizes, colours) for i in range(100)] + [
        sizes + colours
    ]
    query_texts = [f"{size} {colour}" for size in sizes for colour in colours]
    input_dir = write_tables(
        tmp_path / "data",
        catalog_products=make_product_records(
            *({"attributes": " ".join(words)} for words in texts)
        ),
        search_queries=[(i, text, None, None, 2) for i, text in enumerate(query_texts)],
    )
    catalog_df, queries_df = inputs.read_catalog_and_queries(spark, input_dir)
    index = save_keyword_index(build_postings(catalog_df), warehouse)
    with checkpointed() as checkpoints:
        assert_rows_equal(
            search_by_keywords(catalog_df, queries_df, index).rows(),
            sql_rows(input_dir, "keyword_search"),
        )
    # Each search has 101 candidates and probes the top two products for each of its two terms.
    assert (
        0
        < max(get_shuffle_row_counts(checkpoints, "search_id", "row_no"))
        <= 4 * len(query_texts)
    )


def test_tied_products_are_identified_by_digest_without_shuffling_facets(
    spark, tmp_path, warehouse
):
    products = make_product_records(
        *({"attributes": "low " + "x " * (i % 3)} for i in range(60))
    )
    input_dir = write_tables(
        tmp_path / "data",
        catalog_products=products,
        search_queries=[(1, "low", None, None, 4)],
    )
    catalog_df, queries_df = inputs.read_catalog_and_queries(spark, input_dir)
    index = save_keyword_index(build_postings(catalog_df), warehouse)
    with checkpointed() as checkpoints:
        assert_rows_equal(
            search_by_keywords(catalog_df, queries_df, index).rows(),
            sql_rows(input_dir, "keyword_search"),
        )
    assert get_shuffle_row_counts(checkpoints, "digest") and not get_shuffle_row_counts(
        checkpoints, "digest", "facets"
    )
