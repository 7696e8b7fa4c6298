"""Harvest and reconciliation avoid shuffling the catalog and do no unnecessary indexing."""

import pytest

from skuloom.operators.enrichment import Harvest
from skuloom.operators.postings import build_postings
from skuloom.operators.reconciliation import Reconciliation
from skuloom.plans import tables
from skuloom.sources.catalog import get_catalog_bucket_spec, publish_catalog
from tests.shuffles import get_shuffle_row_counts
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_tuples
from tests.test_harvest import make_card_html, pages
from tests.test_reconciliation import PRODUCTS


@pytest.fixture
def more_partitions_than_buckets(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 7)
    yield
    spark.conf.set(conf_key, original_value)


def test_harvest_and_reconciliation_do_not_shuffle_products(
    spark, warehouse, no_broadcasts, more_partitions_than_buckets
):
    catalog_df = publish_catalog(
        warehouse, tables.PRODUCTS, make_df(spark, "catalog_products", PRODUCTS)
    )
    harvest = Harvest(
        catalog_df,
        pages(spark, (1, "AB-", make_card_html("AB-12345", description="Low"))),
    )
    for products_df in (
        harvest.update("run").stored,
        Reconciliation(catalog_df).catalog(),
    ):
        bucketed_df = get_catalog_bucket_spec(products_df).arrange(products_df)
        assert bucketed_df.collect() and not get_shuffle_row_counts(
            [bucketed_df], "search_text"
        )


def test_postings_are_aggregated_within_each_product_row(spark):
    # Synthetic edge cases: a duplicate SKU, a null SKU, and a product with no tokens.
    records = [
        ("A", "b a Ḃ", None, "a"),
        ("A", "b b", "", None),
        (None, "x", None, None),
        ("?", None, None, "-"),
    ]
    products_df = make_df(
        spark, "sku string, name string, description string, attributes string", records
    )
    postings_df = build_postings(products_df, sized=True)
    assert_rows_equal(postings_df.drop("product_words"), build_postings(products_df))
    assert set(collect_tuples(postings_df, "sku", "product_words")) == {
        (None, 1),
        ("A", 8),
    }
    assert collect_tuples(postings_df, "sku", "field", "term", "tf", "positions") == [
        (None, "name", "x", 1, [0]),
        ("A", "attributes", "a", 1, [0]),
        ("A", "name", "a", 1, [1]),
        ("A", "name", "b", 4, [0, 0, 1, 2]),
        ("A", "sku", "a", 2, [0, 0]),
    ]
    assert "keys=[term" not in get_physical_plan(postings_df)
