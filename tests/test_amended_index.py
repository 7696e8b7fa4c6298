"""Tests that small catalog updates are indexed incrementally, with the same search results as a rebuild."""

import pytest
from pyspark.sql.functions import expr

from skuloom.operators.postings import build_postings, find_changed_products
from skuloom.plans import tables
from skuloom.plans.current import current_catalog, publish_products
from skuloom.queries.search import search_amended_index
from tests.support import (
    assert_rows_equal,
    make_df,
    make_product_records,
    rows,
    sql_rows,
    stop,
    stored,
    collect_tuples,
    write_tables,
)
from tests.test_harvest import pages


@pytest.fixture
def indexed(spark, warehouse):
    """Return a warehouse with 40 indexed products."""
    records = make_product_records(
        *({"name": f"Beaker no{i}", "attributes": "low form"} for i in range(1, 41))
    )
    publish_products(warehouse, make_df(spark, "catalog_products", records))
    return warehouse


def rename_products(warehouse, name, condition):
    return current_catalog(warehouse).withColumn(
        "name", expr(f"if({condition}, '{name}', name)")
    )


def get_amended_skus(warehouse):
    return {
        sku for (sku,) in collect_tuples(warehouse.read(tables.AMENDED_POSTINGS), "sku")
    }


def test_amended_index_ranking_matches_sql_on_repaired_catalog(
    spark, data_dir, warehouse, tmp_path
):
    actual = search_amended_index(spark, data_dir, warehouse)
    assert (
        len(warehouse.versions(tables.POSTINGS)) == 1
        and not warehouse.read(tables.OUTDATED_PRODUCTS).isEmpty()
    )
    products = rows(current_catalog(warehouse))
    queries = stored(data_dir, "search_queries")
    repaired_dir = write_tables(
        tmp_path / "repaired", catalog_products=products, search_queries=queries
    )
    assert_rows_equal(actual, sql_rows(repaired_dir, "keyword_search"))
