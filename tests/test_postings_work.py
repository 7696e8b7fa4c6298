"""Tests for shuffle volume and parallelism when building and refreshing the full-text index."""

from skuloom.operators.postings import build_postings
from skuloom.plans import indexes, tables
from skuloom.sources.filesystem import get_total_bytes
from tests.shuffles import published, get_shuffle_row_counts
from tests.support import assert_rows_equal, make_df, make_product_records


def test_refresh_shuffles_unchanged_postings_only_on_write(spark, warehouse):
    products = make_product_records(*[{"description": "low form glass"}] * 200)
    updated_products = [
        products[0] | {"description": "tall tall glass jar"},
        *products[1:],
    ]
    catalog = make_df(spark, "catalog_products", products)
    indexes.save_keyword_index(build_postings(catalog), warehouse)
    with published(tables.POSTINGS) as writes:
        indexes.refresh_postings(
            catalog, make_df(spark, "catalog_products", updated_products[:1]), warehouse
        )
    refreshed = indexes.load_keyword_index(warehouse)
    rebuilt = indexes.save_keyword_index(
        build_postings(make_df(spark, "catalog_products", updated_products)), warehouse
    )
    assert_rows_equal(refreshed.table.rows, rebuilt.table.rows)
    assert refreshed.n_words == rebuilt.n_words
    assert sum(n_rows > 200 for n_rows in get_shuffle_row_counts(writes, "term")) == 1


def test_aggregating_term_counts_by_sku_shuffles_once(spark, warehouse):
    catalog = make_df(
        spark,
        "catalog_products",
        make_product_records(*[{"description": "low beaker"}] * 50),
    )
    index = indexes.save_keyword_index(build_postings(catalog), warehouse)
    totals = (
        index.counts_of(make_df(spark, "term string", [("low",), ("beaker",)]))
        .groupBy("sku")
        .sum("tf")
    )
    assert [total for _, total in totals.collect()] == [3] * 50
    assert len(get_shuffle_row_counts([totals], "sku")) == 1


def test_tokenization_partition_count_accounts_for_token_volume(spark, warehouse):
    products = make_df(spark, "catalog_products", make_product_records(*[{}] * 50))
    catalog = warehouse.publish("catalog", products.coalesce(1))
    conf_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(conf_key, get_total_bytes(spark, catalog.inputFiles()[0]))
    try:
        assert build_postings(catalog).rdd.getNumPartitions() == 32
    finally:
        spark.conf.unset(conf_key)
