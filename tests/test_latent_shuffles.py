"""Tests for how often the latent model's vectors are shuffled."""

from skuloom.operators.lookup import BROADCAST_LIMIT_SETTING
from skuloom.plans import indexes, tables
from tests.shuffles import published, get_shuffle_row_counts
from tests.support import make_df, make_product_records

PRODUCTS = make_product_records(*({"search_text": f"beaker no{i}"} for i in range(40)))


def test_small_upsert_does_not_shuffle_stored_vectors(spark, warehouse, no_broadcasts):
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
    indexes.publish_latent_vectors(
        make_df(spark, "catalog_products", PRODUCTS), warehouse
    )
    changed_products = make_df(
        spark,
        "sku string, search_text string",
        [("AB-10001", "beaker"), ("New", "beaker no3")],
    )
    with published(tables.LATENT_VECTORS) as upserts:
        indexes.upsert_latent_vectors(changed_products, warehouse)
    assert warehouse.read(tables.LATENT_VECTORS).count() == 41
    assert upserts and not get_shuffle_row_counts(upserts, "vector")
