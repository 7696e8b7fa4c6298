"""Queries that write, validate and update the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.operators.catalog_changes import compare_catalogs
from skuloom.operators.normalization import Normalization
from skuloom.operators.prices import find_outliers
from skuloom.operators.vector_index import nearest_neighbours
from skuloom.plans import learning, tables
from skuloom.plans.normalize import upsert_feed
from skuloom.plans.reconcile import reconcile_catalog
from skuloom.queries import inputs
from skuloom.sources.catalog import build_corpus, publish_catalog
from skuloom.sources.warehouse import Warehouse


def catalog_write(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the catalog against the product table's constraints and publish it."""
    return publish_catalog(
        warehouse or Warehouse.scratch(spark),
        tables.PRODUCTS,
        inputs.catalog(spark, data_dir),
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog as a text corpus keyed by SKU."""
    return build_corpus(inputs.catalog(spark, data_dir))


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates that a rebuild from the feed would produce."""
    rebuilt = Normalization(*inputs.read_feed_and_aliases(spark, data_dir)).products
    return compare_catalogs(inputs.catalog(spark, data_dir), rebuilt)


def feed_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed and publish the catalog, preserving descriptions and products absent from the feed."""
    catalog = inputs.catalog(spark, data_dir)
    return upsert_feed(
        catalog,
        *inputs.read_feed_and_aliases(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
    )


def reconcile_page_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge products created from mistyped card SKUs into their canonical products and publish the catalog."""
    return reconcile_catalog(
        inputs.catalog(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog prices far from their category's median, which are likely parsing errors."""
    return find_outliers(inputs.catalog(spark, data_dir))


def category_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each product's category from its text to help fill missing values and spot misclassifications."""
    catalog = inputs.catalog(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    return learning.propose_categories(
        catalog, aliases, warehouse or Warehouse.scratch(spark)
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five nearest neighbours as potential substitutes or duplicates."""
    return nearest_neighbours(inputs.read_vectors(spark, data_dir))


def product_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group products into 64 clusters by their embeddings."""
    return learning.find_product_families(
        inputs.read_vectors(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
