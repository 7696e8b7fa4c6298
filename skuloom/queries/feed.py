"""Supplier feed normalization queries, covering individual steps and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions.fields import package_notation
from skuloom.functions.text import empty_to_null
from skuloom.operators import dedup, near_duplicates, standardize
from skuloom.operators.audit import FEED_MESSAGE_TEMPLATES
from skuloom.operators.normalization import Normalization
from skuloom.plans import tables
from skuloom.plans.normalize import normalize_feed
from skuloom.queries import inputs
from skuloom.schemas import NORMALIZED_COLUMNS
from skuloom.sources.warehouse import Warehouse


def whitespace_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in each feed row's SKU, name and manufacturer."""
    return standardize.clean_whitespace(inputs.feed(spark, data_dir)).select(
        "src_order", "sku", "name", "manufacturer"
    )


def category_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's canonical category and alias lookup status."""
    categorized = standardize.with_category(
        *inputs.read_feed_and_aliases(spark, data_dir)
    )
    return categorized.selectExpr("src_order", "category", "category_status AS status")


def package_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's package size into quantity and unit, and identify its source format."""
    return standardize.with_package(inputs.feed(spark, data_dir)).select(
        "src_order",
        empty_to_null("pack_raw").alias("pack_raw"),
        "pack_qty",
        "pack_unit",
        package_notation("pack_raw").alias("notation"),
    )


def price_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's price as a number, flagging missing or invalid values."""
    return standardize.with_price(inputs.feed(spark, data_dir)).select(
        "src_order", "price", "price_missing"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical feed rows and count the copies of each."""
    return dedup.deduplicate_exact_rows(inputs.feed(spark, data_dir))


def sku_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the feed into one raw record per SKU and quarantine rows without a SKU."""
    feed = inputs.feed(spark, data_dir)
    (warehouse or Warehouse.scratch(spark)).publish(
        tables.REJECTED_ROWS, dedup.rows_without_sku(feed)
    )
    return dedup.merge_by_sku(feed)


def merge_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicate row had no effect, filled a missing value or was overridden in a conflict."""
    feed = inputs.feed(spark, data_dir)
    return dedup.explain_merge(feed, dedup.merge_by_sku(feed, with_origins=True))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop SKU-suffix duplicates from the merged records, listing them on each surviving record."""
    flagged = dedup.mark_suffix_duplicates(
        dedup.merge_by_sku(inputs.feed(spark, data_dir))
    )
    return flagged.filter("duplicate_of IS NULL").drop("duplicate_of", "n_rows")


def typed_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate, clean and cast the feed, quarantining products without a name or manufacturer."""
    normalization = Normalization(*inputs.read_feed_and_aliases(spark, data_dir))
    (warehouse or Warehouse.scratch(spark)).publish(
        tables.REJECTED_PRODUCTS, normalization.rejected_products
    )
    return normalization.typed


def category_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category after imputation, with the donor SKU for imputed values."""
    imputed = standardize.impute_categories(
        Normalization(*inputs.read_feed_and_aliases(spark, data_dir)).typed
    )
    return imputed.select("sku", "name", "category", "category_imputed", "donor_sku")


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable text for each product in the feed."""
    return Normalization(
        *inputs.read_feed_and_aliases(spark, data_dir)
    ).products.select("sku", "search_text")


def dedup_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the normalization audit log as a table and as text."""
    audit_log = Normalization(
        *inputs.read_feed_and_aliases(spark, data_dir)
    ).decisions()
    return tables.publish_audit_log(
        warehouse or Warehouse.scratch(spark),
        tables.FEED_LOG,
        audit_log,
        FEED_MESSAGE_TEMPLATES,
    )


def normalize_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run normalization end to end and publish the product table, index, audit log, rejects and metrics."""
    catalog = normalize_feed(
        *inputs.read_feed_and_aliases(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
    )
    return catalog.selectExpr(*NORMALIZED_COLUMNS)


def near_duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that differ only by one or two typos in their SKUs."""
    return near_duplicates.near_duplicate_pairs(
        dedup.merge_by_sku(inputs.feed(spark, data_dir))
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each SKU to the canonical SKU in its connected component of near duplicates."""
    return near_duplicates.cluster_duplicates(
        dedup.merge_by_sku(inputs.feed(spark, data_dir))
    )
