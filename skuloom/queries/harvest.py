"""Queries that enrich the catalog from manufacturer pages, covering individual steps and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.operators.audit import HARVEST_MESSAGE_TEMPLATES
from skuloom.operators.cards import (
    diff_consecutive_fetches,
    extract_cards,
    fetch_quarter,
    list_fetch_quarters,
)
from skuloom.operators.enrichment import Harvest, rejected_cards
from skuloom.operators.matching import CardMatching
from skuloom.operators.normalization import Normalization
from skuloom.operators.reconciliation import with_folded_skus
from skuloom.plans import tables
from skuloom.plans.current import current_catalog, folded_skus
from skuloom.plans.harvest import harvest_into_catalog, harvest_pages
from skuloom.plans.ingest import ingest
from skuloom.plans.reconcile import reconcile_current_catalog
from skuloom.queries import inputs
from skuloom.runtime import materialize
from skuloom.sources.catalog import publish_catalog
from skuloom.sources.warehouse import Warehouse

_PRODUCT_COLUMNS = (
    "sku",
    "name",
    "manufacturer",
    "category",
    "category_imputed",
    "pack_qty",
    "pack_unit",
    "price",
)
_CARD_COLUMNS = ("description", "specs", "description_source")


def _build_harvest(spark: SparkSession, data_dir: str) -> Harvest:
    return Harvest(inputs.catalog(spark, data_dir), inputs.pages(spark, data_dir))


def _build_card_matching(spark: SparkSession, data_dir: str) -> CardMatching:
    return CardMatching(
        materialize(card_extract(spark, data_dir)), inputs.catalog(spark, data_dir)
    )


def card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per product card, with its SKU, name, description and specifications."""
    return extract_cards(inputs.pages(spark, data_dir))


def card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards added, removed or modified between consecutive fetches of a page."""
    return diff_consecutive_fetches(
        inputs.pages(spark, data_dir), card_extract(spark, data_dir)
    )


def card_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card to a product and report whether the match was exact, fuzzy or not found."""
    matched = _build_card_matching(spark, data_dir).matched_cards()
    return matched.select(
        "page_id", "card_no", "sku_raw", "sku", "method", "n_candidates"
    )


def sku_match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card with its exact SKU match, if any."""
    return (
        _build_card_matching(spark, data_dir)
        .exact_matches()
        .select("page_id", "card_no", "sku_raw", "sku")
    )


def sku_match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards without an exact match, each with its fuzzy match if exactly one SKU is a single typo away."""
    return card_match(spark, data_dir).filter("method != 'exact'").drop("method")


def ambiguous_card_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidates for manual review when a mistyped SKU matches multiple products."""
    return _build_card_matching(spark, data_dir).ambiguous_candidates()


def name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched cards whose product name differs from the catalog's."""
    mismatches = _build_harvest(spark, data_dir).name_mismatches
    return mismatches.select(
        "page_id", "card_no", "sku", "method", "catalog_name", "card_name"
    )


def enrich_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched products with their updated description, specifications and search text."""
    return _build_harvest(spark, data_dir).updated.select(
        "sku", "name", *_CARD_COLUMNS, "search_text", "n_cards"
    )


def append_unmatched(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create products from unmatched cards and quarantine cards without a SKU or name."""
    harvest = _build_harvest(spark, data_dir)
    (warehouse or Warehouse.scratch(spark)).publish(
        tables.REJECTED_CARDS, rejected_cards(harvest.cards)
    )
    return harvest.inserted.selectExpr(
        "sku",
        "name",
        "manufacturer",
        "price_missing",
        *_CARD_COLUMNS,
        "note",
        "search_text",
        "page_id",
        "card_no",
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products still missing a description for each harvested manufacturer."""
    return _build_harvest(spark, data_dir).coverage()


def harvest_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the enrichment audit log as a table and as text."""
    audit_log = _build_harvest(spark, data_dir).decisions()
    return tables.publish_audit_log(
        warehouse or Warehouse.scratch(spark),
        tables.HARVEST_LOG,
        audit_log,
        HARVEST_MESSAGE_TEMPLATES,
    )


def harvest_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run enrichment end to end and publish the new catalog, index, audit log, rejects and metrics."""
    catalog = inputs.catalog(spark, data_dir)
    pages = inputs.pages(spark, data_dir)
    return harvest_pages(catalog, pages, warehouse or Warehouse.scratch(spark))


def successive_harvests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run one incremental harvest per UTC quarter of fetched pages and return the final catalog."""
    warehouse = warehouse or Warehouse.scratch(spark)
    pages = inputs.pages(spark, data_dir)
    if not warehouse.versions(tables.PRODUCTS):
        history_exprs = ("string(NULL) AS inserted_in", "0 AS n_runs")
        publish_catalog(
            warehouse,
            tables.PRODUCTS,
            inputs.catalog(spark, data_dir).selectExpr("*", *history_exprs),
        )
    for quarter in list_fetch_quarters(pages):
        harvest_into_catalog(
            pages.filter(fetch_quarter() == quarter), warehouse.for_run(quarter)
        )
    return current_catalog(warehouse)


def harvest_and_reconcile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run quarterly harvests, reconciling after each. Later cards with a merged SKU enrich the canonical product."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catalog = inputs.catalog(spark, data_dir)
    pages = inputs.pages(spark, data_dir)
    if not warehouse.versions(tables.PRODUCTS):
        publish_catalog(warehouse, tables.PRODUCTS, catalog)
    for quarter in list_fetch_quarters(pages):
        harvest_into_catalog(
            pages.filter(fetch_quarter() == quarter),
            warehouse.for_run(quarter),
            use_folds=True,
        )
        reconcile_current_catalog(warehouse.for_run(quarter))
    return with_folded_skus(
        current_catalog(warehouse).select(*catalog.columns), folded_skus(warehouse)
    )


def ingest_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the catalog from scratch by normalizing the feed and enriching it from the pages."""
    pages = inputs.pages(spark, data_dir)
    catalog = ingest(
        *inputs.read_feed_and_aliases(spark, data_dir),
        pages,
        warehouse or Warehouse.scratch(spark),
    )
    provenance_cols = ("category_raw", "pack_raw", "src_order")
    return catalog.selectExpr(
        *_PRODUCT_COLUMNS,
        "price_missing",
        "attributes",
        *_CARD_COLUMNS,
        "note",
        "search_text",
        *provenance_cols,
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion counts covering every feed row and card, without publishing anything."""
    normalization = Normalization(*inputs.read_feed_and_aliases(spark, data_dir))
    products = normalization.typed.select("sku", "name")
    return normalization.counts().unionByName(
        Harvest(products, inputs.pages(spark, data_dir)).counts()
    )
