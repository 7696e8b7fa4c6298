"""Warehouse table names and helpers for publishing audit logs and metrics."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from skuloom.operators.audit import format_log_messages
from skuloom.sources.warehouse import Warehouse

# The current catalog, overwritten or updated by batch jobs and read by search.
PRODUCTS = "products"

# State tables published together with a catalog version.
APPLIED_PAGES = "applied_pages"
FOLDED_SKUS = "folded_skus"
RECORD_SCHEMAS = {
    APPLIED_PAGES: "url string, digest binary, crawl_no int",
    FOLDED_SKUS: "folded_sku string, sku string, n_redirected bigint",
}

# Tables maintained by streaming and crawl jobs.
STREAMED_PRODUCTS = "streamed_products"
ENRICHED_PRODUCTS = "enriched_products"
MERGED_ROWS = "merged_rows"
FEED_RECORDS = "feed_records"
PAGES = "pages"
MATCHED_CARDS = "matched_cards"
CATALOG_NUMBERS = "catalog_numbers"
PRICE_QUOTES = "price_quotes"
PRICE_HISTORY = "price_history"

# Quarantine tables. Every row includes a rejection reason.
REFUSED_FILES = "refused_files"
REFUSED_REQUESTS = "refused_requests"
REJECTED_ROWS = "rejected_rows"
REJECTED_PRODUCTS = "rejected_products"
REJECTED_CARDS = "rejected_cards"

# Logs and reports. Normalization publishes its counts last, so they also act as a completion marker.
FEED_LOG = "feed_log"
FEED_COUNTS = "feed_counts"
FEED_PROBLEMS = "feed_problems"
HARVEST_LOG = "harvest_log"
HARVEST_COUNTS = "harvest_counts"
CRAWL_COUNTS = "crawl_counts"
CRAWL_PREVIEW = "crawl_preview"
EMBEDDING_COUNTS = "embedding_counts"
RECONCILE_LOG = "reconcile_log"
DAILY_FEED_QUALITY = "daily_feed_quality"
HOURLY_TRAFFIC = "hourly_traffic"

# Indexes and models.
POSTINGS = "postings"
OUTDATED_PRODUCTS = "outdated_products"
AMENDED_POSTINGS = "amended_postings"
WORD_PREFIXES = "word_prefixes"
VOCABULARY = "vocabulary"
TERM_WEIGHTS = "term_weights"
SKU_KEYS = "sku_keys"
FACET_MEMBERS = "facet_members"
FACET_SIZES = "facet_sizes"
LATENT_TERMS = "latent_terms"
LATENT_STRENGTHS = "latent_strengths"
LATENT_VECTORS = "latent_vectors"
LATENT_INDEX = "latent_index"
EMBEDDING_INDEX = "embedding_index"
SENTENCE_VECTORS = "sentence_vectors"
PRODUCT_EMBEDDINGS = "product_embeddings"
SENTENCE_INDEX = "sentence_index"
CLUSTER_MEANS = "cluster_means"
CATEGORY_MODEL = "category_model"
CATEGORY_PROPOSALS = "category_proposals"
CATEGORY_ACCURACY = "category_accuracy"
RANKING_WEIGHTS = "ranking_weights"
RANKING_REPORT = "ranking_report"

# Search results and responses.
SEARCH_RESULTS = "search_results"
SEARCH_DOCUMENTS = "search_documents"
REPLIES = "replies"
REQUEST_RESULTS = "request_results"


def publish_audit_log(
    warehouse: Warehouse, name: str, audit_log: DataFrame, templates: dict[str, str]
) -> DataFrame:
    """Overwrite an audit log table and its human-readable copy, ``<name>_text``."""
    published_log = warehouse.publish(name, audit_log)
    warehouse.publish(
        f"{name}_text",
        format_log_messages(published_log, templates),
        file_format="text",
    )
    return published_log


def publish_metrics(
    warehouse: Warehouse, name: str, counts: Mapping[str, int]
) -> DataFrame:
    """Overwrite a metrics table with ``(metric, value)`` rows."""
    metrics = pa.table(
        {"metric": list(counts), "value": pa.array(counts.values(), pa.int64())}
    )
    return warehouse.publish(name, warehouse.spark.createDataFrame(metrics).coalesce(1))
