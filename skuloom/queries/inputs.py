"""Readers for the query input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read supplier price lists, parsed into columns but not yet cleaned."""
    return read_table(spark, data_dir, "feed_rows", spread=True)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the category alias lookup table."""
    return read_table(spark, data_dir, "category_aliases")


def read_feed_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the normalization inputs: the supplier feed and category aliases."""
    return feed(spark, data_dir), aliases(spark, data_dir)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current product catalog."""
    return read_table(spark, data_dir, "catalog_products")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page snapshots fetched from manufacturer sites."""
    return read_table(spark, data_dir, "snapshot_pages", spread=True)


def queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the queries for batch search."""
    return read_table(spark, data_dir, "search_queries")


def read_catalog_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the search inputs: the catalog and queries."""
    return catalog(spark, data_dir), queries(spark, data_dir)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw requests to the search endpoint."""
    return read_table(spark, data_dir, "search_requests", spread=True)


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product embeddings generated by an external text model."""
    return read_table(spark, data_dir, "product_vectors", spread=True)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read graded relevance labels for query-product pairs."""
    return read_table(spark, data_dir, "relevance_labels")


def read_sentence_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files of pretrained sentence embedding models."""
    return read_table(spark, data_dir, "sentence_model")
