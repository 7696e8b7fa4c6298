"""Read manufacturer pages saved as HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from skuloom.runtime import materialize


def _read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{html,htm}")
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "path",
        "make_valid_utf8(CAST(content AS string)) AS html",
    )


def read_page_folder(
    spark: SparkSession, folder: str, manifest: DataFrame
) -> DataFrame:
    """Read crawled pages as whole files, returning one row per file listed in the manifest.

    The manifest has ``file_name``, ``page_id``, ``url``, ``manufacturer`` and ``sku_prefix`` columns.
    """
    return (
        _read_html_files(spark, folder)
        .join(manifest, "file_name")
        .drop("file_name", "path")
    )


def read_site_folder(
    spark: SparkSession, folder: str, manufacturer: str, sku_prefix: str | None
) -> DataFrame:
    """Read one manufacturer's pages without a manifest, assigning ``page_id`` in file name order."""
    pages = _read_html_files(spark, folder)
    page_ids = (
        pages.select("path")
        .orderBy("path")
        .withColumn("page_id", monotonically_increasing_id())
    )
    return pages.join(materialize(page_ids), "path").select(
        "page_id",
        col("path").alias("url"),
        lit(manufacturer).alias("manufacturer"),
        lit(sku_prefix).cast("string").alias("sku_prefix"),
        "html",
    )
