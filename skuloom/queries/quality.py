"""Reports on the feed's data quality, prices and category spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.operators import feed_quality, prices, spellings
from skuloom.plans.normalize import report_feed_problems
from skuloom.queries import inputs
from skuloom.sources.warehouse import Warehouse


def feed_validate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a report of field-level validation errors for suppliers to correct, ordered by delivery."""
    return report_feed_problems(
        *inputs.read_feed_and_aliases(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows, deliveries, duplicates and invalid values per manufacturer."""
    return feed_quality.profile_manufacturers(
        *inputs.read_feed_and_aliases(spark, data_dir)
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a large feed cheaply using approximate distinct counts and price quantiles."""
    return feed_quality.sketch_manufacturers(inputs.feed(spark, data_dir))


def notation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile suppliers' package size and price formats, identifying those that cannot be parsed."""
    return feed_quality.profile_formats(inputs.feed(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's price history with validity intervals."""
    return prices.build_price_runs(
        prices.extract_price_quotes(inputs.feed(spark, data_dir))
    )


def category_variants_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category spellings for each product name, flagging names with conflicting categories."""
    return spellings.variants_by_name(*inputs.read_feed_and_aliases(spark, data_dir))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alias mapping for each unrecognized category spelling."""
    return spellings.suggest_aliases(*inputs.read_feed_and_aliases(spark, data_dir))


def category_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a draft category alias table using only the feed."""
    return spellings.group_spellings(inputs.feed(spark, data_dir))
