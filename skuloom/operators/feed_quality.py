"""Feed data quality reports for suppliers and maintainers of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, expr, isnull, lit, when

from skuloom.functions import fields
from skuloom.functions.text import squeezed, trimmed
from skuloom.operators.dedup import deduplicate_exact_rows
from skuloom.operators.standardize import with_category, with_price

_MICROS_PER_DAY = 24 * 3600 * 1_000_000


def _manufacturer() -> Column:
    return coalesce(squeezed("manufacturer"), lit("")).alias("manufacturer")


def _is_blank(column: str) -> Column:
    return isnull(trimmed(column))


def find_problems(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per field value that is missing, unparseable or likely to be parsed incorrectly."""
    checks = {
        "sku": when(_is_blank("sku"), "missing_sku"),
        "name": when(_is_blank("name"), "missing_name"),
        "manufacturer": when(_is_blank("manufacturer"), "missing_manufacturer"),
        "category_raw": when(expr("category_status = 'unknown'"), "unknown_category"),
        "pack_raw": when(
            fields.package_notation("pack_raw") == "other", "unreadable_package"
        ),
        "price_raw": when(_is_blank("price_raw"), "missing_price")
        .when(isnull(fields.price("price_raw")), "unreadable_price")
        .when(fields.price_is_suspect("price_raw"), "suspect_price"),
    }
    checked = with_category(feed, aliases).withColumns(
        {f"{column}_problem": check for column, check in checks.items()}
    )
    stack_args = ", ".join(f"{column}_problem, {column}" for column in checks)
    unpivoted = checked.selectExpr(
        "src_order",
        "delivery_id",
        f"stack({len(checks)}, {stack_args}) AS (problem, raw_value)",
    )
    return unpivoted.filter("problem IS NOT NULL")


def profile_manufacturers(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count rows, duplicates and missing values per manufacturer.

    Identical rows are evaluated once and weighted by their number of copies.
    """

    def weighted_count_if(condition: str, name: str) -> Column:
        return expr(f"sum(if({condition}, n_copies, 0)) AS {name}")

    cleaned = with_category(deduplicate_exact_rows(feed), aliases).select(
        _manufacturer(),
        trimmed("sku").alias("sku"),
        "n_copies",
        "category_status",
        fields.package_quantity("pack_raw").alias("pack_qty"),
        fields.price("price_raw").alias("price"),
    )
    metrics = cleaned.groupBy("manufacturer").agg(
        expr("sum(n_copies) AS n_rows"),
        expr("count(DISTINCT sku) AS n_skus"),
        expr("sum(n_copies - 1) AS n_repeats"),
        weighted_count_if("category_status = 'blank'", "n_blank_category"),
        weighted_count_if("category_status = 'unknown'", "n_unknown_category"),
        weighted_count_if("pack_qty IS NULL", "n_no_package"),
        weighted_count_if("price IS NULL", "n_no_price"),
    )
    delivery_counts = feed.groupBy(_manufacturer()).agg(
        expr("count(DISTINCT delivery_id) AS n_deliveries")
    )
    return metrics.join(delivery_counts, "manufacturer").select(
        *metrics.columns[:2], "n_deliveries", *metrics.columns[2:]
    )


def sketch_manufacturers(feed: DataFrame) -> DataFrame:
    """Estimate distinct counts and price quantiles per manufacturer in one pass, using fixed-size sketches."""
    cleaned = feed.select(
        _manufacturer(),
        trimmed("sku").alias("sku"),
        squeezed("name").alias("name"),
        fields.price("price_raw").alias("price"),
    )
    estimates = cleaned.groupBy("manufacturer").agg(
        expr("count(*) AS n_rows"),
        expr("hll_sketch_estimate(hll_sketch_agg(sku, 14)) AS n_skus"),
        expr("hll_sketch_estimate(hll_sketch_agg(name, 14)) AS n_names"),
        expr("percentile_approx(price, array(0.5D, 0.95D), 2000) AS quantiles"),
    )
    return estimates.selectExpr(
        "* EXCEPT (quantiles)", "quantiles[0] AS price_p50", "quantiles[1] AS price_p95"
    )


def profile_formats(feed: DataFrame) -> DataFrame:
    """Count rows and parse failures for each package and price format pattern."""
    value_counts = (
        feed.unpivot("src_order", ["pack_raw", "price_raw"], "field", "raw")
        .groupBy("field", "raw")
        .agg(expr("count(*) AS n"), expr("min(src_order) AS src_order"))
    )
    parsed_value = when(
        expr("field = 'pack_raw'"), fields.package_quantity("raw")
    ).otherwise(fields.price("raw"))
    return (
        value_counts.withColumns(
            {"shape": fields.notation_shape("raw"), "reading": parsed_value}
        )
        .groupBy("field", "shape")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(reading IS NULL, n, 0)) AS n_unread"),
            expr("min_by(raw, src_order) AS example"),
        )
    )


def daily_quality(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count invalid and late rows per UTC export date and manufacturer, for a batch or streaming feed."""
    exported = "unix_micros(coalesce(exported_at, received_at))"
    day = expr(
        f"date_from_unix_date(int(({exported} - pmod({exported}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )
    return (
        with_price(with_category(feed, aliases))
        .groupBy(day.alias("day"), _manufacturer())
        .agg(
            expr("count(*) AS n_rows"),
            count_if(_is_blank("sku")).alias("n_no_sku"),
            expr("count_if(category_status = 'unknown') AS n_unknown_category"),
            expr("count_if(price_missing) AS n_no_price"),
            expr(
                f"count_if(unix_micros(received_at) - {exported} > {_MICROS_PER_DAY}) AS n_late"
            ),
        )
    )
