"""Build price history from the feed and detect price outliers in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lag, row_number

from skuloom.functions import fields
from skuloom.functions.text import trimmed
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import repartition_by_chunk, assign_range_chunks
from skuloom.runtime import materialize

_QUANTILE_ACCURACY = 10_000


def extract_price_quotes(feed: DataFrame) -> DataFrame:
    """Return ``(sku, quoted_at, src_order, price)`` for feed rows with a SKU and a parseable price.

    The parsed rows are materialized so that parsing runs only once.
    """
    return materialize(
        feed.select(
            trimmed("sku").alias("sku"),
            coalesce("exported_at", "received_at").alias("quoted_at"),
            "src_order",
            fields.price("price_raw").alias("price"),
        )
    ).filter("sku IS NOT NULL AND price IS NOT NULL")


def _find_run_starts(quotes: DataFrame) -> DataFrame:
    """Return the first quote of each price run, detected independently within each range chunk."""
    chunk_window = Window.partitionBy("sku", "chunk")
    ordered_window = chunk_window.orderBy("quoted_at", "src_order")
    return (
        repartition_by_chunk(
            assign_range_chunks(quotes, ["sku"], ["quoted_at", "src_order"])
        )
        .withColumns(
            {
                "position": row_number().over(ordered_window).cast("bigint"),
                "price_before": lag("price").over(ordered_window),
                "chunk_rows": count("*").over(chunk_window),
            }
        )
        .filter("NOT price <=> price_before")
        .withColumn("run", row_number().over(ordered_window))
        .select("sku", "chunk", "run", "price", "quoted_at", "position", "chunk_rows")
    )


def _summarize_chunk_boundaries(run_starts: DataFrame) -> DataFrame:
    """Compute the per-chunk metadata needed to merge runs for SKUs that span a chunk boundary.

    ``continues`` flags a chunk whose first run started in an earlier chunk, ``runs_before`` counts
    the preceding runs, and ``end_at`` and ``end_position`` mark the end of the chunk's last run.
    """
    window_spec = "PARTITION BY sku ORDER BY chunk"
    over_earlier_chunks = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_later_chunks = "OVER (PARTITION BY sku ORDER BY chunk DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    boundary_skus = run_starts.groupBy("chunk").agg(F.min("sku").alias("sku"))
    chunk_stats = (
        run_starts.join(broadcast(boundary_skus), "sku", "left_semi")
        .groupBy("sku", "chunk", "chunk_rows")
        .agg(
            expr("count(*) AS n_runs"),
            expr("min_by(price, run) AS first_price"),
            expr("max_by(price, run) AS last_price"),
            expr("min(struct(position, quoted_at)) AS first_start"),
            expr("min(if(run > 1, struct(position, quoted_at), NULL)) AS second_start"),
        )
    )
    return (
        chunk_stats.selectExpr(
            "*",
            f"first_price <=> lag(last_price) OVER ({window_spec}) AS continues",
            f"coalesce(sum(chunk_rows) {over_earlier_chunks}, 0) AS rows_before",
            "sum(chunk_rows) OVER (PARTITION BY sku) AS all_rows",
        )
        .selectExpr("*", "if(continues, second_start, first_start) AS own_start")
        .selectExpr(
            "sku",
            "chunk",
            "continues",
            f"coalesce(sum(n_runs - int(continues)) {over_earlier_chunks}, 0) - int(continues) AS runs_before",
            f"min(own_start.quoted_at) {over_later_chunks} AS end_at",
            f"coalesce(min(rows_before + own_start.position) {over_later_chunks}, all_rows + 1) - rows_before AS end_position",
        )
    )


def build_price_runs(quotes: DataFrame) -> DataFrame:
    """Return one row per price run, a period in which a SKU's price did not change (SCD Type 2).

    Quotes are ordered by their price list's export time, so late-arriving lists sort correctly.
    Runs are detected per chunk and merged across chunk boundaries (one boundary per task).
    """
    run_starts = materialize(_find_run_starts(quotes))
    over_chunk_runs = "OVER (PARTITION BY sku, chunk ORDER BY run)"
    return (
        repartition_by_chunk(run_starts)
        .join(
            broadcast(_summarize_chunk_boundaries(run_starts)), ["sku", "chunk"], "left"
        )
        .filter("run > 1 OR continues IS NOT TRUE")
        .selectExpr(
            "sku",
            "run + coalesce(runs_before, 0L) AS version",
            "price",
            "quoted_at AS valid_from",
            f"coalesce(lead(quoted_at) {over_chunk_runs}, end_at) AS valid_to",
            f"coalesce(lead(position) {over_chunk_runs}, end_position, chunk_rows + 1) - position AS n_rows",
        )
    )


def find_changed_runs(
    runs: DataFrame, quotes: DataFrame, new_quotes: DataFrame
) -> DataFrame:
    """Return the runs to upsert when ``new_quotes`` is added to the ``quotes`` that ``runs`` was built from.

    Each SKU is reprocessed only from its earliest new quote onwards. A single placeholder quote
    represents the earlier part of the run active at that time, so in-order quotes do not re-sort
    a long history. Adding quotes never reduces the number of runs, so no deletes are needed.
    """
    cutoffs = Lookup(new_quotes.groupBy("sku").agg(F.min("quoted_at").alias("since")))
    affected_runs = materialize(
        cutoffs.join_to(runs, ["sku"]).filter("valid_to IS NULL OR valid_to >= since")
    )
    placeholder_quotes = affected_runs.filter("valid_from < since").selectExpr(
        "sku", "valid_from AS quoted_at", "0L AS src_order", "price"
    )
    affected_quotes = (
        cutoffs.join_to(quotes, ["sku"]).filter("quoted_at >= since").drop("since")
    )
    replay_quotes = materialize(placeholder_quotes.unionByName(affected_quotes))

    offsets = (
        affected_runs.select("sku", "version", "n_rows")
        .union(replay_quotes.selectExpr("sku", "NULL", "-1L"))
        .groupBy("sku")
        .agg(
            expr("min(version) - 1 AS runs_before"), expr("sum(n_rows) AS rows_before")
        )
    )
    adjusted_columns = {
        "version": expr("version + coalesce(runs_before, 0L)"),
        "n_rows": expr("n_rows + if(version = 1, coalesce(rows_before, 0L), 0L)"),
    }
    rebuilt_runs = Lookup(offsets).join_to(
        build_price_runs(replay_quotes.unionByName(new_quotes)), ["sku"], "left"
    )
    return (
        rebuilt_runs.withColumns(adjusted_columns)
        .select(runs.columns)
        .subtract(affected_runs.select(runs.columns))
    )


def _category_medians(priced_products: DataFrame, min_products: int) -> DataFrame:
    """Compute each category's exact median price without shuffling all of its prices to one task.

    Approximate percentiles give lower and upper bounds for each median. Prices outside the bounds
    are only counted, leaving a few distinct prices near the median to sort.
    """
    margin = f"2D / {_QUANTILE_ACCURACY}"
    bounds_expr = expr(
        f"percentile_approx(price, array(0.5D - {margin}, 0.5D + {margin}), {_QUANTILE_ACCURACY})"
    )
    median_bounds = priced_products.groupBy("category").agg(
        bounds_expr.alias("bracket"), expr("count(*) AS n")
    )
    price_bin = "CASE WHEN price < bracket[0] THEN 0D WHEN price > bracket[1] THEN double('inf') ELSE price END"
    return (
        Lookup(median_bounds.filter(f"n >= {min_products}"))
        .join_to(priced_products.select("category", "price", "sku"), ["category"])
        .groupBy("category", "n", expr(f"{price_bin} AS stand_in"))
        .agg(expr("count(*) AS n_here"), expr("min(price) AS price"))
        .selectExpr(
            "*", "sum(n_here) OVER (PARTITION BY category ORDER BY price) AS n_so_far"
        )
        .groupBy("category")
        .agg(
            expr("min(if(2 * n_so_far >= n, price, NULL)) AS lower_middle"),
            expr("min(if(2 * n_so_far > n, price, NULL)) AS upper_middle"),
        )
        .selectExpr("category", "lower_middle / 2 + upper_middle / 2 AS median_price")
    )


def find_outliers(
    catalog: DataFrame, factor: float = 20.0, min_products: int = 5
) -> DataFrame:
    """Return products priced more than ``factor`` times above or below their category's exact median."""
    priced_products = catalog.filter(
        "category IS NOT NULL AND price > 0 AND price < double('inf')"
    )
    return (
        Lookup(_category_medians(priced_products, min_products))
        .join_to(
            priced_products.select("sku", "name", "category", "price"), ["category"]
        )
        .filter(f"price > median_price * {factor}D OR price < median_price / {factor}D")
        .selectExpr(
            "sku",
            "name",
            "category",
            "price",
            "median_price",
            "price / median_price AS ratio",
        )
    )
