"""Skew-resistant ranking and window operations that avoid sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize, get_task_count

Order = Sequence[Column | str]

_RANKS_PER_BAND = 4096


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest per-group rank limit that Spark applies before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank``.

    If ``limit`` exceeds ``get_window_group_limit``, large groups are ranked across multiple tasks.
    """
    if limit > get_window_group_limit(df.sparkSession):
        ranked = with_rank(df, keys, order)
    else:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    return ranked.filter(f"rank <= {limit}")


def _band(rank: str) -> str:
    """Return SQL for a rank's band. Bands double in size until they hold ``_RANKS_PER_BAND`` ranks."""
    return f"ceil(log2(least({rank}, {_RANKS_PER_BAND}))) + ({rank} - 1) DIV {_RANKS_PER_BAND}"


def join_top_per_group(
    requests: DataFrame, df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Join each request to the top ``depth`` rows of its group, with their ``rank``.

    Each group is ranked once and truncated to its maximum requested depth. The join key includes a
    rank band, so a large request is spread across tasks and does not slow down small ones.
    """
    depths = Lookup(
        requests.groupBy(*keys).agg(expr("max(depth) AS _depth")),
        depth="coalesce(max(_depth), 1)",
    )
    ranked = top_per_group(
        depths.join_to(df, keys), keys, order, depths.stats["depth"]
    ).filter("rank <= _depth")
    top_n = Lookup(
        ranked.selectExpr("* EXCEPT (_depth)", f"{_band('rank')} AS _band"),
        last="coalesce(max(rank), 1)",
    )
    capped_depth = f"least(depth, {top_n.stats['last']})"
    request_bands = requests.selectExpr(
        "*", f"explode(sequence(0L, {_band(capped_depth)})) AS _band"
    )
    return (
        top_n.join_to(request_bands, [*keys, "_band"])
        .filter("rank <= depth")
        .drop("_band")
    )


def assign_range_chunks(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition rows into similarly sized chunks and add the partition ID as ``chunk``.

    A window partitioned by the keys and ``chunk`` is bounded regardless of group size. Only one group
    can span each boundary, so only one row per boundary has to be carried to the next chunk.
    """
    partitioned = df.repartitionByRange(get_task_count(df.sparkSession), *keys, *order)
    return materialize(partitioned.withColumn("chunk", spark_partition_id()))


def repartition_by_chunk(chunks: DataFrame) -> DataFrame:
    """Put each chunk in its own partition; hash partitioning could colocate two chunks of a hot key."""
    return chunks.repartitionById(get_task_count(chunks.sparkSession), "chunk")


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous_<column>``, the ``lag`` of a column within each group. Values must be small and non-null."""
    chunks = assign_range_chunks(df, keys, order)
    boundary_values = (
        chunks.groupBy(*keys, "chunk")
        .agg(max_by(column, struct(*order)).alias("_carried"))
        .withColumn(
            "_carried", lag("_carried").over(Window.partitionBy(*keys).orderBy("chunk"))
        )
        .filter("_carried IS NOT NULL")
    )
    lag_in_chunk = lag(column).over(Window.partitionBy(*keys, "chunk").orderBy(*order))
    joined = repartition_by_chunk(chunks).join(
        broadcast(boundary_values), [*keys, "chunk"], "left"
    )
    return joined.withColumn(
        f"previous_{column}", coalesce(lag_in_chunk, "_carried")
    ).drop("chunk", "_carried")


def with_rank(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. Null keys also form groups.

    Each task numbers its sorted range partition, and a small offset table converts the numbers to group ranks.
    """
    sorted_df = df.repartitionByRange(
        get_task_count(df.sparkSession), *keys, *order
    ).sortWithinPartitions(*keys, *order)
    numbered = sorted_df.withColumns(
        {"chunk": spark_partition_id(), "_at": monotonically_increasing_id()}
    )
    chunks = materialize(numbered).withColumn("_group", struct(*keys))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        chunks.groupBy("_group", "chunk")
        .agg(expr("count(*) AS _size"), expr("min(_at) AS _first"))
        .withColumn(
            "_shift",
            coalesce(F.sum("_size").over(preceding_window), lit(0)) + 1 - col("_first"),
        )
    )
    joined = Lookup(offsets.drop("_first"), frequency="_size").join_to(
        chunks, ["_group", "chunk"]
    )
    return joined.select(*df.columns, expr("int(_at + _shift) AS rank"))


def with_row_numbers(
    df: DataFrame, order: Order, after: DataFrame | None = None
) -> DataFrame:
    """Add a unique ``row_no`` that increases with ``order`` and starts above the maximum in ``after``.

    The numbers are not consecutive, which lets each task assign them independently.
    """
    max_row_no = (
        0 if after is None else after.selectExpr("coalesce(max(row_no), 0L)").first()[0]
    )
    return df.orderBy(*order).withColumn(
        "row_no", expr(f"monotonically_increasing_id() + {max_row_no + 1}L")
    )
