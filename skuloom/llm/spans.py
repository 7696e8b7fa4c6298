"""Utilities for half-open ranges ``[start, end)`` within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(key, start, end)`` ranges into a sorted ``spans`` array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_gap_count = count_if("after_gap").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("span_no", running_gap_count)
        .groupBy("key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_length(spans: Column | str) -> Column:
    """Return the total length covered by an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
