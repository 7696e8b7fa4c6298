"""Deduplicate feed rows and SKUs.

Duplicates are detected on raw text, before any cleaning. ``src_order`` is a row's unique position
in the feed and may be of any orderable type; it alone determines which value is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, expr, isnull, lit, sort_array, struct, when

from skuloom.functions.fields import sku_family
from skuloom.functions.text import trimmed
from skuloom.operators.lookup import Lookup
from skuloom.schemas import RAW_FIELDS

# Two SKUs refer to the same product only if these fields match.
IDENTITY_FIELDS = ("name", "manufacturer", "pack_raw", "price_raw")


def _empty_as_null(*columns: str) -> list[str]:
    return [f"nullif({column}, '') AS {column}" for column in columns]


def deduplicate_exact_rows(feed: DataFrame) -> DataFrame:
    """Deduplicate rows on their raw text columns, keeping the first position and adding ``n_copies``."""
    key_columns = ("sku", *RAW_FIELDS)
    return (
        feed.selectExpr("src_order", *_empty_as_null(*key_columns))
        .groupBy(*key_columns)
        .agg(expr("min(src_order) AS src_order"), expr("count(*) AS n_copies"))
        .select("src_order", *key_columns, "n_copies")
    )


def rows_without_sku(feed: DataFrame) -> DataFrame:
    """Return the original rows that have no SKU, with a rejection ``reason``."""
    return feed.filter(isnull(trimmed("sku"))).withColumn(
        "reason", lit("missing catalog number")
    )


def _keyed_rows(feed: DataFrame) -> DataFrame:
    keyed = feed.withColumn("sku", trimmed("sku")).filter("sku IS NOT NULL")
    return keyed.selectExpr("sku", "src_order", *_empty_as_null(*RAW_FIELDS))


def _first_value_aggregates(with_origins: bool) -> list[Column]:
    origins = {field: f"if({field} IS NULL, NULL, src_order)" for field in RAW_FIELDS}
    aggregates = [
        f"min_by({field}, {origin}) AS {field}" for field, origin in origins.items()
    ]
    aggregates += ["min(src_order) AS src_order", "count(*) AS n_rows"]
    if with_origins:
        aggregates += [
            f"min({origin}) AS {field}_at" for field, origin in origins.items()
        ]
    return list(map(expr, aggregates))


def merge_by_sku(feed: DataFrame, with_origins: bool = False) -> DataFrame:
    """Merge batch or streaming input into one row per SKU with the first non-empty value of each field.

    All aggregates combine map-side, so a hot key shuffles only one row per task.
    ``with_origins`` adds ``<field>_at``, the position of each value's source row.
    """
    return _keyed_rows(feed).groupBy("sku").agg(*_first_value_aggregates(with_origins))


def merge_with_rejected_rows(feed: DataFrame) -> DataFrame:
    """Merge like ``merge_by_sku`` with origins, capturing rows without a SKU as ``rejected_row`` in the same scan."""
    rejected_row = when(isnull(trimmed("sku")), struct(*feed.columns))
    tagged = feed.withColumns({"rejected_row": rejected_row, "sku": trimmed("sku")})
    normalized = tagged.selectExpr(
        "sku", "rejected_row", "src_order", *_empty_as_null(*RAW_FIELDS)
    )
    return normalized.groupBy("sku", "rejected_row").agg(
        *_first_value_aggregates(with_origins=True)
    )


def explain_merge(feed: DataFrame, merged: DataFrame) -> DataFrame:
    """Return audit events for rows that repeat a SKU: exact duplicates, filled fields and conflicts.

    ``merged`` is the output of ``merge_by_sku`` with origins. Each field is compared with its merged
    value if that came from an earlier row, and with null otherwise. This lets one join replace a
    running window, which would send all rows of a hot SKU to a single task.
    """
    merged_columns = ", ".join(f"{field}, {field}_at" for field in RAW_FIELDS)
    repeated = merged.filter("n_rows > 1").selectExpr(
        "sku", "n_rows", f"struct(src_order, {merged_columns}) AS merged"
    )
    prior_values = [
        f"if(merged.{field}_at < src_order, merged.{field}, NULL) AS kept_{field}"
        for field in RAW_FIELDS
    ]
    compared = (
        Lookup(repeated, frequency="n_rows")
        .join_to(_keyed_rows(feed), ["sku"])
        .filter("src_order > merged.src_order")
        .selectExpr("src_order", "sku", *RAW_FIELDS, *prior_values)
    )
    is_exact_duplicate = " AND ".join(
        f"{field} <=> kept_{field}" for field in RAW_FIELDS
    )
    event_structs = [
        f"named_struct('field', '*', 'kept', NULL, 'offered', NULL, 'reported', {is_exact_duplicate})"
    ]
    event_structs += [
        f"named_struct('field', '{field}', 'kept', kept_{field}, 'offered', {field},"
        f" 'reported', {field} IS NOT NULL AND NOT {field} <=> kept_{field})"
        for field in RAW_FIELDS
    ]
    return (
        compared.selectExpr(
            "src_order", "sku", f"inline(array({', '.join(event_structs)}))"
        )
        .filter("reported")
        .selectExpr(
            "src_order",
            "sku",
            """CASE WHEN field = '*' THEN 'exact_duplicate'
                    WHEN kept IS NULL THEN 'field_filled'
                    ELSE 'field_conflict' END AS event""",
            "field",
            "coalesce(kept, offered) AS kept_value",
            "if(kept IS NULL, NULL, offered) AS other_value",
        )
    )


def mark_suffix_duplicates(merged: DataFrame) -> DataFrame:
    """Flag products that duplicate another product under a suffixed version of its SKU.

    Adds ``duplicate_of``, a duplicate's base SKU, and ``dropped_skus``, a base SKU's duplicates.
    Window partitions are bounded by the size of a SKU family; each row without a SKU gets its own.
    """
    family_window = Window.partitionBy(
        "family", *IDENTITY_FIELDS, expr("if(sku IS NULL, src_order, NULL)")
    )
    has_base = expr("bool_or(sku = family)").over(family_window)
    duplicate_skus = sort_array(
        expr("collect_list(if(sku = family, NULL, sku))").over(family_window)
    )
    duplicate_columns = {
        "duplicate_of": when(has_base, expr("if(sku = family, NULL, family)")),
        "dropped_skus": when(expr("sku = family"), duplicate_skus).otherwise(array()),
    }
    return (
        merged.withColumn("family", sku_family("sku"))
        .withColumns(duplicate_columns)
        .drop("family")
    )
