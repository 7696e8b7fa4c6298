"""Detect duplicates that the suffix rule misses: mistyped SKUs with the same identity fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.operators.components import with_components
from skuloom.operators.dedup import IDENTITY_FIELDS
from skuloom.operators.edit_distance import two_edit_links, two_edit_pairs
from skuloom.runtime import materialize

_IS_NAMED = "name IS NOT NULL AND manufacturer IS NOT NULL"


def near_duplicate_pairs(merged: DataFrame) -> DataFrame:
    """Return pairs of merged rows with equal identity fields and SKUs at edit distance 1 or 2."""
    return two_edit_pairs(merged.filter(_IS_NAMED), "sku", IDENTITY_FIELDS).select(
        "sku_a", "sku_b", "distance", "name"
    )


def cluster_duplicates(merged: DataFrame) -> DataFrame:
    """Group near duplicates into connected components. The shortest, then earliest, SKU is canonical."""
    merged = materialize(merged.select("sku", "src_order", *IDENTITY_FIELDS))
    nodes = merged.selectExpr(
        "sku", "struct(length(sku) AS length, src_order, sku) AS node"
    )
    edges = (
        two_edit_links(merged.filter(_IS_NAMED), "sku", IDENTITY_FIELDS)
        .join(nodes.toDF("sku_a", "a"), "sku_a")
        .join(nodes.toDF("sku_b", "b"), "sku_b")
        .select("a", "b")
    )
    return with_components(nodes, edges).selectExpr(
        "sku",
        "root.sku AS canonical_sku",
        "component_size AS cluster_size",
        "sku != root.sku AS is_duplicate",
    )
