"""Diff a newly normalized feed against the current catalog and upsert it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when
from pyspark.sql.types import IntegralType

from skuloom.functions.text import join_fields
from skuloom.operators.ordering import with_rank, with_row_numbers
from skuloom.schemas import ENRICHMENT_TYPES

# Product fields supplied by the feed, plus their associated flags and raw values.
COMPARED_FIELDS = (
    "name",
    "manufacturer",
    "category",
    "pack_qty",
    "pack_unit",
    "price",
    "attributes",
)
FEED_FIELDS = (
    *COMPARED_FIELDS,
    "category_imputed",
    "price_missing",
    "category_raw",
    "pack_raw",
)


class CatalogUpdate(NamedTuple):
    """An updated catalog. Existing and new rows are kept separate to preserve the bucketing of ``stored``."""

    stored: DataFrame
    added: DataFrame

    @classmethod
    def of(cls, stored: DataFrame, added: DataFrame) -> CatalogUpdate:
        """Align ``added`` to the schema of ``stored``, filling missing columns with nulls."""
        return cls(
            stored,
            stored.limit(0)
            .unionByName(added, allowMissingColumns=True)
            .selectExpr(*stored.columns),
        )

    def products(self) -> DataFrame:
        """Return the union of the stored and added products."""
        return self.stored.union(self.added)


def as_catalog(products: DataFrame) -> DataFrame:
    """Add null enrichment columns and a ``row_no`` in feed order to the feed products."""
    df = products.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in ENRICHMENT_TYPES.items()
        ),
    )
    if isinstance(products.schema["src_order"].dataType, IntegralType):
        return df.selectExpr("*", "bigint(src_order) AS row_no")
    return with_row_numbers(df, ["src_order"])


def number_inserts(products: DataFrame) -> DataFrame:
    """Fill missing ``row_no`` values deterministically in ``inserted_by`` order, after the current maximum."""
    max_row_no = products.selectExpr("coalesce(max(row_no), 0L)").first()[0]
    ranked = with_rank(products.filter("row_no IS NULL"), ["row_no"], ["inserted_by"])
    inserts = ranked.withColumn("row_no", expr(f"rank + {max_row_no}L")).drop("rank")
    return (
        products.filter("row_no IS NOT NULL").unionByName(inserts).drop("inserted_by")
    )


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed SKU, listing the changed fields."""
    fields_struct = f"struct({', '.join(COMPARED_FIELDS)})"
    field_diffs = ", ".join(
        f"if(old.{field} <=> new.{field}, NULL, '{field}')" for field in COMPARED_FIELDS
    )
    return (
        old.selectExpr("sku", f"{fields_struct} AS old")
        .join(new.selectExpr("sku", f"{fields_struct} AS new"), "sku", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "sku",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"if(old IS NULL OR new IS NULL, array(), array_compact(array({field_diffs}))) AS changed_fields",
            "old.price AS old_price",
            "new.price AS new_price",
        )
    )


def merge_feed(catalog: DataFrame, products: DataFrame) -> CatalogUpdate:
    """Upsert feed products into the catalog and set each row's ``action``: kept, updated or inserted.

    Feed fields overwrite stored values, even with nulls. Harvested descriptions are preserved and
    remain searchable, products absent from the feed are kept, and new ones are numbered after them all.
    """
    fields = [field for field in FEED_FIELDS if field in catalog.columns]
    incoming = products.selectExpr(
        "sku", f"struct({', '.join(fields)}, search_text) AS feed"
    )
    not_in_feed = isnull("feed")
    updates = {
        field: expr(f"if(feed IS NULL, {field}, feed.{field})") for field in fields
    }
    updates["note"] = when(not_in_feed, col("note"))
    updates["search_text"] = when(not_in_feed, col("search_text")).otherwise(
        join_fields("feed.search_text", "description")
    )
    updates["action"] = when(not_in_feed, "kept").otherwise("updated")
    stored = (
        catalog.hint("merge")
        .join(incoming, "sku", "left")
        .withColumns(updates)
        .drop("feed")
    )

    inserts = with_row_numbers(
        products.join(catalog, "sku", "left_anti"), ["src_order"], after=catalog
    )
    return CatalogUpdate.of(stored, inserts.withColumn("action", lit("inserted")))
