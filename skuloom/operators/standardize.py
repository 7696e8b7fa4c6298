"""Standardize raw feed values to the catalog's canonical spellings and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, lower

from skuloom.functions import fields
from skuloom.functions.text import join_fields, squeezed, trimmed
from skuloom.operators.lookup import Lookup


def clean_whitespace(rows: DataFrame) -> DataFrame:
    """Trim ``sku`` and collapse whitespace in ``name`` and ``manufacturer``."""
    return rows.withColumns(
        {
            "sku": trimmed("sku"),
            "name": squeezed("name"),
            "manufacturer": squeezed("manufacturer"),
        }
    )


def with_category(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map ``category_raw`` to its canonical category, passing unmapped spellings through.

    Adds ``category``, the join key ``spelling``, and ``category_status``, which is ``blank``,
    ``mapped`` or ``unknown``.
    """
    trimmed_category = trimmed("category_raw")
    alias_mapping = aliases.selectExpr("alias AS spelling", "category AS canonical")
    status_sql = "CASE WHEN spelling IS NULL THEN 'blank' WHEN canonical IS NULL THEN 'unknown' ELSE 'mapped' END"
    return (
        rows.withColumn("spelling", lower(trimmed_category))
        .join(alias_mapping, "spelling", "left")
        .withColumns(
            {
                "category": coalesce("canonical", trimmed_category),
                "category_status": expr(status_sql),
            }
        )
        .drop("canonical")
    )


def with_package(rows: DataFrame) -> DataFrame:
    """Add ``pack_qty`` and ``pack_unit``, parsed from ``pack_raw``."""
    return rows.withColumns(
        {
            "pack_qty": fields.package_quantity("pack_raw"),
            "pack_unit": fields.package_unit("pack_raw"),
        }
    )


def with_price(rows: DataFrame) -> DataFrame:
    """Add ``price``, parsed from ``price_raw``, and a ``price_missing`` flag."""
    return rows.withColumn("price", fields.price("price_raw")).withColumn(
        "price_missing", isnull("price")
    )


def standardize(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply all standardization rules, retaining the raw category, package and price columns."""
    categorized = with_category(clean_whitespace(rows), aliases).drop(
        "spelling", "category_status"
    )
    return categorized.transform(with_package).transform(with_price)


def impute_categories(products: DataFrame) -> DataFrame:
    """Impute each missing category from the earliest categorized product with the same name.

    Adds ``category_imputed`` and ``donor_sku``. Only products without a category are joined.
    """
    categorized = products.filter("category IS NOT NULL")
    donor_lookup = Lookup(
        categorized.groupBy("name").agg(
            expr("min_by(struct(category, sku), src_order) AS donor")
        )
    )
    imputed = (
        donor_lookup.join_to(products.filter("category IS NULL"), ["name"], "left")
        .withColumns(
            {"category": expr("donor.category"), "donor_sku": expr("donor.sku")}
        )
        .drop("donor")
    )
    all_products = categorized.unionByName(imputed, allowMissingColumns=True)
    return all_products.withColumn("category_imputed", isnotnull("donor_sku"))


def with_search_text(products: DataFrame) -> DataFrame:
    """Add ``search_text`` by concatenating name, manufacturer, category and attributes."""
    return products.withColumn(
        "search_text", join_fields("name", "manufacturer", "category", "attributes")
    )
