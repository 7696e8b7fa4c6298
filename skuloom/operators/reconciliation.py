"""Merge duplicate products created by mistyped SKUs on product cards into their canonical products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skuloom.functions.text import FIELD_SEPARATOR
from skuloom.operators.edit_distance import two_edit_matches
from skuloom.operators.enrichment import FOLDED_SUFFIX, SOURCE_PREFIX
from skuloom.runtime import materialize
from skuloom.sources.catalog import get_catalog_bucket_spec


class Reconciliation:
    """Entity resolution for a catalog's page-only products (those with a ``note``).

    Match candidates are the other products with an identical name and manufacturer and a SKU at
    edit distance 1 or 2. A page-only product with exactly one candidate is merged into it. With
    zero or multiple candidates, it is kept for manual review.
    """

    def __init__(self, catalog: DataFrame):
        self._stored = catalog
        page_only = materialize(
            catalog.filter("note IS NOT NULL").select(
                "sku", "name", "manufacturer", "description", "specs", "row_no"
            )
        )
        candidates = (
            two_edit_matches(
                page_only,
                catalog.filter("note IS NULL"),
                "sku",
                ["name", "manufacturer"],
            )
            .groupBy(col("sku_a").alias("sku"))
            .agg(
                F.expr("int(count(*)) AS n_candidates"),
                F.expr("if(count(*) = 1, min(sku_b), NULL) AS folded_into"),
            )
        )
        match_results = page_only.drop("name", "manufacturer").join(
            candidates, "sku", "left"
        )
        self._verdicts = materialize(match_results.fillna({"n_candidates": 0}))

    def _gains(self) -> DataFrame:
        """Return each merge target's duplicate SKUs, and its latest duplicate with a description as ``donor``."""
        donor_expr = "max_by(struct(sku, description, specs), row_no) FILTER (WHERE description IS NOT NULL) AS donor"
        return (
            self._verdicts.filter("folded_into IS NOT NULL")
            .groupBy("folded_into")
            .agg(
                F.expr("sort_array(collect_list(sku)) AS folded_skus"),
                F.expr(donor_expr),
            )
            .withColumnRenamed("folded_into", "sku")
        )

    def catalog(self) -> DataFrame:
        """Return the deduplicated catalog with ``folded_skus`` and, for page-only products, ``n_candidates``.

        A product with no description inherits the description and specs of its ``donor``, and the
        description is appended to its search text. Existing descriptions are never overwritten.
        """
        backfill_exprs = {
            "description": "donor.description",
            "specs": "donor.specs",
            "description_source": f"concat('{SOURCE_PREFIX}', donor.sku, '{FOLDED_SUFFIX}')",
            "search_text": f"concat(search_text, '{FIELD_SEPARATOR}', donor.description)",
        }
        updated_columns = {
            column: F.expr(
                f"if(description IS NULL AND donor IS NOT NULL, {expr}, {column})"
            )
            for column, expr in backfill_exprs.items()
        }
        bucket_spec = get_catalog_bucket_spec(self._stored)
        match_results, merge_targets = (
            bucket_spec.arrange(df).hint("merge")
            for df in (self._verdicts, self._gains())
        )
        return (
            self._stored.join(
                match_results.select("sku", "n_candidates"), "sku", "left"
            )
            .filter("NOT n_candidates <=> 1")
            .join(merge_targets, "sku", "left")
            .withColumns(updated_columns)
            .select(
                *self._stored.columns,
                F.expr("coalesce(folded_skus, array()) AS folded_skus"),
                "n_candidates",
            )
        )

    def folds(self, existing_merges: DataFrame) -> DataFrame:
        """Upsert the new merges into a ``(folded_sku, sku, n_redirected)`` table, keeping each SKU's latest target."""
        new_merges = self._verdicts.filter("folded_into IS NOT NULL").selectExpr(
            "sku AS folded_sku", "folded_into"
        )
        return existing_merges.join(new_merges, "folded_sku", "full").selectExpr(
            "folded_sku",
            "coalesce(folded_into, sku) AS sku",
            "coalesce(n_redirected, 0L) AS n_redirected",
        )

    def decisions(self) -> DataFrame:
        """Return ``(event, sku, other_sku, n)`` per page-only product, giving its merge target or why it was kept."""
        event_expr = """
            CASE n_candidates WHEN 0 THEN 'no_candidate' WHEN 1 THEN 'product_folded' ELSE 'several_candidates' END"""
        return self._verdicts.selectExpr(
            f"{event_expr} AS event",
            "sku",
            "folded_into AS other_sku",
            "n_candidates AS n",
        )


def with_folded_skus(catalog: DataFrame, merges: DataFrame) -> DataFrame:
    """Add every SKU ever merged into each product (``folded_skus``) and the count of cards redirected from them."""
    merge_summary = merges.groupBy("sku").agg(
        F.expr("sort_array(collect_list(folded_sku)) AS folded_skus"),
        F.expr("sum(n_redirected) AS n_redirected"),
    )
    summary_exprs = (
        "coalesce(folded_skus, array()) AS folded_skus",
        "coalesce(n_redirected, 0L) AS n_redirected",
    )
    return catalog.join(merge_summary, "sku", "left").selectExpr(
        *catalog.columns, *summary_exprs
    )
