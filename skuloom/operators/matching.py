"""Match cards to products by SKU. Names are never used for matching."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skuloom.operators.edit_distance import one_edit_pairs
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize

# Join key with every field that determines a card's match. Using a struct keeps null prefixes joinable.
_SKU_STRUCT_SQL = "struct(sku_raw, sku_prefix) AS number"


class CardMatching:
    """Matches each card by exact SKU, falling back to a unique candidate at edit distance 1.

    Fuzzy candidates must start with the page's ``sku_prefix``; the card's own SKU need not.
    If ``folds`` is given as ``(folded_sku, sku)``, a merged SKU that is not in the catalog is
    redirected to its canonical product before fuzzy matching, regardless of the page's prefix.

    Each distinct SKU and prefix is looked up once, however many cards share it. ``cards`` is read
    more than once and should be materialized.
    """

    def __init__(
        self, cards: DataFrame, catalog: DataFrame, folds: DataFrame | None = None
    ):
        self._cards = cards.selectExpr("*", _SKU_STRUCT_SQL)
        self._products = catalog.selectExpr("sku", "name AS catalog_name")
        match_keys = self._cards.select("number", "sku_raw").distinct()
        matches = match_keys.join(self._products, expr("sku_raw = sku"), "left")
        self._numbers = materialize(
            matches if folds is None else self._redirected(matches, folds)
        )

    def _redirected(self, matches: DataFrame, folds: DataFrame) -> DataFrame:
        valid_folds = folds.join(self._products, "sku")
        redirects = valid_folds.selectExpr(
            "folded_sku AS sku_raw", "struct(sku, catalog_name) AS heir"
        )
        product_columns = (
            f"coalesce({column}, heir.{column}) AS {column}"
            for column in ("sku", "catalog_name")
        )
        return matches.join(redirects, "sku_raw", "left").selectExpr(
            "number", "sku_raw", *product_columns
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        unmatched = self._numbers.filter(
            "sku IS NULL AND sku_raw != '' AND number.sku_prefix IS NOT NULL"
        )
        candidates = one_edit_pairs(
            unmatched.select("number", "sku_raw"), "sku_raw", self._products, "sku"
        )
        return candidates.filter("startswith(sku, number.sku_prefix)").drop("sku_raw")

    def exact_matches(self) -> DataFrame:
        """Return all cards, with ``sku`` and ``catalog_name`` populated only for exact SKU matches."""
        exact = self._numbers.filter("sku = sku_raw").drop("sku_raw")
        return Lookup(exact).join_to(self._cards, ["number"], "left").drop("number")

    def matched_cards(self) -> DataFrame:
        """Return all cards with ``sku``, ``catalog_name``, ``method`` and ``n_candidates`` added."""
        fuzzy_matches = self._candidates.groupBy("number").agg(
            expr("if(count(*) = 1, min(sku), NULL) AS sku"),
            expr("if(count(*) = 1, min(catalog_name), NULL) AS catalog_name"),
            expr("CAST(count(*) AS int) AS n_candidates"),
        )
        resolved = self._numbers.filter("sku IS NOT NULL").drop("sku_raw")
        match_lookup = Lookup(
            resolved.unionByName(fuzzy_matches, allowMissingColumns=True)
        )
        method = """CASE WHEN sku IS NULL THEN 'no_match' WHEN sku = sku_raw THEN 'exact'
            WHEN n_candidates IS NULL THEN 'redirected' ELSE 'fuzzy' END"""
        columns = {
            "method": expr(method),
            "n_candidates": expr("coalesce(n_candidates, if(sku IS NULL, 0, NULL))"),
        }
        return (
            match_lookup.join_to(self._cards, ["number"], "left")
            .withColumns(columns)
            .drop("number")
        )

    def ambiguous_candidates(self) -> DataFrame:
        """Return one row per candidate product for each card with multiple fuzzy candidates."""
        candidates = materialize(self._candidates)
        candidate_counts = candidates.groupBy("number").agg(
            expr("CAST(count(*) AS int) AS n_candidates")
        )
        ambiguous = Lookup(
            candidates.join(candidate_counts.filter("n_candidates > 1"), "number")
        )
        return ambiguous.join_to(self._cards, ["number"]).selectExpr(
            "page_id",
            "card_no",
            "sku_raw",
            "card_name",
            "n_candidates",
            "sku AS candidate_sku",
            "catalog_name AS candidate_name",
            "card_name <=> catalog_name AS same_name",
        )
