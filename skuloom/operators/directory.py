"""Catalog views for exact-match lookups by lowercase SKU and facet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from skuloom.functions.scoring import product_facets
from skuloom.sources.point_reads import prefilter_by_keys

PRODUCT_COLUMNS = ("sku", "name", "manufacturer", "category", "price")


@dataclass(frozen=True)
class Directory:
    """Three lookup views of a catalog. The methods prefilter them only where that is cheap.

    - ``numbers``: each product's columns, ``row_no`` and ``facets``, with its lowercase SKU as ``text``;
    - ``members``: ``(facet, row_no, sku)`` for each filter combination that a product matches;
    - ``sizes``: ``(facet, size, first_sku)``.
    """

    numbers: DataFrame
    members: DataFrame
    sizes: DataFrame

    @staticmethod
    def of(catalog: DataFrame) -> Directory:
        """Build views that are recomputed on each use, which is cheapest for a single batch of queries."""
        keys = lower("sku").alias("text"), product_facets().alias("facets")
        sku_index = catalog.select(*keys, "row_no", *PRODUCT_COLUMNS)
        members = sku_index.selectExpr(
            "explode_outer(facets) AS facet", "row_no", "sku"
        )
        sizes = members.groupBy("facet").agg(
            expr("count(*) AS size"), expr("min_by(sku, row_no) AS first_sku")
        )
        return Directory(sku_index, members, sizes)

    def numbers_for(self, queries: DataFrame) -> DataFrame:
        """Return a superset of the ``numbers`` rows that match a query's ``text``."""
        return self.numbers

    def members_for(self, queries: DataFrame, limit: int) -> DataFrame:
        """Return a superset of the first ``limit`` members, by ``row_no``, of each query's ``facet``."""
        return self.members

    def sizes_for(self, queries: DataFrame) -> DataFrame:
        """Return a superset of the ``sizes`` rows that match a query's ``facet``."""
        return self.sizes


class StoredDirectory(Directory):
    """Views stored as tables sorted by key; ``members`` also has each product's ``rank`` within its facet."""

    def numbers_for(self, queries: DataFrame) -> DataFrame:
        return prefilter_by_keys(self.numbers, queries.select("text"))

    def members_for(self, queries: DataFrame, limit: int) -> DataFrame:
        return prefilter_by_keys(
            self.members.filter(col("rank") <= limit).drop("rank"),
            queries.select("facet"),
        )

    def sizes_for(self, queries: DataFrame) -> DataFrame:
        return prefilter_by_keys(self.sizes, queries.select("facet"))
