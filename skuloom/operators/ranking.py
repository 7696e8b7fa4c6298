"""Shared search logic: query deduplication, exact matching, scoring, ranking and zero-score filtering."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from skuloom.functions import scoring
from skuloom.operators.directory import PRODUCT_COLUMNS, Directory
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import (
    join_top_per_group,
    get_window_group_limit,
    top_per_group,
)
from skuloom.runtime import materialize, run_concurrently

BRIEF_RESULT_COLUMNS = ("sku", "score", "reason_code")
FULL_RESULT_COLUMNS = (
    *PRODUCT_COLUMNS,
    "score",
    "reason_code",
    "reason",
    "description",
)
DOCUMENT_RESULT_COLUMNS = (*PRODUCT_COLUMNS, "score", "reason", "description")


def with_scores(candidates: DataFrame) -> DataFrame:
    """Add ``score`` and ``reason_code`` to rows with ``is_exact`` and ``cosine``."""
    score_inputs = col("is_exact"), col("cosine")
    return candidates.withColumns(
        {
            "score": scoring.hybrid_score(*score_inputs),
            "reason_code": scoring.reason_code(*score_inputs),
        }
    )


def with_reasons(scored: DataFrame) -> DataFrame:
    """Add a human-readable ``reason`` to scored rows with a ``sku``."""
    return scored.withColumn(
        "reason", scoring.reason_sentence(col("reason_code"), col("sku"), col("cosine"))
    )


def top_results(scored: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by score per key, with their ``rank``. Ties are broken by catalog order."""
    return top_per_group(scored, [key], [desc("score"), "row_no"], limit)


def drop_zero_scores(ranked: DataFrame, key: str, limit: int) -> DataFrame:
    """Drop zero-score rows, except for keys whose best score is zero.

    ``ranked`` must come from ``top_results`` with the same ``limit``.
    """
    if limit > get_window_group_limit(ranked.sparkSession):
        ranked = materialize(ranked)
        with_best_score = Lookup(
            ranked.filter("rank = 1").selectExpr(key, "score AS _best")
        ).join_to(ranked, [key])
    else:
        with_best_score = ranked.withColumn(
            "_best", F.max("score").over(Window.partitionBy(key))
        )
    return with_best_score.filter("score > 0 OR _best = 0").drop("_best")


def _with_details(
    ranked: DataFrame, catalog: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the requested catalog columns to the results, without copying products that are not in them."""
    details = catalog.select(
        "row_no",
        *(name for name in (*PRODUCT_COLUMNS, "description") if name in columns),
    )
    results = Lookup(ranked)
    if results.is_small:
        return results.join_to(details, ["row_no"])
    # In a large result set, popular products are hot keys that would skew the join.
    product_keys = Lookup(results.table.select("row_no").distinct(), frequency="1")
    matched_details = product_keys.join_to(details, ["row_no"], "left_semi")
    return Lookup(matched_details).join_to(results.table, ["row_no"])


class DistinctSearches:
    """Deduplicates a table of queries so that each distinct search runs only once.

    ``table`` has ``search_id``, ``text``, ``facet``, ``depth`` (the maximum ``top_k`` among the
    search's queries) and the ``signals``: additional query columns that affect the results.

    Searches whose depth exceeds ``get_window_group_limit`` run in a separate tier, so they do not
    disable the top-k pruning that keeps the others cheap. ``tiers`` maps each tier's maximum depth
    to the predicate on ``depth`` that selects it.
    """

    def __init__(self, queries: DataFrame, signals: Sequence[str] = ()):
        key_cols = ["text", "facet", *signals]
        limit = get_window_group_limit(queries.sparkSession)
        search_key = f"unhex(sha2(to_json(struct({', '.join(key_cols)}, top_k > {limit} AS is_deep)), 256))"
        self.queries = queries.withColumns(
            {
                "text": scoring.normalize_query("query"),
                "facet": scoring.query_facet(),
                "top_k": expr(f"greatest(coalesce(top_k, {scoring.DEFAULT_TOP_K}), 0)"),
            }
        ).withColumn("search_key", expr(search_key))
        searches = (
            self.queries.filter("top_k > 0")
            .groupBy("search_key", *key_cols)
            .agg(expr("max(top_k) AS depth"))
        )
        search_lookup = Lookup(
            searches.withColumn("search_id", monotonically_increasing_id()),
            frequency="depth",
            shallow=f"coalesce(max(if(depth <= {limit}, depth, NULL)), 1)",
            deep=f"max(if(depth > {limit}, depth, NULL))",
        )
        self.table = search_lookup.table
        self._depths = search_lookup.narrowed("search_id", "search_key", "depth")
        self.tiers = {search_lookup.stats["shallow"]: f"depth <= {limit}"}
        if search_lookup.stats["deep"]:
            self.tiers[search_lookup.stats["deep"]] = f"depth > {limit}"

    def per_tier(
        self, df: DataFrame, func: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Split ``df`` into tiers by ``depth``, call ``func(tier_df, max_depth)`` on each, and union the results."""
        df = materialize(df) if len(self.tiers) > 1 else df
        return reduce(
            DataFrame.unionByName,
            (
                func(df.filter(cond), max_depth)
                for max_depth, cond in self.tiers.items()
            ),
        )

    def blend(
        self,
        catalog: DataFrame,
        find_matches: Callable[[], DataFrame],
        columns: Sequence[str] = BRIEF_RESULT_COLUMNS,
        keep_zeros: bool = False,
        directory: Directory | None = None,
    ) -> Ranking:
        """Rank each search's similarity matches together with its exact SKU matches.

        ``find_matches`` returns ``(search_id, row_no, cosine)`` rows that include each search's top
        ``depth`` matches. A search with no matches falls back to the first products in its facet,
        with score 0. With ``keep_zeros``, these also pad any other search with too few results. Exact
        matches and fallback products come from the catalog's stored ``directory``, if provided.
        """
        matches, exact_and_fallback = run_concurrently(
            catalog.sparkSession,
            find_matches,
            lambda: self._hits_and_fillers(directory or Directory.of(catalog)),
        )
        candidates = (
            exact_and_fallback.unionByName(
                matches.selectExpr("search_id", "row_no", "cosine", "false AS is_exact")
            )
            .groupBy("search_id", "row_no")
            .agg(expr("max(cosine) AS cosine"), expr("bool_or(is_exact) AS is_exact"))
        )
        ranked = self._ranked(with_scores(candidates), keep_zeros)
        return Ranking(
            self.queries, with_reasons(_with_details(ranked, catalog, columns)), columns
        )

    def order(self, catalog: DataFrame, scored: DataFrame) -> Ranking:
        """Rank ``(search_id, row_no, score)`` rows without adding exact matches or fallback products."""
        columns = ("sku", "score")
        ranked = self._ranked(scored, keep_zeros=True)
        return Ranking(self.queries, _with_details(ranked, catalog, columns), columns)

    def _hits_and_fillers(self, directory: Directory) -> DataFrame:
        sku_matches = self.table.join(directory.numbers_for(self.table), "text").filter(
            "array_contains(facets, facet)"
        )
        facet_members = directory.members_for(self.table, max(self.tiers)).select(
            "facet", "row_no"
        )
        fallback_rows = self.per_tier(
            self.table.select("search_id", "facet", "depth"),
            lambda searches, _: join_top_per_group(
                searches, facet_members, ["facet"], ["row_no"]
            ),
        )
        exact_rows = sku_matches.selectExpr(
            "search_id", "row_no", "0D AS cosine", "true AS is_exact"
        )
        return materialize(
            exact_rows.union(
                fallback_rows.selectExpr("search_id", "row_no", "0D", "false")
            )
        )

    def _ranked(self, scored: DataFrame, keep_zeros: bool) -> DataFrame:
        def rank_tier(tier_df: DataFrame, max_depth: int) -> DataFrame:
            ranked = top_results(tier_df, "search_id", max_depth).filter(
                "rank <= depth"
            )
            return (
                ranked
                if keep_zeros
                else drop_zero_scores(ranked, "search_id", max_depth)
            )

        return self.per_tier(self._depths.join_to(scored, ["search_id"]), rank_tier)


class Ranking:
    """Results of the deduplicated searches, ready to be joined back to the original queries."""

    def __init__(self, queries: DataFrame, results: DataFrame, columns: Sequence[str]):
        self._queries = queries.select("query_id", "query", "top_k", "search_key")
        self._columns = columns
        self._results = Lookup(results.selectExpr("search_key", "rank", *columns))

    def rows(self) -> DataFrame:
        """Return one row per query and result."""
        query_results = self._results.join_to(
            self._queries.drop("query"), ["search_key"]
        )
        return query_results.filter("rank <= top_k").selectExpr(
            "query_id", "rank", *self._columns
        )

    def documents(self) -> DataFrame:
        """Return ``query``, ``n_results`` and a JSON ``body`` for every query, including those with no results."""
        # JSON cannot represent NaN or infinity, so non-finite prices become null.
        price = "if(abs(price) < double('inf'), price, NULL) AS price"
        fields = [
            price if column == "price" else column
            for column in DOCUMENT_RESULT_COLUMNS
            if column in self._columns
        ]
        results_expr = f"sort_array(collect_list(struct(rank, struct({', '.join(fields)}) AS result))).result AS found"
        results_by_search = Lookup(
            self._results.table.groupBy("search_key").agg(expr(results_expr))
        )
        return (
            results_by_search.join_to(self._queries, ["search_key"], "left")
            .selectExpr(
                "query_id",
                "query",
                "coalesce(slice(found, 1, top_k), array()) AS results",
            )
            .selectExpr(
                "query_id",
                "query",
                "size(results) AS n_results",
                "to_json(struct(query, results), map('ignoreNullFields', 'false')) AS body",
            )
        )
