"""Query analytics: how the SKUs, filters and words in queries match the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, explode, expr, lit

from skuloom.functions.scoring import DEFAULT_TOP_K, query_facet, normalize_query
from skuloom.functions.text import words
from skuloom.operators.directory import PRODUCT_COLUMNS, Directory
from skuloom.operators.edit_distance import one_edit_pairs
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import join_top_per_group
from skuloom.operators.requests import OK
from skuloom.runtime import materialize, materialize_with_metrics, repartition_by_keys

_MICROS_PER_HOUR = 3600 * 1_000_000


def _unmatched_query_texts(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the distinct query texts that match no SKU, with their counts as ``n_queries``."""
    text_counts = queries.groupBy(normalize_query("query").alias("text")).agg(
        expr("count(*) AS n_queries")
    )
    return materialize(text_counts).join(
        catalog.selectExpr("lower(sku) AS text"), "text", "left_anti"
    )


def look_up_skus(directory: Directory, queries: DataFrame) -> DataFrame:
    """Return the products whose SKU equals a query's text, ignoring case and surrounding whitespace."""
    query_keys = queries.select(
        "query_id", normalize_query("query").alias("text"), query_facet().alias("facet")
    )
    matches = Lookup(
        directory.numbers_for(query_keys).join(
            query_keys.select("text").distinct(), "text", "left_semi"
        )
    )
    return matches.join_to(query_keys, ["text"]).selectExpr(
        "query_id", *PRODUCT_COLUMNS, "array_contains(facets, facet) AS passes_filters"
    )


def suggest_skus(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """Suggest SKUs at edit distance 1 for each query with no exact SKU match."""
    unmatched_texts = (
        _unmatched_query_texts(catalog, queries).filter("text != ''").select("text")
    )
    products = catalog.selectExpr("lower(sku) AS number", "sku", "name")
    matches = materialize(one_edit_pairs(unmatched_texts, "text", products, "number"))
    suggestions = Lookup(
        matches.join(
            matches.groupBy("text").agg(expr("int(count(*)) AS n_candidates")), "text"
        )
    )
    query_texts = queries.select("query_id", normalize_query("query").alias("text"))
    return suggestions.join_to(query_texts, ["text"]).select(
        "query_id", "sku", "name", "n_candidates"
    )


def count_facets(directory: Directory, queries: DataFrame) -> DataFrame:
    """Count the products matching each query's manufacturer filter, its category filter, and both."""
    variants = "'manufacturer', manufacturer, '', 'category', '', category, 'both', manufacturer, category"
    filters = queries.selectExpr(
        "query_id", f"stack(3, {variants}) AS (applied, manufacturer, category)"
    )
    query_facets = filters.select("query_id", "applied", query_facet().alias("facet"))
    return (
        Lookup(directory.sizes_for(query_facets))
        .join_to(query_facets, ["facet"], "left")
        .groupBy("query_id")
        .agg(
            expr(
                "coalesce(max(size) FILTER (WHERE applied = 'manufacturer'), 0) AS n_by_manufacturer"
            ),
            expr(
                "coalesce(max(size) FILTER (WHERE applied = 'category'), 0) AS n_by_category"
            ),
            expr(
                "coalesce(max(size) FILTER (WHERE applied = 'both'), 0) AS n_products"
            ),
            expr("max(first_sku) FILTER (WHERE applied = 'both') AS first_sku"),
        )
    )


def list_facets(directory: Directory, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, rank, sku)`` for the first ``top_k`` products matching each query's filters.

    The query text is ignored.
    """
    depth = coalesce("top_k", lit(DEFAULT_TOP_K)).alias("depth")
    eligible_queries = queries.select(
        "query_id", query_facet().alias("facet"), depth
    ).filter("depth > 0")
    query_facets, stats = materialize_with_metrics(
        eligible_queries, depth="coalesce(max(depth), 0)"
    )
    facet_members = directory.members_for(query_facets, stats["depth"])
    return join_top_per_group(
        query_facets, facet_members, ["facet"], ["row_no"]
    ).select("query_id", "rank", "sku")


def find_unknown_words(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """Return out-of-vocabulary query words, each with the most frequent catalog word at edit distance 1."""
    search_texts = repartition_by_keys(
        catalog.select("row_no", "search_text"), "row_no"
    )
    vocabulary = search_texts.select(
        explode(array_distinct(words("search_text"))).alias("known")
    )
    vocabulary = materialize(vocabulary.groupBy("known").agg(expr("count(*) AS df")))
    unknown_words = materialize(
        _unmatched_query_texts(catalog, queries)
        .select(explode(array_distinct(words("text"))).alias("word"), "n_queries")
        .groupBy("word")
        .agg(expr("sum(n_queries) AS n_queries"))
        .join(vocabulary.hint("merge"), expr("word = known"), "left")
        .filter("known IS NULL")
        .select("word", "n_queries")
    )
    corrections = (
        one_edit_pairs(unknown_words.select("word"), "word", vocabulary, "known")
        .groupBy("word")
        .agg(
            expr("min_by(known, struct(-df, known)) AS suggestion"),
            expr("max(df) AS suggestion_df"),
        )
    )
    return unknown_words.join(corrections, "word", "left")


class TrafficCounter:
    """Aggregates parsed requests by hour, using catalog lookups that are built once."""

    COUNTS = ("n_requests", "n_refused", "n_sku_hits", "n_no_candidates")

    def __init__(self, catalog: DataFrame):
        self._numbers = Lookup(
            catalog.selectExpr("lower(sku) AS text", "true AS is_number").distinct()
        )
        self._facets = Lookup(Directory.of(catalog).sizes)

    def by_hour(self, parsed_requests: DataFrame) -> DataFrame:
        """Count requests per UTC hour: total, rejected, exact SKU matches, and those whose filters match nothing."""
        micros = "unix_micros(requested_at)"
        requests = parsed_requests.select(
            "request_id",
            expr(
                f"timestamp_micros({micros} - pmod({micros}, {_MICROS_PER_HOUR})) AS hour_start"
            ),
            expr(f"status = {OK} AS accepted"),
            normalize_query("query").alias("text"),
            query_facet().alias("facet"),
        )
        enriched = self._facets.join_to(
            self._numbers.join_to(requests, ["text"], "left"), ["facet"], "left"
        )
        return enriched.groupBy("hour_start").agg(
            expr("count(*) AS n_requests"),
            expr("count_if(NOT accepted) AS n_refused"),
            expr("count_if(accepted AND is_number) AS n_sku_hits"),
            expr("count_if(accepted AND size IS NULL) AS n_no_candidates"),
        )
