"""Exact top-k TF-IDF and BM25 search, without scoring every product that contains a common term.

Both methods represent a product as a term-to-weight map restricted to the terms in the query batch.
Postings select a small candidate set per search, and the maps are then used to compute full scores.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_join, desc, explode, expr

from skuloom.functions.scoring import COSINE_STEP, SCORE_DECIMALS, product_facets
from skuloom.functions.text import keywords
from skuloom.operators import tfidf
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import join_top_per_group, top_per_group
from skuloom.operators.postings import KeywordIndex
from skuloom.operators.prefixes import PrefixIndex
from skuloom.operators.ranking import DistinctSearches
from skuloom.runtime import materialize, run_concurrently, repartition_by_keys
from skuloom.sources.term_tables import ENTRY_GROWTH, TermTable

# Standard BM25 parameters: term-frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

_SEARCH_WINDOW_SQL = "OVER (PARTITION BY search_id)"


def _weight_maps(
    entries: DataFrame,
    key: str,
    value_sql: str,
    total_sql: str,
    weight_sql: str,
    filter_sql: str = "true",
) -> DataFrame:
    """Build a ``weights`` map per product for the terms that satisfy ``filter_sql``.

    ``weight_sql`` can reference each term's ``value`` and the ``total`` aggregated over all of the product's terms.
    """
    entries_agg = expr(
        f"sort_array(collect_list(if({filter_sql}, struct(term, {value_sql} AS value), NULL))) AS entries"
    )
    return (
        entries.groupBy(key)
        .agg(entries_agg, expr(f"{total_sql} AS total"))
        .filter("size(entries) > 0")
        .selectExpr(
            key,
            f"transform_values(map_from_entries(entries), (term, value) -> {weight_sql}) AS weights",
        )
    )


@dataclass(frozen=True)
class TermIndex:
    """TF-IDF index of a catalog, with ``counts`` as ``(<key>, term, tf)`` and ``vocabulary`` as ``(term, df, idf)``.

    ``by_product`` recomputes the counts from the text. Unlike a checkpoint, it is known to be partitioned by product.
    """

    counts: DataFrame
    vocabulary: DataFrame
    key: str
    by_product: DataFrame

    @classmethod
    def build(
        cls,
        catalog: DataFrame,
        field_weights: Mapping[str, float] = tfidf.SEARCH_TEXT_ONLY,
        key: str = "row_no",
    ) -> TermIndex:
        """Build the index by tokenizing the given weighted fields of the whole catalog.

        Using ``sku`` as the ``key`` preserves a stored catalog's bucketing during search.
        """
        by_product = tfidf.count_terms(catalog, key, field_weights)
        counts, n_products = run_concurrently(
            catalog.sparkSession, lambda: materialize(by_product), catalog.count
        )
        return cls(
            counts,
            tfidf.fit_vocabulary(counts, n_products).drop("total_tf"),
            key,
            by_product,
        )

    def unit_weights(self) -> DataFrame:
        """Return the L2-normalized ``(<key>, term, df, idf, weight)`` rows that a ``SavedTermIndex`` stores.

        Rows stay partitioned by product. Only terms too rare to be broadcast are shuffled to join their statistics.
        """
        vocabulary = Lookup(self.vocabulary, frequency="df")
        if vocabulary.is_small:
            weights = tfidf.unit_weights(self.by_product, self.key, vocabulary)
        else:
            weights = self._weights_in_two_parts(vocabulary)
        return weights.select(self.key, "term", "df", "idf", "weight")

    def _weights_in_two_parts(self, vocabulary: Lookup) -> DataFrame:
        """Compute weights separately for common and rare terms, sharing only the per-product L2 norms."""
        common_terms, rare_terms = vocabulary.by_frequency()
        rare_entries = materialize(
            rare_terms.salted_join(
                self.counts.join(common_terms, "term", "left_anti"), ["term"]
            )
        )
        entries = self.counts.join(common_terms, "term").unionByName(rare_entries)
        norms = materialize(
            entries.groupBy(self.key).agg(expr("sqrt(sum(pow(tf * idf, 2))) AS length"))
        )
        common_entries, rare_entries = (
            part.join(norms.hint("merge"), self.key)
            for part in (self.by_product.join(common_terms, "term"), rare_entries)
        )
        return common_entries.unionByName(rare_entries).withColumn(
            "weight", expr("tf * idf / length")
        )

    def for_terms(self, terms: DataFrame) -> tuple[Lookup, DataFrame]:
        """Return a vocabulary covering at least the known ``terms``, and each product's ``weights`` map for them."""
        query_terms = terms.selectExpr("term", "true AS asked").distinct().hint("merge")
        vocabulary = Lookup(
            self.vocabulary.join(query_terms, "term", "left"), frequency="df"
        )
        entries = vocabulary.join_to(self.counts, ["term"])
        norm_sql = "sqrt(sum(pow(tf * idf, 2)))"
        return vocabulary, _weight_maps(
            entries, self.key, "tf * idf", norm_sql, "value / total", "asked"
        )


@dataclass(frozen=True)
class SavedTermIndex:
    """Persisted ``unit_weights``. A query batch reads only the rows for its own terms."""

    table: TermTable

    @property
    def key(self) -> str:
        """The name of the product key column."""
        return self.table.rows.columns[0]

    def for_terms(self, terms: DataFrame) -> tuple[Lookup, DataFrame]:
        """Return the vocabulary and product weight maps for ``terms``. See ``TermIndex.for_terms``."""
        entries = self.table.of_terms(terms)
        vocabulary = Lookup(
            entries.select("term", "df", "idf").distinct(), frequency="df"
        )
        by_product = repartition_by_keys(
            entries.select(self.key, "term", "weight"), self.key, growth=ENTRY_GROWTH
        )
        return vocabulary, _weight_maps(by_product, self.key, "weight", "1D", "value")


# An existing catalog index, or the field weights to build one from.
Terms = TermIndex | SavedTermIndex | Mapping[str, float]


def _with_facets(weights: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Return materialized ``(row_no, facets, weights, is_first)`` rows. Products not in the catalog have null facets.

    If the catalog has duplicate keys, ``is_first`` is true for only one row per key.
    """
    catalog_facets = catalog.select(
        "sku", "row_no", product_facets().alias("facets")
    ).hint("merge")
    is_first_sql = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1 AS is_first"
    )
    return materialize(
        weights.join(catalog_facets, key, "left").selectExpr(
            "row_no", "facets", "weights", is_first_sql
        )
    )


def _select_candidates(products: DataFrame, max_depth: int) -> Lookup:
    """Return ``(row_no, facets, weights)`` for products that can rank in any search's top ``max_depth``.

    Products with identical facets and weights tie in every search, so only the first ``max_depth`` of them qualify.
    The ``last`` qualifying row is found by ranking hashes, which avoids shuffling the weights.
    """
    entries_sql = "map_keys(weights), map_values(weights)"
    hash_keys = ["digest", "other_digest"]
    hash_exprs = (
        f"xxhash64(facets, {entries_sql}) AS digest",
        f"xxhash64({entries_sql}, facets) AS other_digest",
    )
    hashed = products.filter("facets IS NOT NULL").selectExpr(
        "row_no", "facets", "weights", *hash_exprs
    )
    oversized_groups = (
        top_per_group(
            hashed.select(*hash_keys, "row_no"), hash_keys, ["row_no"], max_depth + 1
        )
        .groupBy(*hash_keys)
        .agg(
            expr(f"max(if(rank <= {max_depth}, row_no, NULL)) AS last"),
            expr("count(*) AS size"),
        )
        .filter(f"size > {max_depth}")
    )
    candidates = (
        Lookup(oversized_groups)
        .join_to(hashed, hash_keys, "left")
        .filter("size IS NULL OR row_no IS NULL OR row_no <= last")
    )
    return Lookup(candidates.select("row_no", "facets", "weights"))


def _postings(products: DataFrame, *extra_cols: str) -> DataFrame:
    terms = products.selectExpr(
        "row_no", "facets", *extra_cols, "explode(weights) AS (term, product_weight)"
    )
    return terms.selectExpr(
        "explode(facets) AS facet", "term", "row_no", "product_weight", *extra_cols
    )


def _dot_products(
    pairs: DataFrame, queries: Lookup, products: Lookup, default_weight: str = "0D"
) -> DataFrame:
    """Add ``dot`` to ``(search_id, row_no)`` pairs, using ``default_weight`` for terms missing from a product.

    The product's ``weights`` and the search's ``terms`` are joined in unless ``pairs`` already has those columns.
    """
    output_cols = pairs.drop("weights", "terms").columns
    if "weights" not in pairs.columns:
        pairs = products.narrowed("row_no", "weights").join_to(
            pairs, ["row_no"], "left"
        )
    if "terms" not in pairs.columns:
        pairs = queries.join_to(pairs, ["search_id"], "left")
    dot_sql = f"aggregate(terms, 0D, (total, it) -> total + it.weight * coalesce(weights[it.term], {default_weight})) AS dot"
    return pairs.selectExpr(*output_cols, dot_sql)


def _candidates(cutoffs: DataFrame, queries: Lookup, products: Lookup) -> DataFrame:
    """Return ``(search_id, row_no, bar, weights)`` for each posting that meets a search's cutoff for its term.

    The pair count scales with searches times products, so pairs must be scored without another shuffle. Postings
    therefore include the product's weights, and cutoffs include the search's terms unless those are broadcast.
    """
    cutoffs = cutoffs.select("search_id", "facet", "term", "bar", "cutoff")
    cutoff_lookup = Lookup(
        cutoffs if queries.is_small else cutoffs.join(queries.table, "search_id")
    )
    postings = _postings(products.table, "weights")
    if not cutoff_lookup.is_small:
        min_cutoffs = Lookup(
            cutoff_lookup.table.groupBy("facet", "term").agg(
                expr("min(cutoff) AS lowest")
            )
        )
        postings = (
            min_cutoffs.join_to(postings, ["facet", "term"])
            .filter("product_weight >= lowest")
            .drop("lowest")
        )
    candidates = cutoff_lookup.join_to(postings, ["facet", "term"]).filter(
        "product_weight >= cutoff"
    )
    return candidates.drop("facet", "term", "product_weight", "cutoff")


def _tfidf_vectors(
    index: TermIndex | SavedTermIndex, query_texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unit vectors for ``(search_id, text)`` rows as ``terms`` arrays, and for products as maps."""
    query_counts = tfidf.count_terms(query_texts, "search_id", {"text": 1.0})
    vocabulary, products = index.for_terms(query_counts.select("term"))
    terms_agg = expr("sort_array(collect_list(struct(term, idf, weight))) AS terms")
    return (
        tfidf.unit_weights(query_counts, "search_id", vocabulary)
        .groupBy("search_id")
        .agg(terms_agg),
        products,
    )


def tfidf_cosines(
    catalog: DataFrame, query_texts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add the TF-IDF ``cosine`` similarity to ``(search_id, row_no)`` pairs, given ``(search_id, text)`` queries."""
    queries, products = map(
        Lookup, _tfidf_vectors(TermIndex.build(catalog), query_texts)
    )
    return _dot_products(pairs, queries, products).selectExpr(
        *pairs.columns, "coalesce(dot, 0D) AS cosine"
    )


def _cutoffs_for_any_term(terms: DataFrame) -> DataFrame:
    """Return the essential terms of each disjunctive (OR) search, with the minimum posting weight as ``cutoff``.

    A product below the cutoff for all of them cannot reach the search's score threshold (``bar``), even with
    the maximum contribution (``gain``) from each of the remaining, more common terms.
    """
    running_window = (
        "OVER (PARTITION BY search_id ORDER BY idf, term ROWS UNBOUNDED PRECEDING)"
    )
    cutoff_ratio = f"(bar - sum(if(skipped, gain, 0)) {_SEARCH_WINDOW_SQL}) / sum(if(skipped, 0, gain)) {_SEARCH_WINDOW_SQL}"
    return (
        terms.selectExpr("*", f"sum(gain) {running_window} < bar AS skipped")
        .selectExpr("*", f"product_weight * {cutoff_ratio} AS cutoff")
        .filter("NOT skipped")
    )


def _cutoffs_for_all_terms(terms: DataFrame) -> DataFrame:
    """Return the rarest term and its ``cutoff`` for each conjunctive (AND) search whose facet has all its terms."""
    return terms.selectExpr(
        "*",
        f"greatest(product_weight - (sum(gain) {_SEARCH_WINDOW_SQL} - bar) / weight, 0D) AS cutoff",
        f"count(*) {_SEARCH_WINDOW_SQL} AS n_found",
        "row_number() OVER (PARTITION BY search_id ORDER BY weight DESC, term) AS rarity",
    ).filter("n_found = n_terms AND rarity = 1")


def _find_top_matches(
    searches: DataFrame,
    max_depth: int,
    queries: Lookup,
    products: Lookup,
    all_terms: bool,
) -> DataFrame:
    """Return ``(search_id, row_no, dot)`` for all products that can rank in a search's top ``depth``.

    Scoring the highest-weighted products for each term gives a lower bound on the last result's score.
    Only postings that can bring a product up to that threshold are then evaluated (based on Turtle and
    Flood's MaxScore, "Query evaluation: strategies and optimizations", 1995).
    """
    default_weight, compute_cutoffs = (
        ("NULL", _cutoffs_for_all_terms) if all_terms else ("0D", _cutoffs_for_any_term)
    )
    postings = _postings(products.table)
    query_terms = queries.join_to(searches, ["search_id"]).selectExpr(
        "search_id", "facet", "depth", "size(terms) AS n_terms", "inline(terms)"
    )
    top_postings = materialize(
        join_top_per_group(
            query_terms, postings, ["facet", "term"], [desc("product_weight"), "row_no"]
        )
    )
    seed_scores = _dot_products(
        top_postings.select("search_id", "depth", "row_no").distinct(),
        queries,
        products,
        default_weight,
    )
    thresholds = (
        top_per_group(seed_scores, ["search_id"], [desc("dot"), "row_no"], max_depth)
        .filter("rank = depth")
        .selectExpr("search_id", f"dot - {COSINE_STEP}D AS bar")
    )
    term_bounds = (
        top_postings.filter("rank = 1")
        .join(thresholds, "search_id", "left")
        .selectExpr(
            "* EXCEPT (bar)",
            "greatest(bar, 0D) AS bar",
            "weight * product_weight AS gain",
        )
    )
    scored = _dot_products(
        _candidates(compute_cutoffs(term_bounds), queries, products),
        queries,
        products,
        default_weight,
    )
    # Deduplicate disjunctive searches, which can match the same product through several terms.
    return (
        scored.filter("dot >= bar")
        if all_terms
        else scored.filter("dot >= bar").distinct()
    )


def _find_matches_by_tier(
    searches: DistinctSearches,
    query_vectors: DataFrame,
    product_vectors: DataFrame,
    all_terms: bool,
) -> DataFrame:
    """Run ``_find_top_matches`` for each tier, using the candidates selected for that tier's depth."""
    candidate_tasks = (
        partial(_select_candidates, product_vectors, max_depth)
        for max_depth in searches.tiers
    )
    queries, *candidates = run_concurrently(
        query_vectors.sparkSession, lambda: Lookup(query_vectors), *candidate_tasks
    )
    candidates_by_depth = dict(zip(searches.tiers, candidates))
    return searches.per_tier(
        searches.table,
        lambda tier, max_depth: _find_top_matches(
            tier, max_depth, queries, candidates_by_depth[max_depth], all_terms
        ),
    )


def tfidf_matches(
    catalog: DataFrame, searches: DistinctSearches, terms: Terms
) -> DataFrame:
    """Return ``(search_id, row_no, cosine)`` for all products that can rank in a search's top ``depth``."""
    index = TermIndex.build(catalog, terms) if isinstance(terms, Mapping) else terms
    query_vectors, weights = _tfidf_vectors(index, searches.table)
    product_vectors = _with_facets(weights, catalog, index.key)
    return _find_matches_by_tier(
        searches, query_vectors, product_vectors, all_terms=False
    ).withColumnRenamed("dot", "cosine")


def bm25_matches(
    catalog: DataFrame,
    index: KeywordIndex | PrefixIndex,
    searches: DistinctSearches,
    as_phrase: bool = False,
) -> DataFrame:
    """Return ``(search_id, row_no, score)`` for the top products in a search's facet that contain all its words.

    With ``as_phrase``, the words must appear consecutively and are scored as a single term.
    """
    term = (
        array_join(keywords("text"), " ")
        if as_phrase
        else explode(array_distinct(keywords("text")))
    )
    query_terms = searches.table.select("search_id", term.alias("term"))
    get_counts = index.phrase_counts if as_phrase else index.counts_of
    counts, n_products = run_concurrently(
        catalog.sparkSession,
        lambda: get_counts(query_terms.select("term")),
        catalog.count,
    )
    mean_length = max(index.n_words, 1) / max(n_products, 1)
    length_norm_sql = (
        f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * total / {mean_length}D)"
    )
    saturated_tf_sql = f"{BM25_K1 + 1}D * value / (value + {length_norm_sql})"
    product_vectors = _with_facets(
        _weight_maps(counts, "sku", "tf", "max(product_words)", saturated_tf_sql),
        catalog,
        "sku",
    )

    product_terms = product_vectors.filter("is_first").selectExpr(
        "explode(map_keys(weights)) AS term"
    )
    vocabulary = Lookup(
        product_terms.groupBy("term").agg(expr("count(*) AS df")), frequency="df"
    )
    idf_sql = f"ln(1 + ({n_products} - df + 0.5D) / (df + 0.5D))"
    terms_agg = expr(
        f"sort_array(collect_list(struct(df, term, {idf_sql} AS weight))) AS terms"
    )
    query_vectors = (
        vocabulary.join_to(query_terms, ["term"], "left")
        .groupBy("search_id")
        .agg(terms_agg)
    )
    scored = _find_matches_by_tier(
        searches, query_vectors, product_vectors, all_terms=True
    )
    return scored.selectExpr(
        "search_id", "row_no", f"round(dot, {SCORE_DECIMALS}) AS score"
    )
