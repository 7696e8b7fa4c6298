"""The searches. Each takes a catalog and a table of queries, and differs only in its similarity.

A query has ``query_id``, ``query``, the optional filters ``manufacturer`` and ``category``, and
``top_k``. Models always cover the whole catalog, so a filter never changes a score.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lower

from skuloom.functions.scoring import (
    COSINE_STEP,
    product_facets,
    query_facet,
    normalize_query,
)
from skuloom.operators.all_cosines import all_cosines
from skuloom.operators.directory import PRODUCT_COLUMNS, Directory
from skuloom.operators.postings import KeywordIndex
from skuloom.operators.prefixes import PrefixIndex
from skuloom.operators.ranking import (
    BRIEF_RESULT_COLUMNS,
    FULL_RESULT_COLUMNS,
    Ranking,
    DistinctSearches,
    with_scores,
)
from skuloom.operators.term_search import Terms, bm25_matches, tfidf_matches
from skuloom.operators.tfidf import SEARCH_TEXT_ONLY
from skuloom.operators.vector_index import VectorIndex
from skuloom.operators.vectors import EMBEDDING_DIMENSIONS, unit_vectors, unpack_vectors


class TextModel(Protocol):
    """Anything that turns texts into vectors, such as a ``LatentModel`` or a ``SentenceModel``."""

    def embed(self, texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
        """One row per text, with its ``keys`` and an array ``vector``."""


def index_entries(products: DataFrame, vector: str, dimensions: int) -> DataFrame:
    """What a ``VectorIndex`` needs of products that carry a vector column."""
    entries = products.select(
        col("row_no").alias("id"), product_facets().alias("facets"), vector
    )
    return unit_vectors(entries, vector, dimensions)


def index_embeddings(
    catalog: DataFrame, vectors: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> VectorIndex:
    """An index of an outside model's ``(sku, embedding)`` rows, for the current application only."""
    return VectorIndex.build(
        index_entries(vectors.join(catalog, "sku"), "embedding", dimensions), dimensions
    )


def _find_nearest_neighbours(
    index: VectorIndex,
    searches: DistinctSearches,
    embedded: DataFrame,
    vector: str,
    **effort,
) -> DataFrame:
    def search(tier: DataFrame, deepest: int) -> DataFrame:
        asking = unit_vectors(tier, vector, index.centres.shape[1])
        # A cosine this small scores 0, like the products that are not found at all.
        return index.up_to_depth(deepest).search(
            asking, step=COSINE_STEP, lowest=COSINE_STEP / 4, **effort
        )

    found = searches.per_tier(
        embedded.select("search_id", "facet", "depth", vector), search
    )
    return found.withColumnRenamed("id", "row_no")


def search_by_terms(
    catalog: DataFrame,
    queries: DataFrame,
    terms: Terms = SEARCH_TEXT_ONLY,
    columns: Sequence[str] = BRIEF_RESULT_COLUMNS,
    directory: Directory | None = None,
) -> Ranking:
    """Exact catalog numbers, then the TF-IDF cosine; ``terms`` is an index, or the weighted fields for one."""
    searches = DistinctSearches(queries)
    return searches.blend(
        catalog,
        lambda: tfidf_matches(catalog, searches, terms),
        columns,
        directory=directory,
    )


def search_by_embedding(
    catalog: DataFrame,
    queries: DataFrame,
    index: VectorIndex,
    recall: float | None = None,
    keep_zeros: bool = False,
) -> Ranking:
    """Exact catalog numbers, then the cosine of the queries' ``embedding`` with the indexed vectors.

    The result is exact, unless a ``recall`` says which share of the true results is enough.
    """
    searches = DistinctSearches(queries, signals=["embedding"])
    return searches.blend(
        catalog,
        lambda: _find_nearest_neighbours(
            index, searches, searches.table, "embedding", recall=recall
        ),
        keep_zeros=keep_zeros,
    )


def _score_all_pairs(
    asked: DataFrame, products: DataFrame, vector: str, dimensions: int
) -> DataFrame:
    keyed = products.withColumns({"number": lower("sku"), "facets": product_facets()})
    pairs = all_cosines(asked, keyed, vector, dimensions)
    scored = with_scores(pairs.selectExpr("*", "number = text AS is_exact"))
    passes = array_contains("facets", col("facet"))
    return scored.withColumn("passes_filters", passes).drop(
        "text", "number", "facet", "facets", "is_exact"
    )


def score_all_by_embedding(
    catalog: DataFrame, queries: DataFrame, vectors: DataFrame
) -> DataFrame:
    """What ``search_by_embedding`` sees in each product for each query, before it filters or cuts anything.

    ``vectors`` has ``(sku, embedding)``. A row has the ``query_id``, the product's columns, ``cosine``,
    ``score``, ``reason_code`` and ``passes_filters``. A product without a vector has the cosine 0.
    """
    asked = queries.select(
        "query_id",
        normalize_query("query").alias("text"),
        query_facet().alias("facet"),
        "embedding",
    )
    products = catalog.select(*PRODUCT_COLUMNS).join(
        vectors.select("sku", "embedding"), "sku", "left"
    )
    return _score_all_pairs(asked, products, "embedding", EMBEDDING_DIMENSIONS)


def score_all_by_text_model(
    catalog: DataFrame,
    queries: DataFrame,
    model: TextModel,
    index: VectorIndex,
    as_typed: bool = False,
) -> DataFrame:
    """The same for ``search_by_meaning``, from the vectors in its index. Only the queries are embedded."""
    text = normalize_query("query")
    seen = col("query") if as_typed else text
    asked = queries.select(
        "query_id",
        text.alias("number"),
        query_facet().alias("facet"),
        seen.alias("seen"),
    )
    keys = ["query_id", "number", "facet"]
    embedded = model.embed(asked, keys, "seen").selectExpr(
        "query_id", "number AS text", "facet", "vector"
    )
    vectors = unpack_vectors(index.members.selectExpr("id AS row_no", "vector"))
    products = (
        catalog.select("row_no", *PRODUCT_COLUMNS)
        .join(vectors, "row_no", "left")
        .drop("row_no")
    )
    return _score_all_pairs(embedded, products, "vector", index.centres.shape[1])


def search_by_text_model(
    catalog: DataFrame,
    queries: DataFrame,
    model: TextModel,
    index: VectorIndex,
    probes: int | None = None,
    directory: Directory | None = None,
    as_typed: bool = False,
) -> Ranking:
    """Exact catalog numbers, then the cosine in a text model's space, with a reason for each result.

    The model sees each query trimmed and in lower case, unless it is to see it ``as_typed``.
    """
    searches = DistinctSearches(queries, signals=["query"] if as_typed else [])

    def find_matches() -> DataFrame:
        embedded = model.embed(
            searches.table,
            ["search_id", "facet", "depth"],
            "query" if as_typed else "text",
        )
        return _find_nearest_neighbours(
            index, searches, embedded, "vector", probes=probes
        )

    return searches.blend(
        catalog, find_matches, FULL_RESULT_COLUMNS, directory=directory
    )


def search_by_keywords(
    catalog: DataFrame,
    queries: DataFrame,
    index: KeywordIndex | PrefixIndex,
    as_phrase: bool = False,
) -> Ranking:
    """The products that hold all of a query's words in the full-text index, anywhere or in a row, by BM25."""
    searches = DistinctSearches(queries)
    return searches.order(catalog, bm25_matches(catalog, index, searches, as_phrase))
