"""Search jobs for queries and raw requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.operators import query_insights, search
from skuloom.operators.directory import Directory
from skuloom.operators.postings import build_postings
from skuloom.operators.prefixes import PrefixIndex
from skuloom.operators.ranking import FULL_RESULT_COLUMNS
from skuloom.operators.sentence_model import SentenceModel
from skuloom.operators.tfidf import FIELD_WEIGHTS
from skuloom.operators.vector_index import DEFAULT_RECALL
from skuloom.operators.vectors import EMBEDDING_DIMENSIONS
from skuloom.plans import tables
from skuloom.plans.current import publish_products
from skuloom.plans.indexes import (
    get_or_build_prefix_index,
    save_directory,
    save_keyword_index,
    save_vector_index,
)
from skuloom.plans.ingest import ingest_then_search
from skuloom.plans.normalize import normalize_feed, upsert_into_catalog
from skuloom.plans.reconcile import reconcile_current_catalog
from skuloom.plans.search import (
    CatalogSearch,
    KeywordSearch,
    answer_queries,
    answer_requests,
    validate_requests,
)
from skuloom.queries import inputs
from skuloom.sources.catalog import publish_catalog
from skuloom.sources.warehouse import Warehouse


def hybrid_search(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank products for each query by SKU match and LSA similarity, with explanations."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    return answer_queries(CatalogSearch.fit(catalog, warehouse), queries, warehouse)


def sentence_search(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run hybrid search with the latest pretrained sentence model, saving product embeddings for reuse."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    model = SentenceModel(inputs.read_sentence_models(spark, data_dir))
    return answer_queries(
        CatalogSearch.fit(catalog, warehouse, model), queries, warehouse
    )


def ingest_and_search(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the raw feed and pages, then return ranked results with explanations, in one resumable run."""
    pages = inputs.pages(spark, data_dir)
    queries = inputs.queries(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return ingest_then_search(
        *inputs.read_feed_and_aliases(spark, data_dir), pages, queries, warehouse
    )


def search_current_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run hybrid search after upserting the feed into the current catalog, and again after a full overwrite."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed, aliases = inputs.read_feed_and_aliases(spark, data_dir)

    def run_search(stage: str) -> DataFrame:
        results = (
            CatalogSearch.current(warehouse)
            .search(inputs.queries(spark, data_dir))
            .rows()
        )
        return results.selectExpr(f"'{stage}' AS stage", "*")

    publish_catalog(warehouse, tables.PRODUCTS, inputs.catalog(spark, data_dir))
    upsert_into_catalog(feed, aliases, warehouse)
    results_after_upsert = run_search("upserted")
    normalize_feed(feed, aliases, warehouse)
    return results_after_upsert.union(run_search("normalized"))


def request_parse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the status and decoded query of each raw request, quarantining invalid requests."""
    parsed = validate_requests(
        inputs.requests(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
    return parsed.drop("requested_at", "target")


def answer_search_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return a status and a JSON response for each raw request, using hybrid search."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catalog_search = CatalogSearch.fit(inputs.catalog(spark, data_dir), warehouse)
    return answer_requests(catalog_search, inputs.requests(spark, data_dir), warehouse)


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search on TF-IDF weights without dimensionality reduction, so only shared terms match."""
    return search.search_by_terms(
        *inputs.read_catalog_and_queries(spark, data_dir)
    ).rows()


def results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of ``tfidf_search`` as one JSON document per query."""
    return search.search_by_terms(
        *inputs.read_catalog_and_queries(spark, data_dir), columns=FULL_RESULT_COLUMNS
    ).documents()


def field_weighted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``tfidf_search`` with per-field weights that boost names and downweight shipping notes."""
    return search.search_by_terms(
        *inputs.read_catalog_and_queries(spark, data_dir), FIELD_WEIGHTS
    ).rows()


def keyword_search(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return products containing all query terms, ignoring case and accents, ranked by BM25."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    index = save_keyword_index(
        build_postings(catalog), warehouse or Warehouse.scratch(spark)
    )
    return search.search_by_keywords(catalog, queries, index).rows()


def phrase_search(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return products containing the query as a phrase within one field, ranked by the phrase's BM25 score."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    index = save_keyword_index(
        build_postings(catalog), warehouse or Warehouse.scratch(spark)
    )
    return search.search_by_keywords(catalog, queries, index, as_phrase=True).rows()


def _build_prefix_index(catalog: DataFrame, warehouse: Warehouse | None) -> PrefixIndex:
    warehouse = warehouse or Warehouse.scratch(catalog.sparkSession)
    return get_or_build_prefix_index(
        save_keyword_index(build_postings(catalog), warehouse), warehouse
    )


def prefix_search(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return products with a prefix match for every query term, ranked by BM25 over all matching terms."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    return search.search_by_keywords(
        catalog, queries, _build_prefix_index(catalog, warehouse)
    ).rows()


def query_completions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Autocomplete each query's last word with the top five catalog terms by document frequency."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    return _build_prefix_index(catalog, warehouse).complete(queries)


def search_amended_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run ``keyword_search`` after reconciling the indexed catalog and reindexing only the changed products."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    publish_products(warehouse, catalog)
    reconcile_current_catalog(warehouse)
    return KeywordSearch.current(warehouse).search(queries).rows()


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search with exact nearest neighbors over an external model's embeddings."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    index = search.index_embeddings(catalog, inputs.read_vectors(spark, data_dir))
    return search.search_by_embedding(catalog, queries, index).rows()


def approx_vector_search(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Approximate ``vector_search`` with a saved index, probing just enough cells to reach the target recall."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    products = inputs.read_vectors(spark, data_dir).join(catalog, "sku")
    warehouse = warehouse or Warehouse.scratch(spark)
    index = save_vector_index(
        products, "embedding", EMBEDDING_DIMENSIONS, tables.EMBEDDING_INDEX, warehouse
    )
    return search.search_by_embedding(catalog, queries, index, DEFAULT_RECALL).rows()


def sku_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the SKUs in each query and flag whether the matching products pass its filters."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    return query_insights.look_up_skus(Directory.of(catalog), queries)


def stored_sku_lookup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the catalog's ``Directory`` and run ``sku_lookup``, reading only the pages with the requested SKUs."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    return query_insights.look_up_skus(
        save_directory(catalog, warehouse or Warehouse.scratch(spark)), queries
    )


def sku_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest SKUs for queries that are one character away from a match."""
    return query_insights.suggest_skus(
        *inputs.read_catalog_and_queries(spark, data_dir)
    )


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that pass each query's filters, to identify filters that match nothing."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    return query_insights.count_facets(Directory.of(catalog), queries)


def facet_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the catalog's ``Directory`` and use it to list the first products that pass each query's filters."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    return query_insights.list_facets(
        save_directory(catalog, warehouse or Warehouse.scratch(spark)), queries
    )


def unknown_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary query words with suggested spelling corrections."""
    return query_insights.find_unknown_words(
        *inputs.read_catalog_and_queries(spark, data_dir)
    )
