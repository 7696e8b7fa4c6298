"""Jobs that build the catalog's text models: full-text index, TF-IDF weights and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from skuloom.functions.text import words
from skuloom.operators import tfidf
from skuloom.operators.enrichment import Harvest
from skuloom.operators.lookup import Lookup
from skuloom.operators.lsa import fit_latent_model
from skuloom.operators.postings import build_postings
from skuloom.operators.reconciliation import Reconciliation
from skuloom.operators.sentence_model import SentenceModel
from skuloom.plans import indexes
from skuloom.plans.embeddings import ProductEmbeddings, embedding_changes
from skuloom.plans.ingest import ingest
from skuloom.queries import inputs
from skuloom.runtime import run_concurrently
from skuloom.sources.warehouse import Warehouse


def postings_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the inverted index, stored by term, with each term's positions in each product."""
    postings = build_postings(inputs.catalog(spark, data_dir))
    return indexes.save_keyword_index(
        postings, warehouse or Warehouse.scratch(spark)
    ).entries


def postings_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Index the stored catalog, update the index with scraped products, and return the changed postings."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catalog = inputs.catalog(spark, data_dir)
    _, enrichment = run_concurrently(
        spark,
        lambda: postings_build(spark, data_dir, warehouse),
        lambda: Harvest(catalog, inputs.pages(spark, data_dir)),
    )
    return indexes.refresh_postings(catalog, enrichment.touched, warehouse)


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unigram and bigram frequencies for each product's search text."""
    term_counts = tfidf.count_terms(inputs.catalog(spark, data_dir), "sku")
    return term_counts.selectExpr(
        "sku", "term", "if(contains(term, ' '), 2, 1) AS n_words", "int(tf) AS tf"
    )


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the catalog vocabulary with each term's document frequency and IDF."""
    catalog = inputs.catalog(spark, data_dir)
    return indexes.publish_vocabulary(
        catalog, warehouse or Warehouse.scratch(spark)
    ).drop("n_documents")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's L2-normalized TF-IDF weights."""
    catalog = inputs.catalog(spark, data_dir)
    term_counts = tfidf.count_terms(catalog, "sku")
    vocabulary = Lookup(
        tfidf.fit_vocabulary(term_counts, catalog.count()).drop("total_tf"),
        frequency="df",
    )
    return tfidf.unit_weights(term_counts, "sku", vocabulary).select(
        "sku", "term", "weight"
    )


def lsa_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save the LSA model, and publish product vectors of up to 64 dimensions."""
    return indexes.publish_latent_vectors(
        inputs.catalog(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def query_embed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save the catalog's LSA model, then reload it and embed every query."""
    warehouse = warehouse or Warehouse.scratch(spark)
    model, _ = fit_latent_model(
        inputs.catalog(spark, data_dir), ["row_no"], "search_text"
    )
    indexes.save_latent_model(model, warehouse)
    loaded_model = indexes.load_latent_model(warehouse)
    return loaded_model.embed(
        inputs.queries(spark, data_dir), ["query_id"], "query"
    ).drop("n_terms")


def lsa_fold_in(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit LSA on the stored catalog, then upsert vectors for scraped products without refitting."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catalog = inputs.catalog(spark, data_dir)
    _, enrichment = run_concurrently(
        spark,
        lambda: lsa_index(spark, data_dir, warehouse),
        lambda: Harvest(catalog, inputs.pages(spark, data_dir)),
    )
    return indexes.upsert_latent_vectors(
        enrichment.touched.select("sku", "is_new", "search_text"), warehouse
    )


def lsa_refit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit LSA on the stored catalog, merge mistyped scraped products, and refit from the saved components."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _, reconciliation = run_concurrently(
        spark,
        lambda: lsa_index(spark, data_dir, warehouse),
        lambda: Reconciliation(inputs.catalog(spark, data_dir)),
    )
    return indexes.publish_latent_vectors(reconciliation.catalog(), warehouse)


def lsa_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each LSA component's topic and how much of the catalog text it explains."""
    catalog = inputs.catalog(spark, data_dir)
    (model, _), n_nonempty_documents = run_concurrently(
        spark,
        lambda: fit_latent_model(catalog, ["row_no"], "search_text"),
        catalog.filter(size(words("search_text")) > 0).count,
    )
    return model.topics(n_nonempty_documents)


def sentence_embedding_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish embeddings of all product texts and queries using the latest sentence model."""
    catalog, queries = inputs.read_catalog_and_queries(spark, data_dir)
    model = SentenceModel(inputs.read_sentence_models(spark, data_dir))
    return indexes.publish_sentence_vectors(
        catalog, queries, model, warehouse or Warehouse.scratch(spark)
    )


def sentence_index_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Embed the stored catalog, rebuild it from the feed and pages, and embed only the new texts.

    Returns the change type, embedding and whether it was reused for each product in either catalog.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    embeddings = ProductEmbeddings(
        SentenceModel(inputs.read_sentence_models(spark, data_dir)), warehouse
    )
    previous_embeddings, rebuilt_catalog = run_concurrently(
        spark,
        lambda: embeddings.refresh(inputs.catalog(spark, data_dir)),
        lambda: ingest(
            *inputs.read_feed_and_aliases(spark, data_dir),
            inputs.pages(spark, data_dir),
            warehouse,
        ),
    )
    return embedding_changes(previous_embeddings, embeddings.refresh(rebuilt_catalog))
