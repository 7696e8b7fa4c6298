"""Build, save, load and update the indexes and models used by search.

For models that span several tables, the smallest table is published last as a commit marker, and
loaders use its run id for the other tables. Readers therefore never mix tables from different runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skuloom.operators import postings, tfidf
from skuloom.operators.directory import Directory, StoredDirectory
from skuloom.operators.kmeans import centre_table
from skuloom.operators.lookup import Lookup
from skuloom.operators.lsa import LatentModel, fit_latent_model
from skuloom.operators.ordering import with_rank
from skuloom.operators.postings import (
    INDEXED_FIELDS,
    KeywordIndex,
    apply_changes,
    diff_postings,
)
from skuloom.operators.prefixes import PrefixIndex, build_word_prefixes
from skuloom.operators.search import TextModel, index_entries
from skuloom.operators.term_search import SavedTermIndex, TermIndex
from skuloom.operators.vector_index import VectorIndex
from skuloom.plans import tables
from skuloom.runtime import materialize, materialize_with_metrics, run_concurrently
from skuloom.sources.point_reads import point_read_options
from skuloom.sources.term_tables import TermTable
from skuloom.sources.warehouse import Warehouse

# Rebuild the full-text index from scratch when more than this fraction of its products has changed.
MAX_AMENDED_SHARE = 0.25


def _with_product_lengths(postings_df: DataFrame) -> DataFrame:
    if "product_words" in postings_df.columns:
        return postings_df
    return postings_df.selectExpr(
        "*", "sum(tf) OVER (PARTITION BY sku) AS product_words"
    )


def _store_entries(
    postings_df: DataFrame,
    name: str,
    warehouse: Warehouse,
    unchanged_word_count: int = 0,
    pack: bool = True,
    **metadata: str,
) -> TermTable:
    return TermTable.publish(
        warehouse,
        name,
        postings_df,
        pack,
        n_words=f"coalesce(sum(tf), 0L) + {unchanged_word_count}L",
        **metadata,
    )


def save_keyword_index(postings_df: DataFrame, warehouse: Warehouse) -> KeywordIndex:
    """Publish the output of ``build_postings`` as the full-text index, keyed by term."""
    return KeywordIndex(
        _store_entries(_with_product_lengths(postings_df), tables.POSTINGS, warehouse)
    )


def save_keyword_index_delta(
    indexed_catalog: DataFrame,
    base_run_id: str,
    catalog: DataFrame,
    warehouse: Warehouse,
) -> KeywordIndex:
    """Publish the full-text index of ``catalog`` as a delta on the index saved for ``indexed_catalog``.

    Only changed products are tokenized, shuffled and written; the rest reuse the files of ``base_run_id``.
    Above ``MAX_AMENDED_SHARE``, fall back to a full rebuild, which produces the same postings.
    """
    changed_products, n_changed, n_indexed = _compare(indexed_catalog, catalog)
    if n_changed > MAX_AMENDED_SHARE * n_indexed:
        return save_keyword_index(
            postings.build_postings(catalog, sized=True), warehouse
        )
    return _publish_delta(changed_products, base_run_id, warehouse)


def extend_keyword_index_delta(
    indexed_catalog: DataFrame,
    base_run_id: str,
    catalog: DataFrame,
    warehouse: Warehouse,
) -> KeywordIndex | None:
    """Publish the full-text index of ``catalog`` as a second delta on the one saved for ``indexed_catalog``.

    This keeps a small update from recomputing a large previous one. Return None without publishing if the existing
    delta is small or already stacked on another delta, or if the changes exceed ``MAX_AMENDED_SHARE`` of its size.
    """
    metadata = warehouse.facts(warehouse.latest(tables.AMENDED_POSTINGS, base_run_id))
    if not warehouse.for_run(metadata["amends"]).has_published(tables.POSTINGS):
        return None
    delta_ratio = metadata["n_rows"] / max(
        warehouse.facts(warehouse.latest(tables.POSTINGS, metadata["amends"]))[
            "n_rows"
        ],
        1,
    )
    if delta_ratio < MAX_AMENDED_SHARE**2:
        return None
    changed_products, n_changed, n_indexed = _compare(indexed_catalog, catalog)
    if n_changed > MAX_AMENDED_SHARE * min(delta_ratio, MAX_AMENDED_SHARE) * n_indexed:
        return None
    return _publish_delta(changed_products, base_run_id, warehouse)


def _compare(
    indexed_catalog: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return the output of ``find_changed_products``, its row count and the indexed product count."""
    (changed_products, metrics), n_indexed = run_concurrently(
        catalog.sparkSession,
        lambda: materialize_with_metrics(
            postings.find_changed_products(indexed_catalog, catalog), n="count(*)"
        ),
        indexed_catalog.count,
    )
    return changed_products, metrics["n"], n_indexed


def _publish_delta(
    changed_products: DataFrame, base_run_id: str, warehouse: Warehouse
) -> KeywordIndex:
    base_index = load_keyword_index(warehouse, base_run_id)
    old, new = (
        changed_products.filter(f"{side} IS NOT NULL").select(f"{side}.*")
        for side in ("old", "new")
    )
    outdated = warehouse.publish(tables.OUTDATED_PRODUCTS, postings.count_words(old))
    unchanged_word_count = (
        base_index.n_words
        - outdated.selectExpr("coalesce(sum(product_words), 0L)").first()[0]
    )
    new_postings = postings.build_postings(new, sized=True)
    delta = _store_entries(
        new_postings,
        tables.AMENDED_POSTINGS,
        warehouse,
        unchanged_word_count,
        amends=f"'{base_run_id}'",
    )
    return base_index.amended(outdated, delta)


def has_keyword_index(warehouse: Warehouse) -> bool:
    """Return whether the current run has published a full-text index or an index delta."""
    return warehouse.has_published(tables.POSTINGS) or warehouse.has_published(
        tables.AMENDED_POSTINGS
    )


def load_keyword_index(warehouse: Warehouse, run_id: str | None = None) -> KeywordIndex:
    """Load the latest full build of the full-text index, or the index for ``run_id`` with any deltas applied."""
    if run_id and warehouse.for_run(run_id).has_published(tables.AMENDED_POSTINGS):
        delta = TermTable.load(
            warehouse, warehouse.latest(tables.AMENDED_POSTINGS, run_id)
        )
        outdated = warehouse.read(tables.OUTDATED_PRODUCTS, run_id)
        return load_keyword_index(warehouse, delta.facts["amends"]).amended(
            outdated, delta
        )
    return KeywordIndex(
        TermTable.load(warehouse, warehouse.latest(tables.POSTINGS, run_id))
    )


def get_or_build_prefix_index(index: KeywordIndex, warehouse: Warehouse) -> PrefixIndex:
    """Load the current run's prefix index, building and publishing it on first use."""
    if warehouse.has_published(tables.WORD_PREFIXES):
        return PrefixIndex(
            index,
            TermTable.load(
                warehouse, warehouse.latest(tables.WORD_PREFIXES, warehouse.run_id)
            ),
        )
    return PrefixIndex(
        index,
        TermTable.publish(
            warehouse, tables.WORD_PREFIXES, build_word_prefixes(index.entries)
        ),
    )


def refresh_postings(
    catalog: DataFrame, updated_products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply ``updated_products`` to the published index of ``catalog`` and return the postings diff.

    Postings are compared and recounted only for products that changed.
    """
    changes = materialize(
        diff_postings(catalog, materialize(updated_products.select(*INDEXED_FIELDS)))
    )
    existing_postings = load_keyword_index(warehouse).table.rows
    changed_skus = Lookup(changes.select("sku").distinct(), frequency="1")
    updated_postings = apply_changes(
        changed_skus.join_to(
            existing_postings.drop("product_words"), ["sku"], "left_semi"
        ),
        changes,
    )
    unchanged_postings = changed_skus.join_to(existing_postings, ["sku"], "left_anti")
    _store_entries(
        _with_product_lengths(updated_postings).unionByName(unchanged_postings),
        tables.POSTINGS,
        warehouse,
        pack=False,
    )
    return changes


def publish_vocabulary(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish each term's frequencies and IDF, along with the corpus size ``n_documents``."""
    n_documents = catalog.count()
    vocabulary = tfidf.fit_vocabulary(tfidf.count_terms(catalog, "row_no"), n_documents)
    return warehouse.publish(
        tables.VOCABULARY,
        vocabulary.withColumn("n_documents", lit(n_documents).cast("bigint")),
    )


def save_term_index(index: TermIndex, warehouse: Warehouse) -> SavedTermIndex:
    """Publish the products' TF-IDF weights, keyed by term."""
    return SavedTermIndex(
        TermTable.publish(warehouse, tables.TERM_WEIGHTS, index.unit_weights())
    )


def load_term_index(warehouse: Warehouse, run_id: str | None = None) -> SavedTermIndex:
    """Load the latest term index, or the one saved by ``run_id``."""
    return SavedTermIndex(
        TermTable.load(warehouse, warehouse.latest(tables.TERM_WEIGHTS, run_id))
    )


def save_directory(catalog: DataFrame, warehouse: Warehouse) -> StoredDirectory:
    """Publish the SKU and facet lookup tables as sorted files with Bloom filters on the lowercase keys."""
    directory = Directory.of(catalog)

    def publish_sorted(name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        return warehouse.publish(
            name,
            df.sortWithinPartitions(*sort_cols),
            options=point_read_options(sort_cols[0]),
        )

    sku_keys, facet_members = run_concurrently(
        warehouse.spark,
        lambda: publish_sorted(
            tables.SKU_KEYS, directory.numbers.repartitionByRange("text"), "text"
        ),
        lambda: publish_sorted(
            tables.FACET_MEMBERS,
            with_rank(directory.members, ["facet"], ["row_no"]),
            "facet",
            "rank",
        ),
    )
    return StoredDirectory(
        sku_keys,
        facet_members,
        publish_sorted(tables.FACET_SIZES, directory.sizes, "facet"),
    )


def load_directory(warehouse: Warehouse, run_id: str | None = None) -> StoredDirectory:
    """Load the latest fully published SKU and facet lookup tables, or those saved by ``run_id``."""
    run_id = warehouse.latest(tables.FACET_SIZES, run_id).run_id
    table_names = tables.SKU_KEYS, tables.FACET_MEMBERS, tables.FACET_SIZES
    return StoredDirectory(*(warehouse.read(name, run_id) for name in table_names))


def save_latent_model(model: LatentModel, warehouse: Warehouse) -> LatentModel:
    """Publish an LSA model and return a copy backed by the warehouse."""
    terms = warehouse.publish(tables.LATENT_TERMS, model.terms)
    strengths = pa.table({"strengths": [list(model.strengths)]})
    staged = warehouse.draft(
        tables.LATENT_STRENGTHS, warehouse.spark.createDataFrame(strengths)
    )
    staged.publish(n_documents=model.n_documents)
    return LatentModel(terms, model.strengths, model.n_documents)


def load_latent_model(warehouse: Warehouse, run_id: str | None = None) -> LatentModel:
    """Load the latest fully published LSA model, or the one saved by ``run_id``."""
    version = warehouse.latest(tables.LATENT_STRENGTHS, run_id)
    strengths = warehouse.load(version).first().strengths
    n_documents = warehouse.facts(version).get("n_documents", 0)
    return LatentModel(
        warehouse.read(tables.LATENT_TERMS, version.run_id),
        tuple(strengths),
        n_documents,
    )


def refit_latent_model(
    catalog: DataFrame,
    key_cols: Sequence[str],
    warehouse: Warehouse,
    group_cols: Sequence[str] = (),
) -> tuple[LatentModel, DataFrame]:
    """Fit the LSA model and vectors, warm-starting from the last saved model if the catalog has changed little."""
    previous_model = (
        load_latent_model(warehouse)
        if warehouse.versions(tables.LATENT_STRENGTHS)
        else None
    )
    return fit_latent_model(
        catalog, key_cols, "search_text", start=previous_model, alike_by=group_cols
    )


def publish_latent_vectors(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and save the catalog's LSA model, and publish every product's vector."""
    model, vectors = refit_latent_model(catalog, ["sku"], warehouse)
    _, published_vectors = run_concurrently(
        warehouse.spark,
        lambda: save_latent_model(model, warehouse),
        lambda: warehouse.publish(tables.LATENT_VECTORS, vectors.drop("n_known_terms")),
    )
    return published_vectors


def upsert_latent_vectors(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Embed products with the saved LSA model and upsert their vectors into the published table.

    ``products`` must contain ``sku`` and ``search_text``; other columns are passed through.
    """
    passthrough_cols = products.drop("sku", "search_text").columns
    new_vectors = materialize(
        load_latent_model(warehouse).embed(
            products, ["sku", *passthrough_cols], "search_text"
        )
    )
    existing_vectors = warehouse.read(tables.LATENT_VECTORS)
    unchanged_vectors = Lookup(new_vectors.select("sku"), frequency="1").join_to(
        existing_vectors, ["sku"], "left_anti"
    )
    warehouse.publish(
        tables.LATENT_VECTORS,
        unchanged_vectors.unionByName(new_vectors.select(*existing_vectors.columns)),
    )
    return new_vectors


def publish_sentence_vectors(
    catalog: DataFrame, queries: DataFrame, model: TextModel, warehouse: Warehouse
) -> DataFrame:
    """Publish embeddings for all products and queries, distinguished by the ``kind`` column."""
    texts = catalog.selectExpr(
        "'product' AS kind", "sku", "search_text AS text"
    ).unionByName(
        queries.selectExpr("'query' AS kind", "query_id", "query AS text"),
        allowMissingColumns=True,
    )
    return warehouse.publish(
        tables.SENTENCE_VECTORS, model.embed(texts, ["kind", "sku", "query_id"], "text")
    )


def save_vector_index(
    products: DataFrame,
    vector_col: str,
    dimensions: int,
    name: str,
    warehouse: Warehouse,
) -> VectorIndex:
    """Build an index on ``vector_col`` and publish it as ``<name>_members`` and the centroid table ``<name>``."""
    members, centroids = VectorIndex.divide(
        index_entries(products, vector_col, dimensions), dimensions
    )
    members = warehouse.publish(f"{name}_members", members)
    index, _ = run_concurrently(
        warehouse.spark,
        lambda: VectorIndex(members, centroids),
        lambda: warehouse.publish(name, centre_table(warehouse.spark, centroids)),
    )
    return index


def load_vector_index(
    name: str, warehouse: Warehouse, run_id: str | None = None
) -> VectorIndex:
    """Load the latest fully published version of the named vector index, or the one saved by ``run_id``."""
    run_id = warehouse.latest(name, run_id).run_id
    return VectorIndex.from_tables(
        warehouse.read(f"{name}_members", run_id), warehouse.read(name, run_id)
    )
