"""Tests of the distributed SVD against an exact dense SVD. Only rotation-invariant values are compared."""

import random

import numpy as np
import pytest
from skuloom.plans import indexes, tables
from skuloom.queries import text
from tests import brute_force
from tests.brute_force import ExactLatentModel, count_terms
from tests.support import rows, stored, collect_tuples


@pytest.fixture(scope="module")
def exact(data_dir):
    return ExactLatentModel(
        [product["search_text"] for product in stored(data_dir, "catalog_products")]
    )


def test_lsa_fit_and_fold_in_on_sample_catalog(spark, data_dir, warehouse, exact):
    products = stored(data_dir, "catalog_products")
    folded_in = {
        row["sku"]: row for row in rows(text.lsa_fold_in(spark, data_dir, warehouse))
    }
    fitted = {
        row["sku"]: row
        for row in rows(
            spark.read.parquet(warehouse.versions(tables.LATENT_VECTORS)[0].path)
        )
    }
    assert (
        0.998
        <= sum(row["norm"] ** 2 for row in fitted.values()) / (exact.strengths**2).sum()
        <= 1
    )

    loadings = dict(
        collect_tuples(indexes.load_latent_model(warehouse).terms, "term", "loadings")
    )
    components = np.array([loadings[term] for term in exact.column])
    np.testing.assert_allclose(components.T @ components, np.eye(64), atol=1e-9)
    projections = (
        exact.weights([product["search_text"] for product in products]) @ components
    )
    np.testing.assert_allclose(
        [fitted[product["sku"]]["vector"] for product in products],
        projections,
        atol=1e-9,
    )
    assert all(
        fitted[product["sku"]]["n_terms"] == len(count_terms(product["search_text"]))
        for product in products
    )

    harvested = brute_force.expected_harvest(
        brute_force.matched_cards(stored(data_dir, "snapshot_pages"), products),
        products,
    )
    upserted = [
        product for product in harvested if "n_cards" in product or "page_id" in product
    ]
    projections = (
        exact.weights([product["search_text"] for product in upserted]) @ components
    )
    np.testing.assert_allclose(
        [folded_in[product["sku"]]["vector"] for product in upserted],
        projections,
        atol=1e-9,
    )
    assert collect_tuples(
        folded_in.values(), "sku", "is_new", "n_terms", "n_known_terms"
    ) == sorted(
        (
            p["sku"],
            "page_id" in p,
            len(count_terms(p["search_text"])),
            len(count_terms(p["search_text"]).keys() & exact.column.keys()),
        )
        for p in upserted
    )
    assert collect_tuples(
        warehouse.read(tables.LATENT_VECTORS), "sku", "vector"
    ) == collect_tuples((fitted | folded_in).values(), "sku", "vector")


def test_query_embedding_norms_match_exact_model(spark, data_dir, exact):
    queries = sorted(
        stored(data_dir, "search_queries"), key=lambda query: query["query_id"]
    )
    _, known_term_counts, norms = zip(
        *collect_tuples(
            text.query_embed(spark, data_dir), "query_id", "n_known_terms", "norm"
        )
    )
    assert list(known_term_counts) == [
        len(count_terms(query["query"]).keys() & exact.column.keys())
        for query in queries
    ]
    np.testing.assert_allclose(
        norms,
        np.linalg.norm(exact.embed([query["query"] for query in queries]), axis=1),
        atol=0.03,
    )


def test_topics_match_exact_svd(spark, data_dir, exact):
    topics = sorted(
        rows(text.lsa_topics(spark, data_dir)), key=lambda topic: topic["component"]
    )
    n_documents = sum(
        bool(count_terms(product["search_text"]))
        for product in stored(data_dir, "catalog_products")
    )
    np.testing.assert_allclose(
        [topic["strength"] for topic in topics], exact.strengths, rtol=0.01
    )
    np.testing.assert_allclose(
        [topic["share"] * n_documents for topic in topics],
        [t["strength"] ** 2 for t in topics],
    )
    terms = list(exact.column)
    assert set(topics[0]["top_terms"]) <= {
        terms[i] for i in np.argsort(-abs(exact.directions[:, 0]))[:15]
    }
    for topic in topics:
        sort_keys = [
            (-abs(loading), term)
            for loading, term in zip(topic["loadings"], topic["top_terms"])
        ]
        assert len(sort_keys) == 10 and sort_keys == sorted(sort_keys)


UPDATES = {
    "a few edits": (
        lambda texts: [f"{doc} | now in stock" for doc in texts[:60]] + texts[90:],
        True,
    ),
    "new topics": (
        lambda texts: texts + [f"orrery{i % 8} brass{i % 8} no{i}" for i in range(200)],
        True,
    ),
    "other products": (
        lambda texts: [doc and doc[::-1] for doc in texts[:1500]] + texts[1500:],
        False,
    ),
    "half as many": (lambda texts: texts[::2], False),
}
