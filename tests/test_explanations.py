"""Tests of saved search scores and term contributions against a dense computation on the saved model."""

from collections import defaultdict

import numpy as np
import pytest

from skuloom import cli
from skuloom.plans.current import publish_products
from skuloom.plans.indexes import load_latent_model
from tests import brute_force
from tests.support import (
    make_df,
    make_product_records,
    rows,
    stored,
    collect_tuples,
    write_tables,
)

TEXTS = [
    "low glass beaker",
    "tall glass beaker",
    "glass flask",
    "steel scale",
    "fine steel scale",
    "",
    None,
]
PRODUCTS = make_product_records(
    *({"search_text": text, "category": text and text[-5:]} for text in TEXTS)
)


class DenseModel:
    """NumPy reference implementation of the latent model saved in a warehouse."""

    def __init__(self, warehouse):
        model = load_latent_model(warehouse)
        self.pulls = {
            row["term"]: row["idf"] * np.array(row["loadings"])
            for row in rows(model.terms)
        }
        self._zero = np.zeros(model.dimensions)

    def parts(self, text):
        term_vectors = {
            term: tf * self.pulls.get(term, self._zero)
            for term, tf in brute_force.count_terms(text).items()
        }
        norm = np.linalg.norm(sum(term_vectors.values(), self._zero)) or 1
        return {term: term_vector / norm for term, term_vector in term_vectors.items()}

    def vector(self, text):
        return sum(self.parts(text).values(), self._zero)


def load_query_and_product_texts(data_dir):
    query_texts = {
        query["query_id"]: query["query"]
        for query in stored(data_dir, "search_queries")
    }
    return query_texts, {
        product["sku"]: product["search_text"]
        for product in stored(data_dir, "catalog_products")
    }


def assert_term_contributions(actual, data_dir, model):
    (query_texts, product_texts), results = load_query_and_product_texts(
        data_dir
    ), defaultdict(dict)
    for row in actual:
        results[row["query_id"], row["sku"], row["score"]][row["term"]] = row
    assert sum(map(len, results.values())) == len(actual)
    for (query_id, sku, score), terms in results.items():
        product_vector, product_terms = model.vector(
            product_texts[sku]
        ), brute_force.count_terms(product_texts[sku])
        expected = {
            term: term_vector @ product_vector
            for term, term_vector in model.parts(query_texts[query_id]).items()
        }
        assert {
            term: row["contribution"] for term, row in terms.items()
        } == pytest.approx(expected, abs=1e-4)
        assert all(
            (row["is_known"], row["in_text"]) == (t in model.pulls, t in product_terms)
            for t, row in terms.items()
        )
        assert score == 1 or score == pytest.approx(
            0.85 * max(sum(expected.values()), 0), abs=2e-4
        )


@pytest.fixture
def odd_dir(tmp_path):
    texts = [
        "beaker",
        " BEAKER ",
        "steel steel unheard",
        "ab-10006",
        "?",
        "",
        None,
        "glass scale " * 3000,
    ]
    queries = [{"query_id": 100 * i, "query": text} for i, text in enumerate(texts)]
    queries += [
        {"query_id": 900, "query": "beaker", "category": "FLASK"},
        {"query_id": 901, "query": "flask"},
    ]
    return write_tables(
        tmp_path / "odd", catalog_products=PRODUCTS, search_queries=queries
    )


def test_cli_explains_results_and_filtered_out_product(
    spark, warehouse, capsys, monkeypatch
):
    def run_explain(*args):
        cli.main(
            [
                "explain",
                "--warehouse",
                warehouse.root,
                "glass flask",
                "--category",
                "flask",
                *args,
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    publish_products(warehouse, make_df(spark, "catalog_products", PRODUCTS))
    assert run_explain().count("|1|AB-10003|0.85|") == 3
    assert "passes_filters|false" in run_explain("--sku", "AB-10001")
