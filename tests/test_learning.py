"""Tests for held-out accuracy and label leakage in the trained models."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skuloom.operators import classifier
from skuloom.operators.relevance import learn_ranking, score_judged_pairs
from skuloom.plans import tables
from skuloom.queries import catalog, inputs
from skuloom.runtime import materialize
from tests.brute_force import group_records
from tests.support import (
    assert_rows_equal,
    make_df,
    make_product_records,
    rows,
    stored,
    collect_tuples,
)


def test_category_classifier_meets_accuracy_threshold(spark, data_dir, warehouse):
    canonical = {alias["category"] for alias in stored(data_dir, "category_aliases")}
    predictions = rows(catalog.category_classifier(spark, data_dir, warehouse))
    expected = [
        product
        | {
            "labelled": product["category"] in canonical
            and not product["category_imputed"]
        }
        for product in stored(data_dir, "catalog_products")
    ]
    assert_rows_equal(predictions, expected, ["sku", "category", "labelled"])
    assert all(
        row["predicted_category"] in canonical and 0 <= row["confidence"] <= 1
        for row in predictions
    )
    accuracy = np.mean(
        [
            row["predicted_category"] == row["category"]
            for row in predictions
            if row["labelled"]
        ]
    )
    assert accuracy >= 0.9
    assert warehouse.read(
        tables.CATEGORY_ACCURACY
    ).first().held_out_accuracy == pytest.approx(accuracy)


def test_leave_one_out_prediction_matches_refit_without_product(spark, tiny_dir):
    products = materialize(
        classifier.with_labels(
            inputs.catalog(spark, tiny_dir), inputs.aliases(spark, tiny_dir)
        )
    )
    is_held_out = (
        col("sku") == products.filter("label IS NOT NULL").agg(F.min("sku")).first()[0]
    )
    actual = classifier.predict_categories(
        classifier.fit_classifier(products), products.filter(is_held_out)
    )
    unlabelled = products.filter(is_held_out).withColumn(
        "label", lit(None).cast("string")
    )
    assert_rows_equal(
        actual,
        classifier.predict_categories(
            classifier.fit_classifier(products.filter(~is_held_out)), unlabelled
        ),
    )


def test_sole_labelled_product_gets_no_prediction(spark):
    products = make_df(
        spark,
        "catalog_products",
        make_product_records({"category": "Glass"}, {"name": "?", "manufacturer": ""}),
    )
    products = classifier.with_labels(
        products, make_df(spark, "category_aliases", [("glass", "Glass")])
    )
    predictions = classifier.predict_categories(
        classifier.fit_classifier(products), products
    )
    assert collect_tuples(predictions, "sku", "predicted_category") == [
        ("AB-10002", "Glass")
    ]


def test_query_judgments_do_not_leak_into_own_scores(spark, tiny_dir):
    scored = materialize(
        score_judged_pairs(
            *inputs.read_catalog_and_queries(spark, tiny_dir),
            inputs.read_labels(spark, tiny_dir)
        )
    )
    is_held_out = col("query_id") == scored.agg(F.min("query_id")).first()[0]
    flipped = scored.withColumn(
        "gain", when(is_held_out, 3 - col("gain")).otherwise(col("gain"))
    )
    assert_rows_equal(
        learn_ranking(flipped).ranked.filter(is_held_out),
        learn_ranking(scored).ranked.filter(is_held_out),
        ["sku", "score"],
    )
    assert set(
        collect_tuples(learn_ranking(scored.filter(is_held_out)).ranked, "score")
    ) == {(0,)}
