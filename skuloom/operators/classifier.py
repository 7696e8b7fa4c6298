"""Predict a product's category from its text.

Each word in a product votes for the categories in which it is concentrated. The model is a table of
counts, so subtracting a product's own counts gives exactly the model trained without that product.
This yields leave-one-out predictions for all labelled products from a single fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from skuloom.functions.text import keywords, with_bigrams
from skuloom.operators.lookup import Lookup
from skuloom.runtime import repartition_by_keys

# Vote weight per field. Category and search text (which contains it) are excluded to avoid label leakage.
VOTE_WEIGHTS = {
    "name": 1.0,
    "manufacturer": 0.25,
    "attributes": 0.25,
    "description": 0.25,
    "specs": 0.25,
}

# A constant feature that falls back to the most frequent category when no other feature votes.
_PRIOR = "prior"
_PRIOR_WEIGHT = 1e-3

# A vote is the category's smoothed share of the products containing a word, raised to a power so that
# discriminative words dominate. Shares below the minimum are pruned, leaving at most a few votes per word.
_SMOOTHING = 0.5
_VOTE_EXPONENT = 3
_MIN_SHARE = 0.2
_CONFIDENCE_SMOOTHING = 0.1


def with_labels(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``label``: the category if it is canonical and not imputed, otherwise null."""
    canonical = Lookup(
        aliases.selectExpr("category", "true AS is_canonical").distinct()
    )
    label = expr("if(is_canonical AND category_imputed IS NOT TRUE, category, NULL)")
    return (
        canonical.join_to(catalog, ["category"], "left")
        .withColumn("label", label)
        .drop("is_canonical")
    )


def _extract_features(products: DataFrame) -> DataFrame:
    """Extract each product's distinct ``(field, word)`` features, including name bigrams."""
    texts = repartition_by_keys(products.select("sku", "label", *VOTE_WEIGHTS), "sku")
    texts = texts.withColumn("specs", concat_ws(" ", "specs"))
    tokens = texts.withColumns({field: keywords(field) for field in VOTE_WEIGHTS})
    tokens = tokens.withColumns(
        {"name": with_bigrams("name"), _PRIOR: expr("array('')")}
    )
    by_field = tokens.unpivot(
        ["sku", "label"], [*VOTE_WEIGHTS, _PRIOR], "field", "words"
    )
    return by_field.selectExpr(
        "sku", "label", "field", "explode(array_distinct(words)) AS word"
    )


def fit_classifier(products: DataFrame) -> DataFrame:
    """Fit the model by counting labelled products with each feature, per category (``n``) and overall (``total``)."""
    counts = (
        _extract_features(products.filter("label IS NOT NULL"))
        .groupBy("field", "word", "label")
        .count()
    )
    return counts.selectExpr(
        "field",
        "word",
        "label AS category",
        "count AS n",
        "sum(count) OVER (PARTITION BY field, word) AS total",
    ).filter(f"field = '{_PRIOR}' OR n >= {_MIN_SHARE} * (total - 1)")


def predict_categories(model: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(sku, predicted_category, confidence)``, omitting products with no usable training data.

    ``label`` must be the product's training label, or null if it was not in the training set.
    """
    weight_cases = " ".join(
        f"WHEN '{field}' THEN {weight}D" for field, weight in VOTE_WEIGHTS.items()
    )
    share = f"(n - int(label <=> category)) / (total - int(label IS NOT NULL) + {_SMOOTHING}D)"
    vote = f"CASE field {weight_cases} ELSE {_PRIOR_WEIGHT}D END * pow(share, {_VOTE_EXPONENT})"
    return (
        Lookup(model, frequency="total")
        .join_to(_extract_features(products), ["field", "word"])
        .selectExpr("sku", "field", "category", f"{share} AS share")
        .filter(f"share >= {_MIN_SHARE} OR (field = '{_PRIOR}' AND share > 0)")
        .groupBy("sku", "category")
        .agg(expr(f"round(sum({vote}), 12) AS votes"))
        .groupBy("sku")
        .agg(
            expr("min_by(category, struct(-votes, category)) AS predicted_category"),
            expr(f"max(votes) / (sum(votes) + {_CONFIDENCE_SMOOTHING}D) AS confidence"),
        )
    )
