"""Ranking evaluation and learning to rank from graded relevance judgments."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    col,
    desc,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from skuloom.functions.scoring import normalize_query
from skuloom.functions.text import keywords
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import top_per_group, with_rank
from skuloom.operators.ranking import with_scores
from skuloom.operators.term_search import tfidf_cosines
from skuloom.runtime import materialize

NDCG_DEPTH = 10
RELEVANT_GAIN = 2

RANKED_FIELDS = ("name", "manufacturer", "category", "attributes", "description")
_FEATURES = ("intercept", *RANKED_FIELDS, "search_text")
_N_FOLDS = 16
_RIDGE_PENALTY = 0.1


def judged_pairs(
    catalog: DataFrame, queries: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each judged query-product pair with the mean of its valid grades as ``gain``.

    Rows also include the product columns, the query ``text`` and ``is_exact``.
    """
    gains = (
        labels.filter("grade BETWEEN 0 AND 3")
        .groupBy("query_id", "sku")
        .agg(expr("avg(grade) AS gain"))
    )
    texts = Lookup(queries.select("query_id", normalize_query("query").alias("text")))
    return (
        texts.join_to(gains, ["query_id"])
        .join(catalog, "sku")
        .selectExpr("*", "lower(sku) = text AS is_exact")
    )


def score_judged_pairs(
    catalog: DataFrame, queries: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``judged_pairs`` with the ``cosine`` and ``score`` from TF-IDF search."""
    searches = queries.select(
        col("query_id").alias("search_id"), normalize_query("query").alias("text")
    )
    pairs = judged_pairs(catalog, queries, labels).withColumn(
        "search_id", col("query_id")
    )
    return with_scores(tfidf_cosines(catalog, searches, pairs))


def _discounted_gain(pairs: DataFrame, order_by: str, output_col: str) -> DataFrame:
    top_pairs = top_per_group(
        pairs, ["query_id"], [desc(order_by), "row_no"], NDCG_DEPTH
    )
    return top_pairs.groupBy("query_id").agg(
        expr(f"sum(gain / log2(rank + 1)) AS {output_col}")
    )


def ndcg_by_query(pairs: DataFrame, score_col: str = "score") -> DataFrame:
    """Compute NDCG per query when ranking by ``score_col``. The result is null if the ideal DCG is 0."""
    dcg = _discounted_gain(pairs, score_col, "reached").join(
        _discounted_gain(pairs, "gain", "possible"), "query_id"
    )
    return dcg.selectExpr(
        "query_id", "try_divide(least(reached, possible), possible) AS ndcg"
    )


def evaluate_ranking(scored: DataFrame) -> DataFrame:
    """Compute ``n_judged``, ``ndcg`` and the first relevant product's ``reciprocal_rank`` per query.

    That product's rank is found by counting the pairs ranked at or above it, which avoids a full sort.
    """
    pairs = materialize(
        scored.selectExpr(
            "query_id", "row_no", "gain", "score", "struct(-score, row_no) AS place"
        )
    )
    first_relevant = expr(
        f"min(place) FILTER (WHERE gain >= {RELEVANT_GAIN}) AS first_relevant"
    )
    positions = (
        Lookup(pairs.groupBy("query_id").agg(first_relevant))
        .join_to(pairs, ["query_id"])
        .groupBy("query_id")
        .agg(
            expr("count(*) AS n_judged"),
            expr("count_if(place <= first_relevant) AS position"),
        )
    )
    return positions.join(ndcg_by_query(pairs.drop("place")), "query_id").selectExpr(
        "query_id",
        "n_judged",
        "ndcg",
        "coalesce(try_divide(1D, position), 0D) AS reciprocal_rank",
    )


@dataclass(frozen=True)
class LearnedRanking:
    """Judged pairs ranked by out-of-fold score, feature weights, and baseline versus learned NDCG."""

    ranked: DataFrame
    weights: DataFrame
    report: DataFrame


def with_field_similarities(scored: DataFrame) -> DataFrame:
    """Add ``features``: an intercept, the fraction of query terms in each field, and the TF-IDF cosine."""
    overlap_ratios = [
        zeroifnull(
            try_divide(
                array_size(array_intersect("asked", keywords(field))),
                array_size("asked"),
            )
        )
        for field in RANKED_FIELDS
    ]
    tokenized = scored.withColumn("asked", array_distinct(keywords("text")))
    return tokenized.withColumn(
        "features", array(lit(1.0), *overlap_ratios, "cosine")
    ).drop("asked")


def _solve_ridge(moments: np.ndarray) -> list[float]:
    """Solve for ridge regression weights given ``moments = [X'X | X'y]``, with features X and gain y."""
    return np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(moments)), moments[:, -1]
    ).tolist()


def learn_ranking(scored: DataFrame) -> LearnedRanking:
    """Fit a ridge regression of gain on field similarities and score every query out of fold.

    Folds are assigned by hashing the query text, which prevents leakage between identical queries
    with different IDs. A single aggregation computes each fold's sufficient statistics, and each
    fold's model is fitted from the statistics of all other folds.
    """
    columns = ("query_id", "sku", "row_no", "gain", "score AS plain_score", "features")
    examples = materialize(
        with_field_similarities(scored).selectExpr(
            *columns, f"pmod(hash(text), {_N_FOLDS}) AS fold"
        )
    )
    features = [f"features[{i}]" for i in range(len(_FEATURES))]
    moments_sql = ", ".join(
        f"sum({left} * {right})" for left in features for right in (*features, "gain")
    )
    moments = np.zeros((_N_FOLDS, len(features), len(features) + 1))
    for fold, values in (
        examples.groupBy("fold").agg(expr(f"array({moments_sql})")).collect()
    ):
        moments[fold].flat = values

    fold_weights = [
        _solve_ridge(np.delete(moments, fold, axis=0).sum(axis=0))
        for fold in range(_N_FOLDS)
    ]
    weight_lists = (
        ", ".join(f"{weight!r}D" for weight in weights)
        for weights in zip(*fold_weights)
    )
    prediction = " + ".join(
        f"{feature} * array({weights})[fold]"
        for feature, weights in zip(features, weight_lists)
    )
    # Round to nine decimals so floating-point error does not break ties between equally similar products.
    predicted = examples.selectExpr(
        "* EXCEPT (features, fold)", f"round({prediction}, 9) AS score"
    )

    report = (
        ndcg_by_query(predicted)
        .join(
            ndcg_by_query(predicted, "plain_score").withColumnRenamed("ndcg", "plain"),
            "query_id",
        )
        .selectExpr(
            "count(*) AS n_queries",
            "avg(ndcg) AS held_out_ndcg",
            "avg(plain) AS unweighted_ndcg",
        )
    )
    weights = pa.table(
        {"feature": list(_FEATURES), "weight": _solve_ridge(moments.sum(axis=0))}
    )
    ranked = with_rank(predicted, ["query_id"], [desc("score"), "row_no"])
    return LearnedRanking(
        ranked.select("query_id", "sku", "gain", "score", "rank"),
        scored.sparkSession.createDataFrame(weights),
        report,
    )
