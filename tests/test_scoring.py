"""Scores and reasons are cheap to compute per query-product pair and match decimal rounding."""

import numpy as np
from pyspark.sql.functions import col, expr, format_string, lit

from skuloom.functions import scoring
from skuloom.operators.search import score_all_by_embedding
from tests.support import make_df, get_physical_plan, make_product_records, rows


def test_scores_and_reasons_match_decimal_rounding_at_and_near_ties(spark):
    ties = np.append(
        np.arange(20_001) / 20_000 / scoring.SEMANTIC_WEIGHT, np.arange(2001) / 2000
    )
    cosines = np.concatenate(
        [ties, np.nextafter(ties, 2), np.nextafter(ties, -2), ties + 3e-7, ties - 2e-6]
    ).tolist()
    edge_cases = [None, -0.0, -0.3, 1e300, float("nan"), float("inf")]
    result_df = make_df(spark, "cosine double", zip(cosines + edge_cases)).select(
        scoring.hybrid_score(lit(False), col("cosine")).cast("string").alias("score"),
        scoring.reason_sentence(lit("semantic"), lit(""), col("cosine")).alias(
            "reason"
        ),
        expr("string(round(greatest(cosine, 0D) * 0.85D, 4)) AS rounded"),
        format_string(
            "The query resembles the product's text (cosine %.3f).", "cosine"
        ).alias("formatted"),
    )
    assert not rows(
        result_df.filter("NOT score <=> rounded OR NOT reason <=> formatted")
    )


def test_product_keys_are_not_recomputed_per_query(spark):
    catalog_df = make_df(spark, "catalog_products", make_product_records({}))
    vectors_df = make_df(spark, "product_vectors", [])
    scored_df = score_all_by_embedding(
        catalog_df,
        make_df(spark, "search_queries", [(1, " ab-10001", "ACME")]),
        vectors_df,
    )
    assert "lower(" not in get_physical_plan(
        scored_df.select("score", "passes_filters")
    )
    assert [(row["score"], row["passes_filters"]) for row in rows(scored_df)] == [
        (1, True)
    ]
