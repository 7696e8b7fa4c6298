"""Term frequencies, inverse document frequencies and L2-normalized TF-IDF weights as long-format DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt

from skuloom.functions.text import words
from skuloom.operators.lookup import Lookup
from skuloom.runtime import WORD_ROWS_GROWTH, repartition_by_keys

# Product names get the highest weight and shipping notes the lowest.
FIELD_WEIGHTS = {
    "name": 3.0,
    "manufacturer": 1.0,
    "category": 1.0,
    "description": 1.0,
    "attributes": 0.5,
}
SEARCH_TEXT_ONLY = {"search_text": 1.0}


def count_terms(
    documents: DataFrame,
    key: str,
    field_weights: Mapping[str, float] = SEARCH_TEXT_ONLY,
) -> DataFrame:
    """Return ``(key, term, tf)`` for the unigrams and bigrams of each document.

    ``field_weights`` maps each text column to its weight per occurrence. Bigrams never span fields.
    Documents are repartitioned before tokenization, so the aggregation does not shuffle individual terms.
    """
    stack_args = ", ".join(
        f"{field}, {weight}D" for field, weight in field_weights.items()
    )
    return (
        repartition_by_keys(
            documents.select(key, *field_weights), key, growth=WORD_ROWS_GROWTH
        )
        .selectExpr(key, f"stack({len(field_weights)}, {stack_args}) AS (text, weight)")
        .select(key, "weight", words("text").alias("words"))
        .selectExpr("*", "posexplode_outer(words) AS (at, word)")
        .selectExpr(
            key,
            "weight",
            "stack(2, word, concat(word, ' ', get(words, at + 1))) AS term",
        )
        .filter("term IS NOT NULL")
        .groupBy(key, "term")
        .agg(expr("sum(weight) AS tf"))
    )


def smoothed_idf(n_documents: int) -> Column:
    """Compute IDF from the ``df`` column, smoothed as if one extra document contained every term."""
    return expr(f"ln({n_documents + 1}D / (df + 1)) + 1")


def fit_vocabulary(counts: DataFrame, n_documents: int) -> DataFrame:
    """Return ``(term, df, total_tf, idf)`` for every term. ``n_documents`` includes documents without text."""
    term_stats = counts.groupBy("term").agg(
        expr("count(*) AS df"), expr("bigint(sum(tf)) AS total_tf")
    )
    return term_stats.withColumn("idf", smoothed_idf(n_documents))


def unit_weights(counts: DataFrame, key: str, vocabulary: Lookup) -> DataFrame:
    """Add the TF-IDF ``weight``, L2-normalized per document. Out-of-vocabulary terms are dropped."""
    raw_weight = expr("tf * idf")
    norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(key)))
    return vocabulary.join_to(counts, ["term"]).withColumn("weight", raw_weight / norm)
