"""Filter documents by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    ln,
    percentile,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from skuloom.llm.corpus import DOC_ID, exclude_by_key
from skuloom.llm.kneser_ney import KneserNeyModel, scoring_key
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize_as_parquet

HOLDOUT_MODULUS = 5

# Small holdout samples are unreliable, so each language's limit is raised by this value divided by its sample size.
_UNCERTAINTY_FACTOR = 1.0


@dataclass(frozen=True)
class PerplexityThresholds:
    """Settings that derive the maximum accepted log-perplexity from per-language quantiles.

    The limit is the ``high`` quantile plus a margin of ``spread`` times its distance from the ``low``
    quantile, but at least ``min_margin``. Texts shorter than their language's median get a wider
    margin, proportional to the standard error of their mean.

    The defaults are Tukey's outer fence, which leaves a clean corpus intact, and never reject a
    perplexity within about a sixth of the upper quartile. ``PerplexityThresholds(0, 2 / 3, 0, 0)``
    instead drops the worst third of every language, regardless of its quality.
    """

    low: float = 0.25
    high: float = 0.75
    spread: float = 3.0
    min_margin: float = 0.15


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(lang, text)`` for documents with at least one good label and no bad or toxic labels."""
    label_summary = labels.groupBy("doc_id").agg(
        expr("min(quality) = 1 AND coalesce(max(toxic), 0) = 0 AS trusted")
    )
    trusted_ids = Lookup(
        label_summary.filter("trusted").select("doc_id"), frequency="1"
    )
    return trusted_ids.join_to(
        documents.select("doc_id", "lang", "text"), ["doc_id"], "left_semi"
    ).drop("doc_id")


def split_holdout(
    trusted: DataFrame, modulus: int = HOLDOUT_MODULUS
) -> tuple[DataFrame, DataFrame]:
    """Split trusted rows into a training set and a calibration holdout. Duplicate texts stay in the same split."""
    is_held_out = pmod(xxhash64("text"), modulus) == 0
    return trusted.filter(~is_held_out), trusted.filter(is_held_out)


def _family_means(scores: DataFrame) -> DataFrame:
    """Average scores per family of exact and near duplicates. Decimals make the mean independent of row order."""
    by_family = scores.filter("n_bytes > 0").groupBy("lang", "family")
    return by_family.agg(
        expr(
            "double(round(avg(CAST(ln(perplexity) AS decimal(9, 4))), 4)) AS log_perplexity"
        ),
        avg("n_bytes").alias("n_bytes"),
    )


def _calibrate_limits(
    scores: DataFrame,
    reference_scores: DataFrame,
    thresholds: PerplexityThresholds,
    uncertainty: float = 0.0,
) -> DataFrame:
    """Raise each row's ``limit`` to at least the threshold derived from its language's ``reference_scores``."""
    # Exact percentiles keep a count per distinct value; rounding bounds the cardinality at any corpus size.
    by_language = _family_means(reference_scores).groupBy("lang")
    quantiles = by_language.agg(
        percentile(
            "log_perplexity", [float(thresholds.low), float(thresholds.high)]
        ).alias("range"),
        exp(percentile(F.round(ln("n_bytes"), 1), 0.5)).alias("usual_bytes"),
        (uncertainty / count("*")).alias("allowance"),
    )

    low, high = col("range")[0], col("range")[1]
    length_factor = sqrt(greatest(lit(1.0), try_divide("usual_bytes", "n_bytes")))
    margin = (
        greatest((high - low) * thresholds.spread, lit(thresholds.min_margin))
        * length_factor
    )
    limit = greatest("limit", high + margin + col("allowance"))
    return (
        Lookup(quantiles)
        .join_to(scores, ["lang"], "left")
        .withColumn("limit", limit)
        .select(scores.columns)
    )


def _verdicts(
    documents: DataFrame,
    model: KneserNeyModel,
    thresholds: PerplexityThresholds,
    held_out: DataFrame | None,
) -> DataFrame:
    texts = documents.selectExpr(DOC_ID, "lang", "text", "false AS held_out")
    if held_out is not None:
        texts = texts.unionByName(
            held_out.selectExpr("lang", "text", "true AS held_out"),
            allowMissingColumns=True,
        )
    scores = materialize_as_parquet(
        model.score(texts, carried=["held_out"]), "perplexities"
    )

    exceeds_limit_sql = "round(ln(perplexity), 4) > limit"
    doc_scores = scores.filter("NOT held_out").selectExpr(
        "* EXCEPT (held_out)", "double(NULL) AS limit"
    )
    doc_scores = _calibrate_limits(
        doc_scores, scores.filter("held_out"), thresholds, _UNCERTAINTY_FACTOR
    )
    doc_scores = _calibrate_limits(
        doc_scores, doc_scores.filter(f"({exceeds_limit_sql}) IS NOT TRUE"), thresholds
    )
    status_sql = f"""CASE WHEN n_bytes = 0 THEN 'empty' WHEN perplexity IS NULL THEN 'unjudged'
        WHEN {exceeds_limit_sql} THEN 'rejected' ELSE 'passed' END AS status"""
    classified = doc_scores.selectExpr(
        "* EXCEPT (limit)", "exp(limit) AS max_perplexity", status_sql
    )
    return classified.withColumn("keep", col("status").isin("passed", "unjudged"))


def classify_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    thresholds: PerplexityThresholds = PerplexityThresholds(),
    held_out: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, lang, n_bytes, perplexity, family, max_perplexity, status, keep)`` for every document.

    ``held_out`` contains trusted ``(lang, text)`` rows not used in training. Their quantiles set an
    initial per-language limit that low-quality input cannot skew. The quantiles of all documents within
    that limit may then raise it. A language without held-out text is calibrated on its documents alone,
    which works well only if fewer than a quarter of them are low quality.

    ``status`` is ``passed``, ``rejected``, ``empty`` (null or empty text; not kept) or ``unjudged``
    (no model for the language; kept, with a null perplexity).

    Identical texts get identical results, and a text exactly at the limit is kept. Each family of exact
    and near duplicates contributes only its mean to the quantiles, so heavily duplicated content
    cannot dominate a language's limit.
    """
    return _verdicts(documents, model, thresholds, held_out).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )


def drop_low_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    thresholds: PerplexityThresholds = PerplexityThresholds(),
    held_out: DataFrame | None = None,
    keep_unjudged: bool = True,
) -> DataFrame:
    """Return the documents that ``classify_quality`` keeps (optionally only ``passed`` ones), with all columns."""
    classified = _verdicts(documents, model, thresholds, held_out)
    return exclude_by_key(
        documents,
        scoring_key(),
        classified.filter("NOT keep" if keep_unjudged else "status != 'passed'"),
    )
