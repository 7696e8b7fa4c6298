"""An interpolated modified Kneser-Ney language model, stored and applied as a sharded table.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). The symbols are UTF-8 bytes, so the model needs no tokenizer and has no
out-of-vocabulary words. Each language has its own model; a null language is treated as ``und``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from skuloom.llm.corpus import UNDETERMINED_LANGUAGE, compress_text, row_key
from skuloom.llm.kernels.byte_grams import (
    MAX_ORDER,
    START,
    count_grams,
    required_ngrams,
    score_block,
)
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize_as_parquet

BLOCK_BYTES = 24 << 20


def _language_or_default() -> Column:
    return coalesce("lang", lit(UNDETERMINED_LANGUAGE))


def scoring_key() -> Column:
    """Return the ``key`` column that identifies a document in the output of ``KneserNeyModel.score``."""
    return row_key(_language_or_default(), "text")


def _adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return ``(lang, gram, n, length)`` with raw counts for the highest order and continuation counts below it.

    A continuation count is the number of distinct bytes that precede an n-gram. Nothing can precede
    the start of a text, so an n-gram that begins there keeps its raw count.
    """
    partial_counts = texts.mapInArrow(
        partial(count_grams, order=order), "lang string, gram bigint, n bigint"
    )
    levels = {
        order: materialize_as_parquet(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
            "gram-counts",
        )
    }
    for length in range(order - 1, 0, -1):
        marker = 1 << 8 * length
        suffixes = levels[length + 1].selectExpr(
            "lang", f"(gram & {marker - 1}L) | {marker}L AS gram", "n"
        )
        is_text_start = f"shiftright(gram, {8 * length - 8}) = {256 + START}"
        levels[length] = suffixes.groupBy("lang", "gram").agg(
            expr(f"if({is_text_start}, sum(n), count(*)) AS n")
        )
    counts = (
        level.withColumn("length", lit(length)) for length, level in levels.items()
    )
    return materialize_as_parquet(reduce(DataFrame.union, counts), "adjusted-counts")


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for counts of one, two, and three or more, per language and n-gram length.

    Fall back to half the count when there is too little data for a valid estimate.
    """
    count_of_counts = counts.groupBy("lang", "length").agg(
        *(expr(f"count_if(n = {n}) AS n{n}") for n in (1, 2, 3, 4))
    )
    estimates = {
        n: f"{n} - {n + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{n + 1}, n{n})"
        for n in (1, 2, 3)
    }
    discount_exprs = (
        f"if({value} > 0 AND {value} < {n}, {value}, {n} / 2)"
        for n, value in estimates.items()
    )
    return count_of_counts.selectExpr(
        "lang", "length", f"array({', '.join(discount_exprs)}) AS discounts"
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A model backed by a ``(lang, gram, weight, backoff)`` ``table`` that can be saved and loaded like any DataFrame.

    The probability of a byte given a context is the ``weight`` of the combined n-gram, plus the
    context's ``backoff`` times the probability given the next shorter context. The empty context
    backs off to a uniform distribution over all 256 bytes.
    """

    table: DataFrame
    order: int

    @classmethod
    def fit(cls, training_df: DataFrame, order: int = 5) -> KneserNeyModel:
        """Fit the model on all ``(lang, text)`` rows, ignoring null and empty texts."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 1 and {MAX_ORDER}.")
        texts = training_df.filter("text != ''").select(
            _language_or_default().alias("lang"), col("text").cast("binary")
        )
        counts = _adjusted_counts(texts, order)

        # A context has at most 256 continuations, which bounds the size of each window partition.
        context_window = Window.partitionBy("context", "lang")
        ngram_stats = (
            Lookup(_estimate_discounts(counts))
            .join_to(counts, ["lang", "length"])
            .selectExpr(
                "lang",
                "gram",
                "shiftright(gram, 8) AS context",
                "n",
                "discounts[least(n, 3) - 1] AS discount",
            )
            .withColumn("total", F.sum("n").over(context_window))
        )
        weights = ngram_stats.selectExpr(
            "lang", "gram", "(n - discount) / total AS weight"
        )
        contexts = ngram_stats.groupBy(col("context").alias("gram"), "lang")
        backoffs = contexts.agg(expr("sum(discount / total) AS backoff"))
        table = weights.join(backoffs, ["gram", "lang"], "full").selectExpr(
            "lang",
            "gram",
            "float(coalesce(weight, 0)) AS weight",
            "float(coalesce(backoff, 1)) AS backoff",
        )
        return cls(materialize_as_parquet(table, "language-model"), order)

    def score(
        self,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``(key, lang, n_bytes, perplexity, family)`` plus ``carried`` columns for each ``(doc_id, lang, text)``.

        Perplexity is per byte and includes the end-of-text marker. ``family`` is a hash shared by exact
        duplicates and most near-duplicates. Both are null for languages without a model.

        The model is never broadcast. Documents are hash-partitioned into single-language blocks of
        about ``block_bytes``. Each block's distinct n-grams are joined with the model table, and the
        result is cogrouped with the block. Deduplicating n-grams per block keeps even the most
        frequent n-gram from becoming a hot key.
        """
        order = self.order
        texts = documents.select(
            scoring_key(), _language_or_default().alias("lang"), *carried, "text"
        )
        n_blocks = f"ceil(sum(coalesce(octet_length(text), 0) + 64L) / {block_bytes}) AS n_blocks"
        languages = Lookup(
            texts.groupBy("lang").agg(expr(n_blocks), count("*").alias("n_texts")),
            "n_texts",
        )
        bucketed = languages.join_to(compress_text(texts), ["lang"]).selectExpr(
            "pmod(xxhash64(key), n_blocks) AS block",
            "key",
            "lang",
            *carried,
            "n_bytes",
            "deflated",
        )
        blocks = bucketed.groupBy("block", "lang")

        ngrams = blocks.applyInArrow(
            lambda block: required_ngrams(block, order),
            "block bigint, lang string, gram bigint",
        )
        model_rows = ngrams.join(self.table.hint("merge"), ["gram", "lang"])
        return blocks.cogroup(model_rows.groupBy("block", "lang")).applyInArrow(
            lambda block, model: score_block(block, model, order),
            f"{bucketed.drop('block', 'deflated').schema.toNullable().toDDL()}, perplexity double, family bigint",
        )
