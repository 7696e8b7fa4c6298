"""Group rare spelling variants under much more frequent words at edit distance 1."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from skuloom.llm.corpus import DOC_ID
from skuloom.llm.kernels.bit_slices import summarize_neighbours
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize_as_parquet, estimate_task_count

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
BLOCK_WORDS = 8192

# Blocking key: groups words of equal length, or with one ``extra`` letter, that match outside ``[start, end)``.
_BLOCK_KEY_SQL = "concat_ws(':', length(word) - extra, start, end, left(word, start), substring(word, end + extra + 1))"


def extract_words(
    documents: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letter_pattern`` is a regex character class. Null and empty texts yield no words; rows are not deduplicated.
    """
    matches = explode(
        regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}+"), 0)
    )
    lowercased = when(octet_length("word") == length("word"), lower("word")).otherwise(
        translate("word", ascii_uppercase, ascii_lowercase)
    )
    return documents.select(expr(DOC_ID), matches.alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Return ``(word, n)`` counts for words that meet ``min_length`` and ``min_count``, ignoring nulls."""
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(expr("count(*) AS n"))
    )
    return counts.filter(col("n") >= min_count)


def _bisect_windows(word_windows: DataFrame) -> DataFrame:
    """Split each row into two, one for each half of its window."""
    midpoint_sql = "shiftright(start + end, 1)"
    halves_sql = f"array(struct(start, {midpoint_sql} AS end), struct({midpoint_sql} AS start, end))"
    return word_windows.selectExpr("word", "n", "extra", f"inline({halves_sql})")


def _assign_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Pair each word with the ``[start, end)`` windows in which it can first differ from a neighbour.

    The windows partition the positions of the shorter word, including its end, so each pair of
    neighbours belongs to exactly one block. An oversized block's window is bisected repeatedly, down
    to a single position, where the block size is bounded only by the alphabet.
    """
    expanded_words = vocabulary.selectExpr("word", "n", "explode(array(0, 1)) AS extra")
    word_windows = _bisect_windows(
        expanded_words.selectExpr("*", "0 AS start", "length(word) - extra + 1 AS end")
    ).filter("end > start")
    finalized_blocks = []
    while True:
        hashed = word_windows.selectExpr("*", f"xxhash64({_BLOCK_KEY_SQL}) AS block")
        block_sizes = hashed.filter("end - start > 1").groupBy("block").count()
        oversized_blocks = Lookup(
            block_sizes.filter(col("count") > block_words),
            frequency="count",
            n_blocks="count(*)",
        )
        if not oversized_blocks.stats["n_blocks"]:
            return reduce(DataFrame.union, finalized_blocks, word_windows)
        flagged = oversized_blocks.join_to(hashed, ["block"], "left")
        must_split = expr("count IS NOT NULL AND end - start > 1")
        finalized_blocks.append(
            flagged.filter(~must_split).select(*word_windows.columns)
        )
        word_windows = materialize_as_parquet(
            _bisect_windows(flagged.filter(must_split)), "crowded-words"
        )


def _with_preferred_forms(
    vocabulary: DataFrame, min_ratio: float, block_words: int
) -> DataFrame:
    """Return ``(word, n, n_near, form, form_n)``. Pairs are pre-aggregated within the tasks that find them."""
    window_sql = "substring(word, start + 1, end - start + extra) AS window"
    neighbour_stats = (
        _assign_blocks(vocabulary, block_words)
        .repartition(4 * estimate_task_count(vocabulary), expr(_BLOCK_KEY_SQL))
        .selectExpr(
            "word",
            "n",
            "extra",
            "end - start AS width",
            window_sql,
            f"{_BLOCK_KEY_SQL} AS block",
        )
        .withColumn("digest", xxhash64("block"))
        .sortWithinPartitions("digest", "block")
        .drop("digest")
        .mapInArrow(
            lambda batches: summarize_neighbours(batches, min_ratio),
            "word string, n bigint, n_near bigint, form string, form_n bigint",
        )
    )
    best_form_sql = (
        "min(struct(-form_n AS rarity, form)) FILTER (WHERE form IS NOT NULL) AS best"
    )
    return (
        neighbour_stats.unionByName(
            vocabulary.selectExpr("*", "0L AS n_near"), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(expr("sum(n_near) AS n_near"), expr(best_form_sql))
        .selectExpr("word", "n", "n_near", "best.form", "-best.rarity AS form_n")
    )


def _resolve_roots(words: DataFrame) -> Lookup:
    """Return ``(form, root)`` for forms that map to another form. Pointer jumping doubles the hops on each pass."""
    form_counts = (
        words.filter("form IS NOT NULL").groupBy("form").agg(expr("count(*) AS n_uses"))
    )
    edges = words.filter("form IS NOT NULL").selectExpr(
        "word AS form", "form AS root", "true AS moved"
    )
    roots = Lookup(edges.join(form_counts, "form"), "n_uses", n_moved="count_if(moved)")
    while roots.stats["n_moved"]:
        next_hops = Lookup(roots.table.selectExpr("form AS root", "root AS further"))
        updated_roots = next_hops.join_to(roots.table, ["root"], "left").selectExpr(
            "form",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS moved",
            "n_uses",
        )
        roots = Lookup(updated_roots, "n_uses", n_moved="count_if(moved)")
    return roots


def group_spellings(
    vocabulary: DataFrame, min_ratio: float = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each distinct ``(word, n)`` row from ``count_words``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` counts a word's neighbours. ``form`` is the most frequent neighbour (the first in
    code-point order on ties) if it occurs at least ``min_ratio`` times as often, and null otherwise.
    ``root`` is the last word in the chain of forms, or the word itself if it has no form.

    Words can have any length, rows with nulls are dropped, and empty input gives empty output. Only
    words that match outside a window are compared, in blocks of up to roughly ``block_words`` words.
    The block size never affects the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"Forms could lead in a circle unless min_ratio exceeds 1: {min_ratio}"
        )
    vocabulary = materialize_as_parquet(
        vocabulary.selectExpr("word", "bigint(n) AS n").dropna(), "vocabulary"
    )
    words = materialize_as_parquet(
        _with_preferred_forms(vocabulary, min_ratio, block_words), "word-forms"
    )
    resolved_variants = _resolve_roots(words).join_to(
        words.filter("form IS NOT NULL"), ["form"], "left"
    )
    return resolved_variants.unionByName(
        words.filter("form IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )
