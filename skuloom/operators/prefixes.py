"""Prefix search over the full-text index, for inflected words and partially typed queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, try_element_at

from skuloom.functions.text import keywords
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import top_per_group
from skuloom.operators.postings import KeywordIndex, sum_term_frequencies
from skuloom.runtime import materialize
from skuloom.sources.term_tables import TermTable

N_COMPLETIONS = 5

# Every prefix up to this length is indexed; longer prefixes are indexed only at power-of-two lengths.
_DENSE_PREFIX_LIMIT = 16


def _prefix_length_sql(length: str) -> str:
    """Return SQL for the longest indexed prefix length that does not exceed ``length``."""
    return f"if({length} <= {_DENSE_PREFIX_LIMIT}, {length}, shiftleft(1, length(bin({length})) - 1))"


def build_word_prefixes(entries: DataFrame) -> DataFrame:
    """Build ``(term, word, n_products)`` rows, where ``term`` is an indexed prefix of a word in ``entries``.

    Only the vocabulary is exploded, not the entries. For long words, the row count grows logarithmically with length.
    """
    vocabulary = entries.groupBy(col("term").alias("word")).agg(
        expr("count(DISTINCT sku) AS n_products")
    )
    powers_of_two = "transform(sequence(0, length(bin(length(word))) - 1), power -> shiftleft(1, power))"
    prefix_lengths = f"array_union(sequence(1, least(length(word), {_DENSE_PREFIX_LIMIT})), {powers_of_two})"
    exploded = vocabulary.selectExpr("*", f"explode({prefix_lengths}) AS size")
    return exploded.selectExpr("left(word, size) AS term", "word", "n_products")


@dataclass(frozen=True)
class PrefixIndex:
    """A full-text index that treats terms as prefixes. ``words`` holds the output of ``build_word_prefixes``."""

    index: KeywordIndex
    words: TermTable

    @property
    def n_words(self) -> int:
        """The total word count across all products."""
        return self.index.n_words

    def words_from(self, prefixes: DataFrame) -> DataFrame:
        """Return ``(prefix, word, n_products)`` for every word that starts with a given ``prefix``, with no limit.

        Prefixes can be any length. Null and empty prefixes match nothing.
        """
        join_key = f"left(prefix, {_prefix_length_sql('length(prefix)')}) AS term"
        prefix_lookup = Lookup(
            prefixes.select("prefix").distinct().selectExpr("prefix", join_key)
        )
        candidates = prefix_lookup.join_to(
            self.words.of_terms(prefix_lookup.table), ["term"]
        )
        return candidates.filter("startswith(word, prefix)").select(
            "prefix", "word", "n_products"
        )

    def counts_of(self, terms: DataFrame) -> DataFrame:
        """Like ``KeywordIndex.counts_of``, but sum frequencies over all words that start with each term.

        The join to prefixes shuffles only the entries of rare words that do not fit in the broadcast.
        """
        expansions = self.words_from(
            terms.selectExpr("term AS prefix")
        ).withColumnRenamed("word", "term")
        word_lookup = Lookup(expansions, frequency="n_products")
        if word_lookup.is_small:
            entries = word_lookup.join_to(
                self.index.entries_of(word_lookup.table), ["term"]
            )
        else:
            (frequent, rare), all_entries = (
                word_lookup.by_frequency(),
                self.index.sized_entries.drop("positions"),
            )
            rare_candidates = rare.sieve(
                all_entries.join(frequent, "term", "left_anti"), "term"
            )
            entries = all_entries.join(frequent, "term").unionByName(
                rare.salted_join(rare_candidates, ["term"])
            )
        return sum_term_frequencies(entries.withColumn("term", col("prefix")))

    def complete(self, queries: DataFrame, limit: int = N_COMPLETIONS) -> DataFrame:
        """Autocomplete each query's last word, returning ``(query_id, rank, prefix, word, n_products)``.

        Words are ranked by product count across the whole catalog, with ties broken lexicographically.
        Queries with no words produce no rows.
        """
        last_word = try_element_at(keywords("query"), lit(-1))
        prefixes = materialize(queries.select("query_id", last_word.alias("prefix")))
        top_words = top_per_group(
            self.words_from(prefixes), ["prefix"], [desc("n_products"), "word"], limit
        )
        return (
            Lookup(top_words)
            .join_to(prefixes, ["prefix"])
            .select("query_id", "rank", "prefix", "word", "n_products")
        )
