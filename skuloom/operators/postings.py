"""The catalog's inverted index, stored as ``(term, sku, field, tf, positions)`` postings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
)

from skuloom.functions.text import keywords
from skuloom.kernels import positions
from skuloom.operators.lookup import Lookup
from skuloom.runtime import WORD_ROWS_GROWTH, materialize, repartition_by_keys
from skuloom.sources.term_tables import ENTRY_GROWTH, TermTable

INDEXED_FIELDS = ("sku", "name", "description", "attributes")
ENTRY_KEY = ["term", "sku", "field"]


def sum_term_frequencies(entries: DataFrame) -> DataFrame:
    """Sum ``tf`` per ``(term, sku, product_words)``. The result can be grouped by product without a shuffle."""
    by_product = repartition_by_keys(
        entries.select("term", "sku", "product_words", "tf"), "sku", growth=ENTRY_GROWTH
    )
    return by_product.groupBy("term", "sku", "product_words").agg(expr("sum(tf) AS tf"))


@dataclass(frozen=True)
class IndexDelta:
    """The ``outdated`` SKUs and new entries, relative to the base index or an ``earlier`` delta."""

    outdated: DataFrame
    table: TermTable
    earlier: IndexDelta | None = None


@dataclass(frozen=True)
class KeywordIndex:
    """A stored inverted index. Entries include the product's word count, so ranking reads only the query terms.

    With a delta in ``amendment``, results are identical to an index rebuilt from the updated catalog.
    """

    table: TermTable
    amendment: IndexDelta | None = None

    def amended(self, outdated: DataFrame, table: TermTable) -> KeywordIndex:
        """Return a copy of the index with another delta applied."""
        return KeywordIndex(self.table, IndexDelta(outdated, table, self.amendment))

    def _current(self, read: Callable[[TermTable], DataFrame]) -> DataFrame:
        if not self.amendment:
            return read(self.table)
        previous = KeywordIndex(self.table, self.amendment.earlier)._current(read)
        return read(self.amendment.table).unionByName(
            previous.join(self.amendment.outdated, "sku", "left_anti")
        )

    def entries_of(self, terms: DataFrame) -> DataFrame:
        """Return the entries for the given ``term`` values, including ``product_words``."""
        return self._current(lambda table: table.of_terms(terms))

    @property
    def sized_entries(self) -> DataFrame:
        """All entries, including ``product_words``."""
        return self._current(lambda table: table.rows)

    @property
    def entries(self) -> DataFrame:
        """All entries without ``product_words``, matching the default output of ``build_postings``."""
        return self.sized_entries.drop("product_words")

    @property
    def n_words(self) -> int:
        """The total word count across all products."""
        return (self.amendment or self).table.facts["n_words"]

    def counts_of(self, terms: DataFrame) -> DataFrame:
        """Return ``(term, sku, product_words, tf)`` for the given ``term`` values, summed across fields."""
        return sum_term_frequencies(self.entries_of(terms))

    def phrase_counts(self, phrases: DataFrame) -> DataFrame:
        """Like ``counts_of``, but each ``term`` is space-separated keywords that must be consecutive in one field.

        Overlapping occurrences are all counted. Only fields containing a phrase's rarest word are checked.
        """
        phrase_terms = phrases.distinct().selectExpr(
            "term AS phrase", "explode(split(term, ' ')) AS term"
        )
        entries = materialize(self.entries_of(phrase_terms))
        term_counts = Lookup(entries.groupBy("term").count()).join_to(
            phrase_terms, ["term"], "left"
        )
        rarest_terms = Lookup(
            term_counts.groupBy("phrase").agg(
                expr("min(struct(count, term)).term AS term")
            )
        )

        term_positions = expr(
            "map_from_entries(sort_array(collect_list(struct(term, positions)))) AS places"
        )
        fields = entries.groupBy("sku", "field", "product_words").agg(term_positions)
        match_next_word = "(ends, word) -> array_intersect(transform(ends, place -> place + 1), places[word])"
        end_positions = f"aggregate(slice(words, 2, size(words)), places[words[0]], {match_next_word})"
        return (
            rarest_terms.join_to(
                fields.selectExpr("*", "explode(map_keys(places)) AS term"), ["term"]
            )
            .withColumn("words", split("phrase", " "))
            .selectExpr(
                "phrase AS term", "sku", "product_words", f"explode({end_positions})"
            )
            .groupBy("term", "sku", "product_words")
            .agg(expr("count(*) AS tf"))
        )


def _unpivot_fields(products: DataFrame) -> DataFrame:
    return products.selectExpr("sku AS product", *INDEXED_FIELDS).unpivot(
        "product", None, "field", "text"
    )


def _build_entries(texts: DataFrame) -> DataFrame:
    # Repartition before tokenizing to shuffle whole texts instead of tokens; the aggregation is then local.
    return (
        repartition_by_keys(
            texts.filter("text IS NOT NULL"), "product", growth=WORD_ROWS_GROWTH
        )
        .select(
            "product", "field", posexplode(keywords("text")).alias("position", "term")
        )
        .groupBy("term", "product", "field")
        .agg(
            expr("int(count(*)) AS tf"),
            expr("sort_array(collect_list(position)) AS positions"),
        )
        .withColumnRenamed("product", "sku")
    )


def _build_entries_with_lengths(products: DataFrame) -> DataFrame:
    # Group and count tokens within each product's row to avoid sorting one row per token.
    n_fields = len(INDEXED_FIELDS)
    entries_udf = arrow_udf(
        lambda words: positions.build_position_entries(words, n_fields),
        positions.ENTRIES_TYPE,
    )
    field_name = lit(list(INDEXED_FIELDS))[col("field")].alias("field")
    return (
        repartition_by_keys(
            products.select(*INDEXED_FIELDS), "sku", growth=WORD_ROWS_GROWTH
        )
        .groupBy("sku")
        .agg(flatten(collect_list(array(*INDEXED_FIELDS))).alias("texts"))
        .select("sku", inline(entries_udf(transform("texts", keywords))))
        .select(
            "term",
            "sku",
            field_name,
            size("positions").alias("tf"),
            "positions",
            "product_words",
        )
    )


def build_postings(products: DataFrame, sized: bool = False) -> DataFrame:
    """Build positional postings for the accent-folded words in each product's indexed fields.

    If ``sized``, entries include ``product_words`` and are ready to store. Otherwise they stay partitioned by product.
    """
    return (
        _build_entries_with_lengths(products)
        if sized
        else _build_entries(_unpivot_fields(products))
    )


def find_changed_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``old`` and ``new`` structs of the indexed fields for each product where they differ.

    One struct is null for added or removed products. Identically bucketed catalogs are compared without a shuffle.
    """
    old = before.select("sku", struct(*INDEXED_FIELDS).alias("old"))
    new = after.select("sku", struct(*INDEXED_FIELDS).alias("new"))
    return old.join(new, "sku", "full").filter("NOT old <=> new").drop("sku")


def count_words(products: DataFrame) -> DataFrame:
    """Count the words in each product's indexed fields, returning ``(sku, product_words)``."""
    return products.select(
        "sku", size(keywords(concat_ws(" ", *INDEXED_FIELDS))).alias("product_words")
    )


def diff_postings(catalog: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the index entries that are added, removed or changed by applying ``upserts`` to the catalog.

    Only the upserted products are tokenized. ``upserts`` is read twice and should be materialized.
    """
    before = build_postings(catalog.join(upserts, "sku", "left_semi")).selectExpr(
        *ENTRY_KEY, "positions AS old"
    )
    return (
        build_postings(upserts)
        .join(before, ENTRY_KEY, "full")
        .filter("NOT positions <=> old")
        .selectExpr(
            *ENTRY_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN tf IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "coalesce(tf, 0) AS tf",
            "coalesce(positions, array()) AS positions",
        )
    )


def apply_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``diff_postings`` to the index. This operation is idempotent."""
    unchanged = postings.join(changes, ENTRY_KEY, "left_anti")
    return unchanged.unionByName(changes.filter("change != 'removed'").drop("change"))
