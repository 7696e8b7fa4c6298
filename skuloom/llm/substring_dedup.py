"""Exact, corpus-wide substring deduplication using suffix arrays.

Follows the rule from Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Instead of one suffix array for the whole corpus, one is built per small shard, and the data is
partitioned so that identical windows are always co-located:

1. Texts are split into fragments whose windows share an anchor; identical windows have the same anchor.
2. An anchor that occurs only once in the corpus cannot be part of a repeated window. The remaining
   fragments are shuffled by anchor.
3. Each shard sorts its suffixes in two stages and finds repeats from the common prefixes of adjacent suffixes.
4. An anchor too frequent for one shard is salted across several. Each salted shard emits one
   occurrence of every window, and these are reprocessed with longer anchors, which split the group.
   In the worst case the anchor grows to a whole window, after which each pass shrinks the group.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, expr, lit, pmod, xxhash64

from skuloom.llm.corpus import KEY_TYPE, row_key
from skuloom.llm.kernels.fragments import extract_fragments, list_anchors, search_shard
from skuloom.llm.spans import merge_spans
from skuloom.operators.lookup import Lookup
from skuloom.runtime import repartition_by_keys, materialize_as_parquet

WINDOW = 200
SHARD_BYTES = 1 << 20

_ANCHOR_POSITIONS_SCHEMA = (
    "anchor bigint, piece_id bigint, position int, n_bytes int, recurs boolean"
)
_FRAGMENTS_SCHEMA = f"key {KEY_TYPE}, start bigint, text binary, anchor bigint"
_MATCHES_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint, text binary"


def _search(
    pieces: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> tuple[DataFrame, bool]:
    """Run one search pass over ``(key, start, text)`` pieces. Return the matches and whether another pass is needed."""
    length_kwargs = {"window": window, "anchor_bytes": anchor_bytes}
    pieces = pieces.withColumn("piece_id", xxhash64("key", "start"))
    anchor_positions = materialize_as_parquet(
        pieces.select("piece_id", "text").mapInArrow(
            partial(list_anchors, **length_kwargs), _ANCHOR_POSITIONS_SCHEMA
        ),
        "anchors",
    )

    anchor_stats = anchor_positions.groupBy("anchor").agg(
        expr("sum(if(recurs, 2, 1)) AS n"), F.sum("n_bytes").alias("volume")
    )
    repeated_anchors = Lookup(
        anchor_stats.filter("n > 1"),
        "n",
        volume="coalesce(sum(volume), 0)",
        most="coalesce(max(volume), 0)",
    )
    candidates = repeated_anchors.salted_join(
        anchor_positions.select("anchor", "piece_id", "position"),
        ["anchor"],
        "left_semi",
    )
    positions_by_piece = Lookup(
        candidates.groupBy("piece_id").agg(collect_set("position").alias("wanted")),
        frequency="1",
    )
    fragments = positions_by_piece.join_to(pieces, ["piece_id"]).mapInArrow(
        partial(extract_fragments, **length_kwargs), _FRAGMENTS_SCHEMA
    )

    salt = lit(None).cast("bigint")
    if is_skewed := repeated_anchors.stats["most"] > shard_bytes:
        skewed_anchors = Lookup(
            repeated_anchors.table.filter(col("volume") > shard_bytes), frequency="n"
        )
        fragments = skewed_anchors.join_to(fragments, ["anchor"], "left")
        salt = pmod(xxhash64("key", "start"), ceil(2 * col("volume") / shard_bytes))

    shard_id = pmod(
        xxhash64("anchor", salt), 1 + repeated_anchors.stats["volume"] // shard_bytes
    )
    sharded_fragments = fragments.select(
        shard_id.alias("shard"),
        "key",
        "start",
        "text",
        salt.isNotNull().alias("salted"),
    )
    by_shard = repartition_by_keys(sharded_fragments, "shard").groupBy("shard")
    return (
        materialize_as_parquet(
            by_shard.applyInArrow(
                lambda rows: search_shard(rows, window), _MATCHES_SCHEMA
            ),
            "repeats",
        ),
        is_skewed,
    )


def _find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return ``(key, spans)`` for each ``(key, text)`` row that contains a repeated window."""
    pieces = texts.withColumn("start", lit(0).cast("bigint"))
    matched_ranges = []
    for anchor_bytes in chain([1 + window // 4, window - window // 12], repeat(window)):
        matches, needs_another_pass = _search(pieces, window, anchor_bytes, shard_bytes)
        matched_ranges.append(matches.filter("text IS NULL").drop("text"))
        if not needs_another_pass:
            break
        pieces = repartition_by_keys(
            matches.filter("text IS NOT NULL").drop("end"), "key", "start"
        )
    return merge_spans(reduce(DataFrame.union, matched_ranges))


def remove_repeated_substrings(
    documents: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated substrings and return ``(doc_id, n_bytes, spans, kept, text)`` for every document.

    A byte of the UTF-8 text is removed if it is covered by a ``window``-byte substring that also occurs
    elsewhere, in the same document or another. All occurrences are removed, including overlapping ones,
    so duplicate texts and rows become empty unless they are shorter than a window. Matches never cross
    document boundaries.

    ``spans`` holds the maximal removed byte ranges and ``kept`` is the concatenated remainder. A removal
    can split a character, so ``text`` is ``kept`` with invalid UTF-8 replaced by U+FFFD. Null text
    becomes empty. ``shard_bytes`` bounds the suffix array size and never affects the result.
    """
    if not 1 <= window <= shard_bytes // 8:
        raise ValueError(
            "A window takes at least one byte and at most an eighth of a shard."
        )
    texts = documents.select(
        row_key("text"), expr("binary(coalesce(text, '')) AS text")
    )
    repeated_spans = Lookup(
        _find_repeated_spans(texts, window, shard_bytes), frequency="1"
    )

    gap_bounds_sql = "concat(array(0L), spans.end), concat(spans.start, array(n_bytes))"
    retained_text_sql = f"array_join(zip_with({gap_bounds_sql}, (low, high) -> string(substring(text, low + 1, high - low))), '')"
    return (
        repeated_spans.join_to(texts, ["key"], "left")
        .selectExpr(
            "key.doc_id",
            "bigint(length(text)) AS n_bytes",
            "coalesce(spans, array()) AS spans",
            "text",
        )
        .selectExpr("doc_id", "n_bytes", "spans", f"{retained_text_sql} AS kept")
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            "binary(kept) AS kept",
            "make_valid_utf8(kept) AS text",
        )
    )
