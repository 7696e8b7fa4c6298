"""Detect benchmark contamination in a training corpus with suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. This never shuffles the corpus.
A text longer than a shard is split across overlapping shards, which does not affect the results.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased,
so matching ignores differences in case, punctuation and spacing. Word positions are zero-based.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    pmod,
    xxhash64,
)

from skuloom.llm.corpus import (
    DOC_ID,
    KEY_TYPE,
    broadcast_with_code,
    row_key,
    exclude_by_key,
)
from skuloom.llm.kernels.word_suffixes import (
    WordSequence,
    holds_window,
    report_documents,
    report_suffixes,
)
from skuloom.llm.spans import SPANS_TYPE, merge_spans
from skuloom.runtime import materialize_with_metrics, materialize_as_parquet

WINDOW = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = "array<struct<item_id: bigint, item_word: bigint, doc_word: bigint, length: bigint>>"
_DOCUMENT_REPORT_SCHEMA = (
    f"key {KEY_TYPE}, n_words bigint, spans {SPANS_TYPE}, matches {_MATCHES_TYPE}"
)
_SUFFIX_REPORT_SCHEMA = (
    "item_id bigint, item_word bigint, length bigint, doc_id bigint, doc_word bigint"
)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the deduplicated items into blocks of at most ``block_bytes``, not counting each block's longest item."""
    size_sql = "octet_length(text) + 16L"
    items = benchmark.selectExpr(
        "CAST(item_id AS BIGINT)", "coalesce(text, '') AS text"
    ).distinct()
    items, metrics = materialize_with_metrics(
        items, n_bytes=f"coalesce(sum({size_sql}), 0L)"
    )
    n_blocks = 1 + metrics["n_bytes"] // block_bytes
    while n_blocks > 1:
        block_id = pmod(xxhash64("item_id", "text"), n_blocks)
        block_sizes = items.groupBy(block_id).agg(
            expr(f"sum({size_sql}) - max({size_sql}) AS n_bytes")
        )
        if block_sizes.filter(col("n_bytes") > block_bytes).isEmpty():
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks *= 2
    return [items]


def _broadcast_block(block: DataFrame) -> Broadcast:
    item_ids, item_texts = (
        column.combine_chunks() for column in block.toArrow().columns
    )
    return broadcast_with_code(block.sparkSession, (item_ids, WordSequence(item_texts)))


def _validate_window(window: int) -> None:
    if window < 1:
        raise ValueError("A window holds at least one word.")


def _search_blocks(
    blocks: list[DataFrame], search: Callable[[Broadcast], DataFrame]
) -> list[DataFrame]:
    """Scan the corpus once per benchmark block, keeping only one block in memory at a time."""
    block_results = []
    for items in map(_broadcast_block, blocks):
        block_results.append(materialize_as_parquet(search(items), "benchmark-matches"))
        items.unpersist()
    return block_results


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each document against ``(item_id, text)`` items, returning ``(doc_id, n_words, spans, matches)``.

    A word is contaminated if it is part of a match of ``window`` consecutive words of an item, or of an
    entire shorter item. ``spans`` are the maximal runs of contaminated words. ``matches`` holds the longest
    verbatim match with each such item as ``(item_id, item_word, doc_word, length)``. Ties are broken
    by the earliest position in the document, then in the item.

    Null and empty texts have no words, in either input. Duplicate items count once and a null
    ``item_id`` stays null. A benchmark larger than ``block_bytes`` is broadcast block by block.
    """
    _validate_window(window)
    texts = documents.select(row_key("text"), "text")
    report_fn = partial(report_documents, window=window, shard_bytes=shard_bytes)
    reports, *other_reports = block_results = _search_blocks(
        _split_benchmark(benchmark, block_bytes),
        lambda items: texts.mapInArrow(
            partial(report_fn, items=items), _DOCUMENT_REPORT_SCHEMA
        ),
    )
    if other_reports:
        hits = (
            reduce(DataFrame.union, block_results).filter("size(spans) > 0").distinct()
        )
        spans = merge_spans(hits.selectExpr("key", "inline(spans)"))
        matches = hits.groupBy("key").agg(
            flatten(collect_list("matches")).alias("matches")
        )
        reports = reports.select("key", "n_words").join(
            spans.join(matches, "key"), "key", "left"
        )
    array_exprs = (
        f"sort_array(coalesce({name}, array())) AS {name}"
        for name in ("spans", "matches")
    )
    return reports.selectExpr("key.doc_id", "n_words", *array_exprs)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, preserving all columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. With a single-block
    benchmark this is a plain filter: the corpus is read once and not shuffled, however many rows are
    dropped. Each additional block requires another scan, whose matches are removed with an anti join.
    """
    _validate_window(window)

    def is_contaminated(items: Broadcast) -> Column:
        return arrow_udf(
            lambda texts: holds_window(texts, items, window, shard_bytes), "boolean"
        )("text")

    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    clean_documents = documents.filter(~is_contaminated(_broadcast_block(first_block)))
    hits = _search_blocks(
        other_blocks,
        lambda items: documents.filter(is_contaminated(items)).select(row_key("text")),
    )
    return (
        exclude_by_key(clean_documents, row_key("text"), reduce(DataFrame.union, hits))
        if hits
        else clean_documents
    )


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each benchmark suffix's longest corpus match as ``(item_id, item_word, length, doc_id, doc_word)``.

    Ties are broken by the smallest ``doc_id``, nulls first, then by the earliest position. A suffix whose
    first word is not in the corpus has no row. Items with the same id are aggregated together.
    """
    texts = documents.selectExpr(DOC_ID, "text")
    report_fn = partial(report_suffixes, shard_bytes=shard_bytes)
    block_results = _search_blocks(
        _split_benchmark(benchmark, block_bytes),
        lambda items: texts.mapInArrow(
            partial(report_fn, items=items), _SUFFIX_REPORT_SCHEMA
        ),
    )
    best_match = expr("min(struct(-length AS rank, length, doc_id, doc_word)) AS best")
    by_suffix = (
        reduce(DataFrame.union, block_results)
        .groupBy("item_id", "item_word")
        .agg(best_match)
    )
    return by_suffix.select(
        "item_id", "item_word", "best.length", "best.doc_id", "best.doc_word"
    )
