"""Weighted SimHash document fingerprints, with near-duplicate search over permuted block tables.

The tables follow Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling"
(2007). The 64 bits are split into blocks, so ``radius`` differing bits affect at most ``radius`` blocks.
Each table moves one combination of all but ``radius`` blocks to the front, so fingerprints within the
radius share a prefix in at least one table, and are grouped together once it is sorted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_count, col, struct

from skuloom.llm.corpus import row_key
from skuloom.llm.hamming_join import (
    CHUNK_ROWS,
    BucketJoin,
    choose_axis_groups,
    distinct_fingerprints,
    with_representatives,
)
from skuloom.llm.kernels.simhash import make_sliced_udf, of_weighted_terms
from skuloom.runtime import materialize

HAMMING_RADIUS = 3


def term_simhash(text: Column | str) -> Column:
    """Compute the 64-bit SimHash of a text, independently of the rest of the corpus.

    The terms are word unigrams and bigrams, ignoring ASCII case and punctuation. Each distinct term
    adds its weight to the bits that are set in its hash and subtracts it from the others; a positive
    sum gives a 1. The weight is the square root of the term's count times its length, since long
    words tend to be rare. Lengths are capped at 31 bytes so that one very long token cannot dominate
    the fingerprint, but every term is hashed in full. A null text, or one without words, has the
    fingerprint 0.
    """
    return arrow_udf(make_sliced_udf(of_weighted_terms), "bigint")(text)


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for duplicates, about 0.5 for unrelated texts."""
    return 1 - bit_count(col(left_col).bitwiseXOR(col(right_col))) / 64


def _permuted_prefix_sql(blocks: tuple[range, ...]) -> str:
    """Build SQL for the prefix of a fingerprint permuted to start with the given blocks."""
    prefix_sql = "0L"
    for block in blocks:
        block_sql = f"shiftrightunsigned(shiftleft(fingerprint, {64 - block.stop}), {64 - len(block)})"
        prefix_sql = f"shiftleft({prefix_sql}, {len(block)}) | {block_sql}"
    return prefix_sql


def block_table_join(
    fingerprints: DataFrame,
    n_fingerprints: int,
    radius: int,
    chunk_rows: int = CHUNK_ROWS,
) -> BucketJoin:
    """Build a self-join over the permuted block tables of distinct ``(fingerprint, n_documents)`` rows."""
    blocks = choose_axis_groups(64, radius, n_fingerprints, chance=0.5)
    prefixes = list(combinations(blocks, len(blocks) - radius))
    buckets_sql = f"posexplode(array({', '.join(map(_permuted_prefix_sql, prefixes))})) AS (table_no, bucket)"
    entries = fingerprints.selectExpr(
        "fingerprint", "n_documents", "fingerprint AS point", buckets_sql
    )
    masks = [
        sum(2**block.stop - 2**block.start for block in prefix) for prefix in prefixes
    ]
    return BucketJoin(entries, masks, radius, chunk_rows)


def _with_row_key(documents: DataFrame) -> DataFrame:
    return documents.select(
        row_key("fingerprint"), "fingerprint", struct("*").alias("row")
    )


def find_near_fingerprints(
    documents: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``(fingerprint, other, distance)`` for each pair of distinct fingerprints within the Hamming radius.

    The smaller fingerprint comes first. The input must have ``doc_id`` and ``fingerprint``.
    Duplicate fingerprints count once and nulls are ignored.
    """
    return block_table_join(
        *distinct_fingerprints(_with_row_key(documents).dropna(subset="fingerprint")),
        radius,
    ).pairs()


def with_neighbours(documents: DataFrame, radius: int = HAMMING_RADIUS) -> DataFrame:
    """Add or replace ``n_links`` and ``component_id`` in rows that have ``doc_id`` and ``fingerprint``.

    ``n_links`` counts the other rows within the Hamming radius, and ``component_id`` is the smallest id in
    the row's connected component, including its own. A null fingerprint has no neighbours.
    """
    keyed = materialize(_with_row_key(documents))
    fingerprints, n_fingerprints = distinct_fingerprints(
        keyed.dropna(subset="fingerprint")
    )
    clustered = with_representatives(
        keyed,
        fingerprints,
        block_table_join(fingerprints, n_fingerprints, radius).components(),
    )
    row = (
        col("row")
        .withField("n_links", col("n_links"))
        .withField("component_id", col("leader.doc_id"))
    )
    return clustered.select(row.alias("row")).select("row.*")
