"""SimHash near-duplicate detection using a range join on per-segment popcounts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

The range join uses grids of unit cells. In a single grid over all 32 axes, a cell would have about
750,000 neighbours within distance 4. Since those neighbours differ on at most four axes, the axes
are split into groups and one grid is built for each way of omitting four groups. Points within the
distance then share a cell in at least one grid, so neighbouring cells never need to be probed. Pairs
within a cell are prefiltered by Manhattan distance, then verified by exact Hamming distance.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from skuloom.llm.corpus import join_results, row_key, exclude_by_key
from skuloom.llm.hamming_join import (
    CHUNK_ROWS,
    BucketJoin,
    choose_axis_groups,
    distinct_fingerprints,
    with_representatives,
)
from skuloom.llm.kernels.simhash import make_sliced_udf, of_shingles
from skuloom.runtime import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def shingle_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is 1 if it is set in the XXH64
    of more than half of the shingles, including duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return arrow_udf(
        make_sliced_udf(partial(of_shingles, shingle_words=shingle_words)), "bigint"
    )(text)


def popcount_point(fingerprint_col: str, segment_bits: int) -> Column:
    """Replace each fingerprint segment with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    mask = 2**segment_bits - 1
    popcounts = {
        offset: f"bit_count(shiftright({fingerprint_col}, {offset}) & {mask}L)"
        for offset in range(0, 64, segment_bits)
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
            for offset, count in popcounts.items()
        )
    )


def build_grid_join(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    segment_bits: int = 2,
    chunk_rows: int = CHUNK_ROWS,
) -> BucketJoin:
    """Build the range join over distinct ``(fingerprint, n_documents)`` rows. Shorter segments give a tighter bound."""
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("A segment has 2, 4, 8 or 16 bits.")
    collision_probability = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    axis_groups = choose_axis_groups(
        64 // segment_bits, max_distance, n_fingerprints, collision_probability
    )
    group_masks = [
        2 ** (segment_bits * axes.stop) - 2 ** (segment_bits * axes.start)
        for axes in axis_groups
    ]
    grid_masks = [
        sum(masks)
        for masks in combinations(group_masks, len(axis_groups) - max_distance)
    ]

    signed_masks_sql = ", ".join(f"{(mask ^ 2**63) - 2**63}L" for mask in grid_masks)
    points = fingerprints.withColumn(
        "point", popcount_point("fingerprint", segment_bits)
    )
    grid_points = points.selectExpr(
        "*", f"posexplode(array({signed_masks_sql})) AS (table_no, grid)"
    )
    return BucketJoin(
        grid_points.selectExpr("* EXCEPT (grid)", "point & grid AS bucket"),
        grid_masks,
        max_distance,
        chunk_rows,
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    count_links: bool = False,
) -> DataFrame:
    hashed_documents = materialize(
        documents.select(
            row_key("text"), shingle_simhash("text", shingle_words).alias("fingerprint")
        )
    )
    fingerprints, n_fingerprints = distinct_fingerprints(hashed_documents)
    grid_join = build_grid_join(fingerprints, n_fingerprints, max_distance)
    return with_representatives(
        hashed_documents,
        fingerprints,
        grid_join.components() if count_links else grid_join.roots(),
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    count_links: bool = False,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest ID in the document's connected component, and is null only if all its IDs are null.
    Texts without words are linked like any others, and duplicate rows get identical results.

    ``count_links`` adds ``n_links``, the number of directly linked documents. This requires comparing
    every pair in a near-duplicate cluster, which finding the components alone does not.
    """
    components = _assign_components(documents, shingle_words, max_distance, count_links)
    extra_columns = ["n_links"] if count_links else []
    return components.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id", *extra_columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest ID is kept, with nulls last. Ties are broken by a hash of the text and
    then by a hash of all columns, so the result is deterministic.
    """
    linked_documents = _assign_components(
        documents, shingle_words, max_distance
    ).filter("linked")
    key_counts = linked_documents.groupBy("key").agg(
        expr("bool_or(key = leader) AS leads"), F.count("*").alias("n_rows")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("NOT leads OR n_rows > 1"), repeated_leaders="count_if(leads)"
    )

    deduplicated = exclude_by_key(documents, row_key("text"), duplicate_keys)
    if metrics["repeated_leaders"]:
        tied_rows = join_results(
            documents, row_key("text"), duplicate_keys.filter("leads"), "left_semi"
        )
        representatives = tied_rows.groupBy("key").agg(
            expr("min_by(row, sha2(to_json(row), 256)) AS row")
        )
        deduplicated = deduplicated.union(representatives.select("row.*"))
    return deduplicated
