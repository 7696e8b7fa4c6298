"""Verify candidate pairs of bucketed fingerprints and find their connected components.

The fingerprint join operators use different bucketing strategies but share these steps: oversized
buckets are split into tiles of bounded size, and each tile emits a spanning forest instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from skuloom.llm.kernels.hamming import TILE_KEY, list_pairs, summarize_links
from skuloom.operators.components import find_component_roots
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize, materialize_with_metrics, repartition_by_keys

CHUNK_ROWS = 2048

_BUCKET = ["bucket", "table_no"]
_PAIRS_PER_SHUFFLED_ROW = 200  # Shuffling one more table row costs about as much as this many pair comparisons.


def distinct_fingerprints(documents: DataFrame) -> tuple[DataFrame, int]:
    """Aggregate ``(key, fingerprint)`` rows to ``(fingerprint, n_documents, first_key)``; also return the row count.

    Duplicates are combined here, before the shuffle. ``first_key`` is the smallest key, with null ids last.
    """
    first_key = expr("min_by(key, struct(key.doc_id IS NULL, key)) AS first_key")
    grouped = documents.groupBy("fingerprint").agg(
        count("*").alias("n_documents"), first_key
    )
    fingerprints, metrics = materialize_with_metrics(grouped, n="count(*)")
    return fingerprints, metrics["n"]


def choose_axis_groups(
    n_axes: int, radius: int, n_points: int, chance: float
) -> list[range]:
    """Split the axes into groups, so that points within ``radius`` differ in at most ``radius`` groups.

    More groups require more tables but give smaller buckets. Pick the cheapest group count for ``n_points``
    points that match on any one axis with probability ``chance``. The choice only affects performance.
    """
    if not 0 <= radius < n_axes:
        raise ValueError(f"The radius must lie between 0 and {n_axes - 1}.")

    def estimate_cost(n_groups: int) -> float:
        pairs_per_point = (
            n_points / 2 * chance ** (n_axes * (n_groups - radius) / n_groups)
        )
        return comb(n_groups, radius) * (_PAIRS_PER_SHUFFLED_ROW + pairs_per_point)

    n_groups = min(range(min(radius + 2, n_axes), n_axes + 1), key=estimate_cost)
    return [
        range(n_axes * group // n_groups, n_axes * (group + 1) // n_groups)
        for group in range(n_groups)
    ]


def _replicate_to_tiles(
    chunked: DataFrame, other_chunks: str = "sequence(0, n_chunks - 1)"
) -> DataFrame:
    """Replicate each entry to the tiles that pair its ``chunk`` with ``other_chunks``, a SQL array expression."""
    return (
        chunked.selectExpr("*", f"explode({other_chunks}) AS other")
        .selectExpr(
            "*",
            "least(chunk, other) AS low_chunk",
            "greatest(chunk, other) AS high_chunk",
        )
        .select(*TILE_KEY, "chunk", "point", "fingerprint", "n_documents")
    )


def _resolve_roots(forest: DataFrame) -> DataFrame:
    """Return ``(fingerprint, root)`` for non-root fingerprints. A component's root is its smallest fingerprint."""
    return find_component_roots(forest.select("fingerprint", "root").distinct()).toDF(
        "fingerprint", "root"
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


class BucketJoin:
    """Self-join of fingerprints that share a bucket and differ in at most ``radius`` bits.

    ``entries`` has columns ``(table_no, bucket, point, fingerprint, n_documents)``. The Hamming distance
    between two points never exceeds that between their fingerprints, and they share a bucket in
    table ``t`` if and only if they match on the bits of ``masks[t]``.

    A bucket with more than ``chunk_rows`` entries is hash-partitioned into chunks of that size, and each
    pair of chunks forms a tile. No candidate is skipped and no task loads a whole bucket.
    """

    def __init__(
        self,
        entries: DataFrame,
        masks: Sequence[int],
        radius: int,
        chunk_rows: int = CHUNK_ROWS,
    ):
        oversized_buckets = (
            entries.groupBy(*_BUCKET).count().filter(col("count") > chunk_rows)
        )
        self._overfull = Lookup(oversized_buckets, frequency="count", n="count(*)")
        self._chunked = (
            self._overfull.join_to(entries, _BUCKET, "left")
            .selectExpr(
                "*", f"int(coalesce(ceil(count / {chunk_rows}), 1)) AS n_chunks"
            )
            .selectExpr("*", "pmod(hash(fingerprint, table_no), n_chunks) AS chunk")
        )
        self._masks = list(masks)
        self._radius = radius
        self._chunk_rows = chunk_rows

    def _compare(
        self,
        tiles: DataFrame,
        kernel: Callable[..., Iterator],
        masks: list[int],
        schema: str,
    ) -> DataFrame:
        sorted_tiles = repartition_by_keys(tiles, *TILE_KEY).sortWithinPartitions(
            *TILE_KEY, "chunk"
        )
        return sorted_tiles.mapInArrow(
            partial(kernel, masks=masks, radius=self._radius), schema
        )

    def _forest(self, tiles: DataFrame, masks: list[int]) -> DataFrame:
        return self._compare(
            tiles,
            summarize_links,
            masks,
            "fingerprint bigint, root bigint, n_links bigint",
        )

    def pairs(self) -> DataFrame:
        """Return ``(fingerprint, other, distance)`` once per pair within the radius, smaller fingerprint first."""
        matches = self._compare(
            _replicate_to_tiles(self._chunked),
            list_pairs,
            self._masks,
            "fingerprint bigint, other bigint",
        )
        return matches.selectExpr("*", "bit_count(fingerprint ^ other) AS distance")

    def components(self) -> DataFrame:
        """Return ``(fingerprint, n_links, root)`` for each fingerprint with a neighbour within the radius.

        ``n_links`` is the total document count of its neighbours, and ``root`` identifies its component.
        """
        forest = materialize(
            self._forest(_replicate_to_tiles(self._chunked), self._masks)
        )
        link_counts = forest.groupBy("fingerprint").agg(
            F.sum("n_links").alias("n_links")
        )
        return _with_roots(link_counts, _resolve_roots(forest))

    def roots(self) -> DataFrame:
        """Return ``components`` without ``n_links``, skipping comparisons that cannot change a component.

        The first pass compares entries only within each chunk. This resolves all but the oversized
        buckets, and connects most of a dense cluster at a cost linear in its size. The second pass compares
        only the entries outside their bucket's largest component with the whole bucket. Every skipped
        pair is already connected, so the components are exact.
        """
        # Without masks, a link is reported in every table, and each table assigns chunks independently.
        roots = _resolve_roots(
            self._forest(_replicate_to_tiles(self._chunked, "array(chunk)"), masks=[])
        )
        if self._overfull.stats["n"]:
            extra_edges = self._forest(self._unsettled_tiles(roots), masks=[])
            roots = _resolve_roots(roots.union(extra_edges.drop("n_links")))
        return roots.union(roots.selectExpr("root AS fingerprint", "root").distinct())

    def _unsettled_tiles(self, roots: DataFrame) -> DataFrame:
        """Build tiles for all pairs in each oversized bucket, except those within its largest component (``core``)."""
        oversized_entries = self._chunked.filter("n_chunks > 1").drop(
            "count", "n_chunks", "chunk"
        )
        members = materialize(_with_roots(oversized_entries, roots))
        largest_components = (
            members.groupBy(*_BUCKET, "root")
            .agg(expr("count(*) AS size"))
            .groupBy(*_BUCKET)
            .agg(expr("max(struct(size, root)) AS core"), expr("sum(size) AS total"))
            .filter("total > core.size")
            .selectExpr(
                "*", f"int(ceil((total - core.size) / {self._chunk_rows})) AS n_outer"
            )
            .selectExpr("*", f"int(ceil(core.size / {self._chunk_rows})) AS n_inner")
        )
        chunk = "if(root = core.root, n_outer + pmod(hash(fingerprint), n_inner), pmod(hash(fingerprint), n_outer))"
        chunked = (
            Lookup(largest_components, frequency="total")
            .join_to(members, _BUCKET)
            .withColumn("chunk", expr(chunk))
        )
        return _replicate_to_tiles(
            chunked, "sequence(0, n_outer + if(root = core.root, 0, n_inner) - 1)"
        )


def with_representatives(
    documents: DataFrame, fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``leader`` (the component's first key) and a ``linked`` flag to ``(key, fingerprint)`` rows.

    A document is linked to every other document with an identical or near-duplicate fingerprint.
    The result includes ``n_links`` if ``components`` has that column.
    """
    duplicates = fingerprints.join(components, "fingerprint", "left").filter(
        "n_documents > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    leader = expr(
        "min_by(first_key, struct(first_key.doc_id IS NULL, first_key)) AS leader"
    )
    leaders = Lookup(
        duplicates.groupBy("root").agg(leader, count("*").alias("n_members")),
        frequency="n_members",
    )
    members = leaders.join_to(duplicates, ["root"]).drop(
        "root", "first_key", "n_members"
    )
    joined = Lookup(members, frequency="n_documents").join_to(
        documents, ["fingerprint"], "left"
    )
    output_cols = {
        "linked": col("leader").isNotNull(),
        "leader": coalesce("leader", "key"),
    }
    if "n_links" in components.columns:
        output_cols["n_links"] = expr(
            "coalesce(n_documents - 1, 0) + coalesce(n_links, 0)"
        )
    return joined.withColumns(output_cols).drop("n_documents")
