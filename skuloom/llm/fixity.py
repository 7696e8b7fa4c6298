"""Audit the replicas of a WARC collection with Merkle trees.

Each copy of a file has its own tree. The leaves are the records, level-0 nodes cover fixed offset
ranges, and each higher node covers ``fanout`` adjacent children. A node covers the same range in
every replica, so trees are compared node by node and only mismatched branches are traversed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    max_by,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from skuloom.llm.warc import scan_warc
from skuloom.runtime import materialize, materialize_as_parquet

RANGE_BYTES = 1 << 16
FANOUT = 16

# Add the inner offset so that the records of one gzip member do not all fall into a single node.
_POSITION = "(offset + coalesce(inner_offset, 0))"


def _build_parent_level(
    children: DataFrame, position: str, width: int, level: int
) -> DataFrame:
    """Hash the children in each range of ``width`` positions, in order, into one parent node."""
    entries = sort_array(
        collect_list(
            struct(expr(position).alias("at"), F.hex("digest").alias("digest"))
        )
    )
    serialized = transform(
        entries, lambda entry: concat_ws(":", entry["at"], entry["digest"])
    )
    content = concat_ws(" ", lit(level), serialized)
    nodes = children.groupBy("replica", "file", expr(f"{position} DIV {width} AS node"))
    return materialize(
        nodes.agg(
            unhex(sha2(content, 256)).alias("digest"), bool_and("sound").alias("sound")
        )
    )


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all file copies, with ``leaves`` from ``scan_warc`` and ``levels`` ordered bottom-up.

    Each level has columns ``(replica, file, node, digest, sound)``. ``sound`` is true if all records
    under the node are valid.
    """

    replicas: Sequence[str]
    leaves: DataFrame
    levels: Sequence[DataFrame]
    range_bytes: int
    fanout: int

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replicas: Mapping[str, str],
        range_bytes: int = RANGE_BYTES,
        fanout: int = FANOUT,
    ) -> MerkleForest:
        """Build the trees in one scan of the replica directories. The largest file sets the height of all trees."""
        if not replicas or range_bytes < 1 or fanout < 2:
            raise ValueError(
                "An audit needs a replica, a positive range and a fanout of two or more."
            )
        leaves = materialize_as_parquet(scan_warc(spark, replicas), "warc-records")
        last_range = (leaves.agg(F.max(expr(_POSITION))).first()[0] or 0) // range_bytes
        levels = [_build_parent_level(leaves, _POSITION, range_bytes, 0)]
        while last_range >= fanout ** (len(levels) - 1):
            levels.append(_build_parent_level(levels[-1], "node", fanout, len(levels)))
        return cls(list(replicas), leaves, levels, range_bytes, fanout)

    def roots(self) -> DataFrame:
        """Return ``(replica, file, root)``, where ``root`` is the hex-encoded root digest."""
        return self.levels[-1].selectExpr(
            "replica", "file", "lower(hex(digest)) AS root"
        )

    def suspect_leaves(self) -> DataFrame:
        """Return the leaves under branches that differ between replicas or contain an invalid record."""
        replicas_agree = expr(
            f"count(*) = {len(self.replicas)} AND min(digest) = max(digest) AND bool_and(sound) AS agree"
        )

        def filter_suspect_children(
            nodes: DataFrame, children: DataFrame, parent_expr: str
        ) -> DataFrame:
            suspects = (
                nodes.groupBy("file", col("node").alias("parent"))
                .agg(replicas_agree)
                .filter("NOT agree")
            )
            return children.withColumn("parent", expr(parent_expr)).join(
                suspects, ["file", "parent"], "left_semi"
            )

        nodes = self.levels[-1]
        for level in reversed(self.levels[:-1]):
            nodes = filter_suspect_children(nodes, level, f"node DIV {self.fanout}")
        return filter_suspect_children(
            nodes, self.leaves, f"{_POSITION} DIV {self.range_bytes}"
        ).select(self.leaves.columns)


def _compare_records(suspects: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Match each record across replicas and report the copies that differ from the best one."""
    replica_names = lit(list(replicas))
    offset_cols = ["offset", "inner_offset"]
    record_key = ["file", "identity", "repeat_no"]

    # Unreadable bytes take the id of the record at the same offset in another replica.
    inferred_id = when(
        ~col("sound"), F.max("record_id").over(Window.partitionBy("file", *offset_cols))
    )
    identity_window = Window.partitionBy("file", "identity", "replica").orderBy(
        desc("sound"), *offset_cols
    )
    copies = (
        suspects.withColumn(
            "identity", coalesce("record_id", inferred_id, concat_ws("+", *offset_cols))
        )
        .withColumn("reliable", expr("sound AND NOT in_damaged_member"))
        .withColumn("repeat_no", row_number().over(identity_window))
        .withColumn(
            "same_bytes", count("*").over(Window.partitionBy(*record_key, "digest"))
        )
        .withColumn(
            "same_place", count("*").over(Window.partitionBy(*record_key, *offset_cols))
        )
    )

    copy = struct(
        *offset_cols,
        "length",
        "digest",
        "sound",
        "reliable",
        "replica",
        "record_id",
        "target_uri",
    )
    priority = struct(
        "reliable",
        "sound",
        "same_bytes",
        "same_place",
        -array_position(replica_names, col("replica")),
    )
    records = copies.groupBy(*record_key).agg(
        max_by(copy, priority).alias("best"),
        map_from_entries(collect_list(struct("replica", copy))).alias("held"),
    )
    status = """CASE WHEN own IS NULL THEN if(best.reliable, 'missing', NULL)
                     WHEN NOT own.sound THEN 'corrupt'
                     WHEN own.digest != best.digest THEN if(own.reliable, 'altered', 'corrupt')
                     WHEN own.offset != best.offset OR own.inner_offset != best.inner_offset THEN 'moved' END"""
    return (
        records.withColumn("replica", explode(replica_names))
        .selectExpr(
            "*",
            "try_element_at(held, replica) AS own",
            "if(best.reliable, best, NULL) AS good",
        )
        .selectExpr(
            "file",
            "replica",
            f"{status} AS status",
            "own.offset",
            "own.inner_offset",
            "own.length",
            "best.record_id",
            "best.target_uri",
            "good.replica AS good_replica",
            "good.offset AS good_offset",
            "good.inner_offset AS good_inner_offset",
            "good.length AS good_length",
        )
        .filter("status IS NOT NULL")
    )


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = RANGE_BYTES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Compare named directories that should contain the same WARC files and report integrity errors in each.

    Every ``(file, replica)`` gets its ``root`` and one row per finding, or a single row with the
    status ``intact``. A finding has the ``offset`` and ``length`` of the affected bytes, the record's id
    and URI, the repair source (``good_replica``, ``good_offset``, ``good_length``), and a ``status``:

    - ``corrupt``: the bytes cannot be parsed as a record, or fail their checksums;
    - ``altered``: the record is valid, but its bytes differ from the best copy;
    - ``missing``: another replica has a valid record that this one lacks;
    - ``moved``: the same bytes are stored at a different offset.

    The best copy of a record is the valid one found in the most replicas; ties go to the replica listed
    first. An absent or empty file has a null root and all its records are missing. Records with duplicate
    ids are matched in order. Corruption shared by all replicas is also reported, without a repair source.
    Directories without WARC files produce no rows.

    If a gzip member contains several records, a finding for one of them has its ``inner_offset`` in the
    decompressed member, and an additional finding, without a record id, covers the member's compressed bytes.
    """
    forest = MerkleForest.build(spark, replicas, range_bytes, fanout)
    findings = _compare_records(materialize(forest.suspect_leaves()), forest.replicas)
    expected = (
        forest.roots()
        .select("file")
        .distinct()
        .withColumn("replica", explode(lit(list(replicas))))
    )
    copies = expected.join(forest.roots(), ["file", "replica"], "left").join(
        findings, ["file", "replica"], "left"
    )
    return copies.withColumn(
        "status", expr("coalesce(status, if(root IS NULL, 'missing', 'intact'))")
    )
