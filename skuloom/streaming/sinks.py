"""Idempotent table sinks that commit each micro-batch exactly once.

A batch's output is published as a warehouse version with the batch's number. If Spark replays a
batch after a failure and that version is already published, nothing is written. A job that derives
a batch's output from a table reads it ``before`` that batch, so a replay sees the same input.

A single version holds only one batch, so read these tables through the classes below rather than
with ``Warehouse.read``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from skuloom.runtime import briefly_stored
from skuloom.sources.filesystem import glob
from skuloom.sources.point_reads import (
    MAX_PUSHED_KEYS,
    collect_pushdown_keys,
    build_in_predicate,
    point_read_options,
)
from skuloom.sources.warehouse import Version, Warehouse

COMPACT_EVERY = 20

# A bulk batch has at least this fraction of the table's stored row count, and too many rows for point lookups.
BULK_BATCH_RATIO = 0.125

BUCKETS_SETTING = "spark.skuloom.streamBuckets"
DEFAULT_BUCKETS = 32

_HASH_BITS = 40

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_CHANGE_FIELDS = [
    StructField("_batch", LongType()),
    StructField("_deleted", BooleanType()),
]


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_checkpoints/{name}"


def start_foreach_batch(
    stream_df: DataFrame,
    name: str,
    warehouse: Warehouse,
    handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its 1-based number.

    The query polls every ``trigger_interval`` or, if unset, stops after processing all available data.
    Each batch is staged in the shared scratch directory so that the handler can read it repeatedly
    and its queries are planned in the caller's session, where adaptive query execution applies.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with briefly_stored(batch_df, name, warehouse.spark) as staged_df:
            handler(staged_df, batch_id + 1)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", _checkpoint_path(warehouse, name)
    ).start()


def get_batch_files(warehouse: Warehouse, name: str, batch_number: int) -> DataFrame:
    """Return the ``path`` of each file in a batch, including empty files, for a stream with one file source.

    Paths are read from the source's checkpoint log to avoid listing directories again.
    """
    log_paths = glob(
        warehouse.spark,
        f"{_checkpoint_path(warehouse, name)}/sources/0/{batch_number - 1}{{,.compact}}",
    )
    entries_df = warehouse.spark.read.schema("path string, batchId bigint").json(
        log_paths
    )
    return entries_df.filter(col("batchId") == batch_number - 1).select("path")


def _read_versions(
    warehouse: Warehouse, versions: Sequence[Version], schema: StructType
) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(
        *(version.path for version in versions)
    )


class AppendTable:
    """An append-only table. If ``schema`` is given, it can be read before the first batch is written."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType | None = None
    ):
        self._warehouse = warehouse
        self._name = name
        self.schema = schema

    def append(self, df: DataFrame, batch_number: int) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        if not self._warehouse.versions(self._name, batch_number):
            self._warehouse.publish(self._name, df, number=batch_number)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        self.schema = self.schema or self._warehouse.read(self._name).schema
        return _read_versions(
            self._warehouse, self._warehouse.versions(self._name), self.schema
        )


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A batch writes only its changed rows, which are merged with the latest snapshot at read time.
    Every ``COMPACT_EVERY`` batches, the table is compacted into a new snapshot instead.

    Snapshots and changes are hash-bucketed and sorted by ``cluster_by``, an expression over the keys,
    so that a batch can read only the Parquet pages it needs. The bucket count is taken from
    ``spark.skuloom.streamBuckets`` at creation and stored with the table. Bulk writes skip the
    shuffle, so each task writes its own file to each bucket.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        check: Callable | None = None,
        cluster_by: Column | None = None,
    ):
        self._snapshots = warehouse.for_run(_SNAPSHOT)
        self._changes = warehouse.for_run(_CHANGES)
        self._name = name
        self._keys = list(keys)
        self._check = check
        self._cluster_by = lit(0) if cluster_by is None else cluster_by

    def create(self, source: DataFrame | StructType) -> None:
        """Create the table from initial rows or just a schema, unless it already exists."""
        if self._snapshots.versions(self._name, 0):
            return
        spark = self._snapshots.spark
        source = (
            _read_versions(self._snapshots, [], source)
            if isinstance(source, StructType)
            else source
        )
        n_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        layout_columns = lit(source.schema.toNullable().json()).alias("schema"), lit(
            n_buckets
        ).alias("n_buckets")
        self._snapshots.publish(
            f"{self._name}_layout", spark.range(0, 1, 1, 1).select(*layout_columns)
        )
        self._publish(self._snapshots, source, None, 0)

    @cached_property
    def _layout(self) -> tuple[StructType, int]:
        schema, n_buckets = self._snapshots.read(f"{self._name}_layout").first()
        return StructType.fromJson(json.loads(schema)), n_buckets

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(self._cluster_by), self._layout[1]).cast("int")

    @property
    def _place(self) -> Column:
        """The sort key: the bucket id followed by hash bits, so that each bucket covers a disjoint range."""
        hash_bits = shiftrightunsigned(xxhash64(self._cluster_by), 64 - _HASH_BITS)
        return shiftleft(self._bucket.cast("bigint"), _HASH_BITS) + hash_bits

    def _publish(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        check: Callable | None,
        batch_number: int,
        bulk: bool = False,
    ) -> None:
        keyed_df = df.withColumns({"_place": self._place, "_bucket": self._bucket})
        sorted_df = (
            keyed_df if bulk else keyed_df.hint("rebalance", "_bucket")
        ).sortWithinPartitions("_bucket", "_place")
        options = point_read_options("_place")
        warehouse.publish(
            self._name,
            sorted_df,
            check,
            number=batch_number,
            partition_by=["_bucket"],
            options=options,
        )

    def last_batch(self) -> int:
        """Return the number of the last committed batch, or 0 if there is none."""
        return self._snapshots.latest(self._name).number

    def _since_snapshot(self, before: int | None) -> list[Version]:
        """Return the latest snapshot before a batch, followed by its subsequent change versions."""
        recent_batches = (
            () if before is None else range(max(before - COMPACT_EVERY, 0), before)
        )
        versions = self._snapshots.versions(self._name, *recent_batches)
        if all(version.run_id != _SNAPSHOT for version in versions):
            versions = [
                version
                for version in self._snapshots.versions(self._name)
                if version.number < before
            ]
        return versions[
            max(
                i for i, version in enumerate(versions) if version.run_id == _SNAPSHOT
            ) :
        ]

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        value_columns = ", ".join(changes_df.drop(*self._keys).columns)
        latest_df = changes_df.groupBy(*self._keys).agg(
            expr(f"max_by(struct({value_columns}), _batch) AS _latest")
        )
        upserts_df = (
            latest_df.select(*self._keys, "_latest.*")
            .filter("NOT _deleted")
            .selectExpr(*base_df.columns)
        )
        return upserts_df.unionByName(base_df.join(changes_df, self._keys, "left_anti"))

    def _near(self, df: DataFrame) -> Column:
        """Build a data-skipping predicate for the keys in ``df``: by page, or by bucket if there are too many."""
        sort_keys = collect_pushdown_keys(df.select(self._place.alias("_place")))
        if sort_keys is None:
            return col("_bucket").isin(
                [bucket for (bucket,) in df.select(self._bucket).distinct().collect()]
            )
        # Legacy files have no _place column and must be scanned in full.
        page_filter = expr(
            f"_place IS NULL OR {build_in_predicate('_place', sort_keys)}"
        )
        return (
            col("_bucket").isin({sort_key >> _HASH_BITS for sort_key in sort_keys})
            & page_filter
        )

    def _layers(self, before: int | None, wanted: Column) -> list[DataFrame]:
        """Read each version from ``_since_snapshot``, filtered by the ``wanted`` predicate."""

        def read_version(
            version: Version, extra_fields: list[StructField]
        ) -> DataFrame:
            schema = (
                StructType([*self._layout[0], *extra_fields])
                .add("_place", "long")
                .add("_bucket", "integer")
            )
            return (
                _read_versions(self._snapshots, [version], schema)
                .filter(wanted)
                .drop("_place", "_bucket")
            )

        snapshot, *change_versions = self._since_snapshot(before)
        return [
            read_version(snapshot, []),
            *(read_version(version, _CHANGE_FIELDS) for version in change_versions),
        ]

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before the given batch.

        If ``near`` is given, rows whose ``cluster_by`` value does not occur in it may be skipped.
        """
        snapshot_df, *change_dfs = self._layers(
            before, lit(True) if near is None else self._near(near)
        )
        return (
            self._overlay(snapshot_df, reduce(DataFrame.union, change_dfs))
            if change_dfs
            else snapshot_df
        )

    def history(self, before: int) -> DataFrame:
        """Return the unmerged snapshot and change rows, with ``_batch`` (0 for the snapshot) and ``_deleted``."""
        snapshot_df, *change_dfs = self._layers(before, lit(True))
        return reduce(
            DataFrame.union,
            change_dfs,
            snapshot_df.selectExpr("*", "0L AS _batch", "false AS _deleted"),
        )

    def is_bulk(self, upserts_df: DataFrame, batch_number: int) -> bool:
        """Return whether a batch is large enough to justify a full table scan."""
        n_rows = upserts_df.count()
        return (
            n_rows > MAX_PUSHED_KEYS
            and n_rows >= BULK_BATCH_RATIO * self.history(batch_number).count()
        )

    def apply(
        self,
        upserts_df: DataFrame,
        batch_number: int,
        deleted_keys: DataFrame | None = None,
        bulk: bool = False,
        full_snapshot: bool = False,
    ) -> None:
        """Publish a batch's changes atomically, unless the batch is already committed.

        With ``full_snapshot``, ``upserts_df`` holds the entire table after the batch and becomes its snapshot.
        """
        if self._changes.versions(self._name, batch_number):
            return
        if full_snapshot:
            self._publish(
                self._snapshots,
                upserts_df.selectExpr(*self._layout[0].names),
                self._check,
                batch_number,
                bulk,
            )
            return
        changes_df = upserts_df.selectExpr(
            *self._layout[0].names, f"{batch_number}L AS _batch", "false AS _deleted"
        )
        if deleted_keys is not None:
            tombstones_df = deleted_keys.selectExpr(
                *self._keys, f"{batch_number}L AS _batch", "true AS _deleted"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if batch_number % COMPACT_EVERY == 0:
            self._publish(
                self._snapshots,
                self._overlay(self.read(batch_number), changes_df),
                self._check,
                batch_number,
            )
        else:
            check = self._check and (
                lambda written_df: self._check(written_df.filter("NOT _deleted"))
            )
            self._publish(self._changes, changes_df, check, batch_number, bulk)
