"""Tables partitioned by ``term``, so that a search reads only the rows for its query terms."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, pmod, xxhash64

from skuloom.kernels import parcels
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize_with_metrics, estimate_task_count
from skuloom.sources.point_reads import prefilter_by_keys, point_read_options
from skuloom.sources.warehouse import Version, Warehouse

MIN_PARTITIONS = 16
MAX_PARTITIONS = 4096

# Approximate upper bound on the size of the rows read by a search batch, as a multiple of the table's size on disk.
ENTRY_GROWTH = 16

# Approximate maximum number of rows sorted and written per task.
ROWS_PER_TASK = 1 << 20


def _term_partition(n_partitions: int) -> Column:
    return pmod(xxhash64("term"), n_partitions).cast("int").alias("term_partition")


def _shuffle_in_batches(df: DataFrame) -> DataFrame:
    """Repartition by ``term_partition`` in packed batches. A row-level shuffle would be several times larger."""
    packed_df = df.mapInArrow(
        parcels.pack, "term_partition int, n_rows bigint, parcel binary"
    )
    packed_df, metrics = materialize_with_metrics(
        packed_df, n_rows="coalesce(sum(n_rows), 0L)"
    )
    n_tasks = max(
        math.ceil(metrics["n_rows"] / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    shuffled_df = packed_df.repartitionByRange(
        n_tasks, "term_partition", xxhash64("parcel")
    )
    return shuffled_df.mapInArrow(parcels.unpack, df.schema)


@dataclass(frozen=True)
class TermTable:
    """A table hash-partitioned and sorted by ``term``. ``facts`` holds the metadata recorded at write time."""

    _partitioned: DataFrame
    facts: dict

    @classmethod
    def publish(
        cls,
        warehouse: Warehouse,
        name: str,
        df: DataFrame,
        pack: bool = True,
        **metrics: str,
    ) -> TermTable:
        """Replace a table. ``metrics`` are SQL aggregates computed during the write and stored in ``facts``.

        A partition skewed by a very common term is split across tasks according to its size.
        Input already sorted by term compresses well and does not need ``pack``.
        """
        n_partitions = min(max(estimate_task_count(df), MIN_PARTITIONS), MAX_PARTITIONS)
        observation = Observation()
        aggregates = (
            expr(f"{sql} AS {alias}")
            for alias, sql in {"n_rows": "count(*)", **metrics}.items()
        )
        keyed_df = df.select("*", _term_partition(n_partitions))
        shuffled_df = (
            _shuffle_in_batches(keyed_df)
            if pack
            else keyed_df.hint("rebalance", "term_partition")
        )
        sorted_df = shuffled_df.sortWithinPartitions("term_partition", "term").observe(
            observation, *aggregates
        )
        staged = warehouse.draft(
            name,
            sorted_df,
            partition_by=["term_partition"],
            options=point_read_options("term"),
        )
        metadata = {"n_partitions": n_partitions, **observation.get}
        return cls(staged.publish(**metadata), metadata)

    @classmethod
    def load(cls, warehouse: Warehouse, version: Version) -> TermTable:
        """Load a version written by ``publish``."""
        return cls(warehouse.load(version), warehouse.facts(version))

    @property
    def rows(self) -> DataFrame:
        """All rows, without the partition column."""
        return self._partitioned.drop("term_partition")

    def of_terms(self, terms_df: DataFrame) -> DataFrame:
        """Return the rows matching the given ``term`` values.

        The broadcast join enables dynamic partition pruning. A set of terms too large to
        broadcast would hit every partition anyway.
        """
        # Terms are never empty, but dynamic partition pruning requires a filter on this side of the join.
        lookup = Lookup(
            terms_df.select(
                "term", _term_partition(self.facts["n_partitions"])
            ).distinct()
        ).filtered("term != ''")
        prefiltered_df = prefilter_by_keys(
            self._partitioned, lookup.table.select("term")
        )
        return lookup.join_to(
            prefiltered_df, ["term_partition", "term"], "left_semi"
        ).drop("term_partition")
