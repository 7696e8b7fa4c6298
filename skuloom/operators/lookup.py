"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skuloom.runtime import materialize_with_metrics, get_task_count

BROADCAST_LIMIT_SETTING = "spark.skuloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Use several salts per task to smooth out uneven hash partitioning.
_SALTS_PER_TASK = 8

# Bloom filter sizing: table bytes per 64-bit filter word, and the broadcast size of one word in bytes.
_BYTES_PER_WORD = 256
_WORD_BYTES = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _size_sql(value: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}) + 16L, 8L)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (n, item) -> n + {_size_sql('item', data_type.elementType)}), 8L)"
    if isinstance(data_type, MapType):
        keys_size = _size_sql(f"map_keys({value})", ArrayType(data_type.keyType))
        return f"{keys_size} + {_size_sql(f'map_values({value})', ArrayType(data_type.valueType))}"
    return "8L"


def _row_size_sql(table: DataFrame) -> str:
    return " + ".join(
        [
            "16L",
            *(_size_sql(f"`{field.name}`", field.dataType) for field in table.schema),
        ]
    )


def _allocate_salts(key_counts: DataFrame) -> DataFrame:
    """Allocate a fixed salt budget to the most frequent keys in proportion to their ``count``.

    The budget bounds both the size of the result and the replication of lookup keys caused by salting.
    """
    budget = _SALTS_PER_TASK * get_task_count(key_counts.sparkSession)
    hot_keys = key_counts.orderBy(desc("count"), "_key").limit(budget).toArrow()
    frequencies = hot_keys["count"].to_numpy()
    n_salts = (
        np.ceil(frequencies * min(1.0, budget / max(frequencies.sum(), 1)))
        .clip(min=1)
        .astype(np.int64)
    )
    return key_counts.sparkSession.createDataFrame(
        pa.table({"_key": hot_keys["_key"], "_n_salts": n_salts})
    )


class Lookup:
    """A materialized lookup table that picks a join strategy from its estimated size.

    The table is broadcast only if it fits within ``spark.skuloom.broadcastLimitBytes``. Otherwise
    the join shuffles, and each hot key is salted across tasks in proportion to its frequency. Hot
    keys are detected by counting the input rows, unless ``frequency`` is given: a SQL expression
    for the number of input rows that will match each lookup row.

    Additional named SQL aggregates are evaluated during materialization and stored in ``stats``.
    """

    def __init__(
        self, table: DataFrame, frequency: str | None = None, **aggregates: str
    ):
        self.table, self.stats = materialize_with_metrics(
            table, n_bytes=f"coalesce(sum({_row_size_sql(table)}), 0L)", **aggregates
        )
        self._frequency = frequency

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast limit."""
        return self.stats["n_bytes"] <= broadcast_limit(self.table.sparkSession)

    def narrowed(self, *columns: str) -> Lookup:
        """Return a copy projected to ``columns``, which must include those referenced by ``frequency``."""
        lookup = copy(self)
        lookup.table = self.table.select(*columns)
        return lookup

    def filtered(self, condition: str) -> Lookup:
        """Return a copy filtered by a SQL condition."""
        lookup = copy(self)
        lookup.table = self.table.filter(condition)
        return lookup

    def by_frequency(self) -> tuple[DataFrame, Lookup]:
        """Split into a broadcast of the highest-``frequency`` rows that fit the limit and a lookup of the rest.

        With heavily skewed keys, such as words, only rows with rare keys then need a shuffle.
        All rows with the same key must have the same frequency.
        """
        level = f"ceil(log2(greatest({self._frequency}, 1)))"
        level_sizes = self.table.groupBy(expr(level)).agg(
            expr(f"sum({_row_size_sql(self.table)})")
        )
        remaining_bytes = broadcast_limit(self.table.sparkSession)
        cutoff = -1
        for level_no, n_bytes in sorted(level_sizes.collect(), reverse=True):
            if (remaining_bytes := remaining_bytes - n_bytes) < 0:
                cutoff = level_no
                break
        return broadcast(self.table.filter(f"{level} > {cutoff}")), self.filtered(
            f"{level} <= {cutoff}"
        )

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return the equivalent of ``df.join(table, keys, how)`` for an inner, left, left semi or left anti join."""
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), how)
        return self.salted_join(df, keys, how)

    def sieve(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``df`` with a Bloom filter of the table's keys. False positives may remain.

        ``key`` must have the same type on both sides. The filter stays within the broadcast limit
        and is skipped if the table itself can be broadcast.
        """
        limit = broadcast_limit(self.table.sparkSession)
        n_words = min(self.stats["n_bytes"] // _BYTES_PER_WORD, limit // _WORD_BYTES)
        if self.is_small or n_words < 1:
            return df
        word_index = f"pmod(shiftright(xxhash64({key}), 18), {n_words})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        bloom_filter = self.table.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
        return df.join(
            broadcast(bloom_filter),
            expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0"),
            "left_semi",
        )

    def salted_join(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the table with a salted sort-merge join, regardless of table size."""
        key_hash = xxhash64(*(col(key).cast("string") for key in keys))
        hashed_df, hashed_table = (
            side.withColumn("_key", key_hash) for side in (df, self.table)
        )
        if self._frequency:
            key_counts = hashed_table.groupBy("_key").agg(
                expr(f"max({self._frequency}) AS count")
            )
        else:
            key_counts = hashed_df.groupBy("_key").count()
        salt_counts = broadcast(_allocate_salts(key_counts))

        # Derive the salt only from row values so a retried task sends each row to the same partition.
        hash_columns = ", ".join(
            f"`{name}`" for name, data_type in df.dtypes if "map<" not in data_type
        )
        original_columns = "* EXCEPT (_key, _n_salts)"
        salted_df = hashed_df.join(salt_counts, "_key", "left").selectExpr(
            original_columns,
            f"if(_n_salts IS NULL, 0, pmod(xxhash64({hash_columns}), _n_salts)) AS _salt",
        )
        replicated_table = hashed_table.join(salt_counts, "_key", "left").selectExpr(
            original_columns,
            "explode(sequence(0L, coalesce(_n_salts, 1) - 1)) AS _salt",
        )
        return salted_df.join(
            replicated_table.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")
