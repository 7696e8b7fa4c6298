"""Checkpointing, scratch storage and parallelism helpers designed to tolerate executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from skuloom.sources.filesystem import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Approximate size multiplier when compressed text is exploded to one row per word.
WORD_ROWS_GROWTH = 32


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skuloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and supports pruning and pushdown."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(
    df: DataFrame, label: str, reader_session: SparkSession
) -> Iterator[DataFrame]:
    """Stage ``df`` in a scratch directory for another session to read, and delete the directory on exit."""
    path = new_scratch_path(reader_session, label)
    df.write.parquet(path, compression="zstd")
    try:
        yield reader_session.read.schema(df.schema).parquet(path)
    finally:
        fs, hadoop_path = resolve_path(reader_session, path)
        fs.delete(hadoop_path, True)


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return materialize(observed_df), observation.get


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_task_count(df: DataFrame, growth: int = 1) -> int:
    """Estimate a task count from the source file size times ``growth``, with ``get_task_count`` as the minimum."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [
        leaf.relation()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    n_bytes = sum(
        source.sizeInBytes()
        for source in sources
        if source.getClass().getSimpleName() == "HadoopFsRelation"
    )
    bytes_per_task = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(get_task_count(df.sparkSession), growth * n_bytes // bytes_per_task)


def repartition_by_keys(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Hash-partition across all cores before a step that multiplies rows or is expensive per row."""
    return df.repartition(estimate_task_count(df, growth), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
