"""Read the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.runtime import repartition_by_keys
from skuloom.schemas import INPUT_TABLES
from skuloom.sources.filesystem import get_total_bytes

_ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read one input table with its declared schema.

    Set ``spread`` for jobs that are expensive per row. It repartitions a table that is too small to have
    one row group per core, unless it already has multiple files and at least one file per two cores.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.schema(INPUT_TABLES[table_name]).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and len(df.inputFiles()) < max(cores / 2, 2)
        and get_total_bytes(spark, path) < cores * _ROW_GROUP_BYTES
    ):
        return repartition_by_keys(df, df.columns[0])
    return df
