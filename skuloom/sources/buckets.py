"""Read and write directories as bucketed tables to avoid shuffles in joins on the bucket key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skuloom.sources.filesystem import qualify_path


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a named table, and dropping an external table keeps its files.
    """
    table_name = f"spark_catalog.default.skuloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """A layout of ``count`` hash buckets on the ``key`` column, with each file sorted by that column."""

    key: str
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a new directory. Call ``arrange`` first, as each task writes one file per bucket it holds."""
        location = qualify_path(df.sparkSession, path)
        with _temporary_table(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, self.key).sortBy(self.key)
            writer.saveAsTable(table_name, "parquet", path=location, compression="zstd")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory created by ``write`` in any session."""
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        bucket_ddl = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_ddl} LOCATION '{location}'"
            )
            return spark.table(table_name)
