"""Corpus table readers and helpers for joining results back to their source documents."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, lpad, struct, xxhash64
from pyspark.sql.types import StructType

from skuloom.llm.kernels.texts import deflate
from skuloom.operators.lookup import Lookup
from skuloom.runtime import repartition_by_keys
from skuloom.sources.filesystem import get_total_bytes

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
UNDETERMINED_LANGUAGE = "und"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20

_ROW_GROUP_BYTES = 128 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    By default a batch of documents takes up to 64 MB. Each task holds several off-heap copies of it,
    in the JVM and in its Python worker, and both retain that memory for later stages.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(TEXT_BATCH_BYTES))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so that it uses all cores instead of one."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_small = (
        get_total_bytes(spark, f"{data_dir}/documents.parquet") < _ROW_GROUP_BYTES
    )
    return (
        repartition_by_keys(documents, "doc_id")
        if is_small and len(documents.inputFiles()) == 1
        else documents
    )


def row_key(*content_cols: Column | str) -> Column:
    """Build a non-null join ``key`` whose content hash distinguishes rows with a null or duplicate ``doc_id``."""
    return (
        struct(expr(DOC_ID), xxhash64(*content_cols).alias("digest"))
        .cast(KEY_TYPE)
        .alias("key")
    )


def join_results(
    documents: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join ``results``, which must be unique by ``key``, to the documents nested in a ``row`` struct.

    Nesting prevents name collisions between the caller's columns and internal ones.
    """
    return Lookup(results, frequency="1").join_to(
        documents.select(struct("*").alias("row"), key), ["key"], how
    )


def exclude_by_key(documents: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded``, using an anti join."""
    return join_results(
        documents, key, excluded.select("key").distinct(), "left_anti"
    ).select("row.*")


def compress_text(df: DataFrame) -> DataFrame:
    """Compress ``text`` before a shuffle; tasks decompress it with ``kernels.texts.inflate``."""
    schema = StructType(
        [
            *df.drop("text").schema,
            *StructType.fromDDL("n_bytes bigint, deflated binary"),
        ]
    )
    return df.withColumn("text", col("text").cast("binary")).mapInArrow(deflate, schema)


class _CloudpickleWrapper:
    """Serializes a broadcast value with cloudpickle instead of plain pickle, as Spark does for closures."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value together with its kernel classes, so that executors need not have them installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")
