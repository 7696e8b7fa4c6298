"""Read and write directories of WARC files.

Spark lists the files and tasks stream them through PyArrow, so the directory must be on storage
that both can access: a shared mount, HDFS, S3 or GCS. Scanning never loads an entire file or record
into memory.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from skuloom.llm.kernels.warc_files import SEGMENT_SCHEMA, scan_files, write_files
from skuloom.runtime import materialize
from skuloom.sources.filesystem import make_folder, qualify_path


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 1 << 30,
    compressed: bool = True,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` in a new directory and return ``(file, n_records, n_bytes)``.

    Each row becomes a resource record with a block digest, in its own gzip member if ``compressed``.
    A null page is written as an empty record, and a null URL as ``about:blank``.
    There is no shuffle: each task sorts its partition and rolls over to a new file after
    ``file_bytes`` of content. Task retries therefore write the same files and are idempotent.
    """
    records = pages.selectExpr(
        "page_id", "make_valid_utf8(url) AS url", "binary(html) AS text"
    )
    make_folder(pages.sparkSession, folder)
    write_partition = partial(
        write_files,
        folder=qualify_path(pages.sparkSession, folder),
        date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
        compressed=compressed,
    )
    sorted_records = records.sortWithinPartitions(*records.columns)
    return materialize(
        sorted_records.mapInArrow(
            write_partition, "file string, n_records bigint, n_bytes bigint"
        )
    )


def scan_warc(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Scan replica directories into ``(replica, file, offset, length, digest, record_id, target_uri, sound)``.

    The rows cover each ``.warc`` or ``.warc.gz`` file without gaps or overlaps; ``file`` is relative
    to its directory. A row is either a record or an unreadable byte range up to the next record,
    which has no ID or URI. ``digest`` is the SHA-256 of the stored bytes. ``sound`` is true for
    records with a valid gzip checksum and block digest. Header count and length are unlimited.
    Empty files produce no rows.

    A gzip member with multiple records, as in a file compressed as a whole, produces a row without
    an ID, which is ``sound`` if the entire member is valid. Additional rows with the same ``offset``
    cover its decompressed content. Only these have an ``inner_offset``, and they are flagged
    ``in_damaged_member`` if the member is truncated or fails its checksum.
    """

    def list_replica_files(replica: str, folder: str) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        relative_path = substr("path", lit(len(qualify_path(spark, folder)) + 2))
        return reader.load(folder).select(
            lit(replica).alias("replica"), relative_path.alias("file"), "path"
        )

    files = reduce(
        DataFrame.union,
        (list_replica_files(replica, folder) for replica, folder in replicas.items()),
    )
    return files.mapInArrow(scan_files, from_arrow_schema(SEGMENT_SCHEMA))
