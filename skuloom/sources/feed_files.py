"""Read supplier price lists from CSV files.

Spark's CSV reader assumes one header for all files and cannot distinguish missing fields from empty
ones. Price lists reorder, add and omit columns, so each file is parsed with its own header instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from skuloom.kernels import csv_records
from skuloom.sources.filesystem import get_listed_files
from skuloom.sources.large_csv import split_into_files

# Required price list headers, mapped to their feed columns.
HEADER_COLUMNS = {
    "nazwa": "name",
    "nr_katalogowy": "sku",
    "producent": "manufacturer",
    "kategoria": "category_raw",
    "opakowanie": "pack_raw",
    "cena": "price_raw",
    "atrybuty_dodatkowe": "attributes",
}

# Files larger than WHOLE_FILE_BYTES are read in parallel, in chunks of CHUNK_BYTES.
WHOLE_FILE_BYTES = 64 << 20
CHUNK_BYTES = 16 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_FILES = "*.[cC][sS][vV]"


def _file_id_from_path() -> Column:
    return regexp_extract("path", r"(?i)/(-?[0-9]+)\.csv$", 1).try_cast("bigint")


def _select_with_file_id(scan: DataFrame, *exprs: str) -> DataFrame:
    """Select ``file_id`` and ``path`` from a file scan, followed by the given SQL expressions."""
    # A hash of the path breaks ties between files modified in the same millisecond.
    mtime_id = expr(
        "shiftleft(unix_millis(modified), 20) + pmod(xxhash64(path), 1048576)"
    )
    files = scan.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified",
        *exprs,
    )
    return files.select(
        coalesce(_file_id_from_path(), mtime_id).alias("file_id"), "*"
    ).drop("modified")


def find_empty_feed_files(
    listed_files: DataFrame, scanned_files: DataFrame
) -> DataFrame:
    """Return placeholder rows for zero-byte files, which Spark lists but omits from the scan output."""
    name_expr = "substring_index(path, '/', -1) AS name"
    empty_files = listed_files.selectExpr("path", name_expr).join(
        scanned_files.selectExpr(name_expr), "name", "left_anti"
    )
    return empty_files.select(_file_id_from_path().alias("file_id"), "path").selectExpr(
        "*", "binary('') AS content", "0L AS records_before"
    )


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as ``(file_id, path, content, records_before)``, splitting large ones across rows.

    ``file_id`` gives the arrival order. It is the number in a file name like ``17.csv``, or otherwise
    a value that increases with modification time. Ties, such as ``7.csv`` and ``007.csv``, are
    broken by file name.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=_CSV_FILES)
    is_large = f"_metadata.file_size > {WHOLE_FILE_BYTES}"
    contents = _select_with_file_id(
        files.where(f"NOT {is_large}"), "content", "0L AS records_before"
    )
    if not files.where(is_large).isEmpty():
        text_scan = spark.read.text(
            folder, lineSep="\n", pathGlobFilter=_CSV_FILES
        ).where(is_large)
        lines = _select_with_file_id(
            text_scan,
            "_metadata.file_block_start AS split_start",
            "binary(value) AS line",
        )
        contents = contents.unionByName(split_into_files(lines, CHUNK_BYTES))
    return contents.unionByName(
        find_empty_feed_files(
            get_listed_files(files), files.selectExpr("_metadata.file_path AS path")
        )
    )


def watch_feed_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream incoming CSV files with the schema of ``read_feed_folder``, without splitting large files."""
    options = {
        "pathGlobFilter": _CSV_FILES,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    files = spark.readStream.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    return _select_with_file_id(files, "content", "0L AS records_before")


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Parse the output of ``read_feed_folder`` or ``watch_feed_folder`` into records and file rejections."""
    headers = list(HEADER_COLUMNS)
    return files.mapInArrow(
        lambda batches: csv_records.parse_files(batches, headers),
        from_arrow_schema(csv_records.RECORD_SCHEMA),
    )


def get_feed_records(parsed: DataFrame) -> DataFrame:
    """Return the records of accepted files, with fields untrimmed and empty strings converted to null.

    ``file_id``, ``file_name`` and ``record_no`` form a composite key that also defines the feed order.
    """
    file_name_expr = "substring_index(path, '/', -1) AS file_name"
    field_exprs = [
        f"nullif(cells[{i}], '') AS {column}"
        for i, column in enumerate(HEADER_COLUMNS.values())
    ]
    return parsed.where("refusal IS NULL").selectExpr(
        "file_id", file_name_expr, "record_no", *field_exprs, "ragged"
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that are not valid price lists, with their rejection reasons."""
    return (
        parsed.where("refusal IS NOT NULL")
        .selectExpr("file_id", "path", "refusal AS reason")
        .distinct()
    )
