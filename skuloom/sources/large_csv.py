"""Split very large CSV files into smaller ones that can be parsed in parallel.

A quoted field may contain newlines, so a task that starts mid-file cannot tell where a record
begins. Each chunk is therefore scanned twice, assuming it starts outside and then inside quotes.
A window over the scan summaries determines which assumption is correct, and a record that crosses
a chunk boundary is assigned to the chunk in which it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from skuloom.kernels import csv_pieces
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize

_CHUNK_WINDOW = "PARTITION BY file_id ORDER BY piece"
_OVER_PRECEDING_CHUNKS = (
    f"OVER ({_CHUNK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_CHUNK_KEY = ["file_id", "piece"]


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Select each chunk's correct scan summary (``reading``) and count the records that start before it.

    ``owner`` is the earlier chunk in which this chunk's leading partial record starts.
    """
    # A chunk resets the quote state if both scans end in the same state; otherwise it preserves or flips it.
    resets_state = "from_outside.ends_quoted = from_quoted.ends_quoted"
    flips_state = "int(from_outside.ends_quoted AND NOT from_quoted.ends_quoted)"
    last_reset = f"last(if({resets_state}, int(from_outside.ends_quoted) + flips_before, NULL), true) {_OVER_PRECEDING_CHUNKS}"
    return (
        chunks.selectExpr(
            "*",
            f"coalesce(sum({flips_state}) {_OVER_PRECEDING_CHUNKS}, 0) AS flips_before",
        )
        .selectExpr(
            "*", f"(coalesce({last_reset}, 0) + flips_before) % 2 = 1 AS starts_quoted"
        )
        .selectExpr(
            *_CHUNK_KEY,
            "is_text",
            "if(starts_quoted, from_quoted, from_outside) AS reading",
        )
        .selectExpr(
            *_CHUNK_KEY,
            "reading",
            f"coalesce(sum(reading.n_records) {_OVER_PRECEDING_CHUNKS}, 0) AS begun_before",
            f"max(if(reading.n_records > 0, piece, NULL)) {_OVER_PRECEDING_CHUNKS} AS owner",
            "min(if(is_text, NULL, piece)) OVER (PARTITION BY file_id) AS damaged_piece",
        )
    )


def split_into_files(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Group the ``(file_id, path, split_start, line)`` rows of a text scan into self-contained CSV files.

    Each output row has ``file_id``, ``path``, ``content`` starting with the header, and the record offset
    ``records_before``. If a file is not valid UTF-8, only its first invalid chunk is returned.
    """
    raw_chunks = lines.mapInArrow(
        lambda batches: csv_pieces.build_chunks(batches, chunk_bytes),
        from_arrow_schema(csv_pieces.CHUNK_SCHEMA),
    )
    chunks = materialize(
        raw_chunks.selectExpr("*", "is_valid_utf8(CAST(content AS string)) AS is_text")
    )
    resolved = Lookup(_resolve_chunk_boundaries(chunks), frequency="1").join_to(
        chunks, _CHUNK_KEY
    )

    fragments = resolved.where("reading.lead > 0").selectExpr(
        *_CHUNK_KEY, "owner", "string(left(content, reading.lead)) AS text"
    )
    ordered_concat = expr(
        "binary(array_join(sort_array(collect_list(struct(piece, text))).text, '')) AS ending"
    )
    suffixes = Lookup(
        fragments.groupBy("file_id", "owner")
        .agg(ordered_concat)
        .withColumnRenamed("owner", "piece"),
        frequency="1",
    )
    header_chunks = resolved.where("begun_before = 0 AND reading.n_records > 0")
    headers = Lookup(header_chunks.selectExpr("file_id", "first_record AS header"))

    content_expr = "concat(if(begun_before = 0, X'', header), substring(content, reading.lead + 1), coalesce(ending, X''))"
    output_chunks = resolved.where(
        "coalesce(piece = damaged_piece, reading.n_records > 0)"
    )
    return headers.join_to(
        suffixes.join_to(output_chunks, _CHUNK_KEY, "left"), ["file_id"], "left"
    ).selectExpr(
        "file_id",
        "path",
        f"if(is_text, {content_expr}, content) AS content",
        "greatest(begun_before - 1, 0) AS records_before",
    )
