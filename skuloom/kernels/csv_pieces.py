"""Detect record boundaries in chunks of lines that may start in the middle of a CSV file."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa

# Result of scanning a chunk from a given quote state: the number of leading bytes that continue an
# earlier chunk's record, the number of records that start in it, and whether it ends inside a quoted field.
_SCAN_RESULT_TYPE = pa.struct(
    {"lead": pa.int32(), "n_records": pa.int64(), "ends_quoted": pa.bool_()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "path": pa.string(),
        "piece": pa.int64(),
        "content": pa.binary(),
        "first_record": pa.binary(),
        "from_outside": _SCAN_RESULT_TYPE,
        "from_quoted": _SCAN_RESULT_TYPE,
    }
)

_CELL = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_RECORD = re.compile(rb"[\r\n]*+(?:%b,)*+%b[\r\n]" % (_CELL, _CELL))


def _scan_chunk(content: bytes, in_quotes: bool) -> dict:
    text = b'"' * in_quotes + content
    ends = [0]
    while record := _RECORD.match(text, ends[-1]):
        ends.append(record.end())
    ends_quoted = bool(text[ends[-1] :].strip(b"\r\n"))
    ends += [len(text)] * ends_quoted
    return {
        "lead": ends[1] - 1 if in_quotes else 0,
        "n_records": len(ends) - 1 - in_quotes,
        "ends_quoted": ends_quoted,
    }


def _join_lines(lines: Iterable[bytes], chunk_size: int) -> Iterator[bytes]:
    buffer = bytearray()
    for line in lines:
        buffer += line + b"\n"
        if len(buffer) >= chunk_size:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def build_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate ``(file_id, path, split_start, line)`` rows into chunks of about ``chunk_size`` bytes.

    ``piece`` increases monotonically within a file. Whether a chunk starts inside a quoted field is
    unknown at this point, so it is scanned from both quote states.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file_id, path, split_start), lines in groupby(rows, key=lambda row: row[:3]):
        for chunk_idx, content in enumerate(
            _join_lines((row[3] for row in lines), chunk_size)
        ):
            first_record = _RECORD.match(content)
            values = (
                file_id,
                path,
                split_start + chunk_idx,
                content,
                first_record[0] if first_record else b"",
            )
            scan_results = _scan_chunk(content, False), _scan_chunk(content, True)
            yield pa.record_batch(
                [[value] for value in (*values, *scan_results)], schema=CHUNK_SCHEMA
            )
