"""Parse CSV files whose headers vary from file to file."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "record_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "ragged": pa.bool_(),
        "path": pa.string(),
        "refusal": pa.string(),
    }
)
_BATCH_ROWS = 10_000


class InvalidFeedFileError(Exception):
    """Raised when a file cannot be parsed as a feed. The message gives the reason."""


def _parse_records(
    content: bytes, columns: Sequence[str]
) -> Iterator[tuple[list[str | None], bool]]:
    """Yield each record's fields in ``columns`` order, and whether its field count differs from the header's.

    ``InvalidFeedFileError`` is only ever raised before the first record is yielded.
    """
    try:
        rows = filter(
            None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        )
    except UnicodeDecodeError as error:
        raise InvalidFeedFileError(f"not UTF-8: {error}") from error
    header = next(rows, None)
    if header is None:
        raise InvalidFeedFileError("empty file")
    index_by_name = {name: i for i, name in enumerate(header)}
    if missing := [name for name in columns if name not in index_by_name]:
        raise InvalidFeedFileError(f"header lacks {', '.join(missing)}")
    column_indices = [index_by_name[name] for name in columns]
    for row in rows:
        yield [row[i] if i < len(row) else None for i in column_indices], len(
            row
        ) != len(header)


def _rows(batches: Iterable[pa.RecordBatch], columns: Sequence[str]) -> Iterator[tuple]:
    for batch in batches:
        for file in batch.to_pylist():
            try:
                for record_no, (cells, is_ragged) in enumerate(
                    _parse_records(file["content"] or b"", columns), 1
                ):
                    yield file["file_id"], file[
                        "records_before"
                    ] + record_no, cells, is_ragged, file["path"], None
            except InvalidFeedFileError as error:
                yield file["file_id"], None, None, None, file["path"], str(error)


def parse_files(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per CSV record. A rejected file produces a single row with the rejection reason."""
    csv.field_size_limit(2**31 - 1)
    rows = _rows(batches, columns)
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=RECORD_SCHEMA
        )
