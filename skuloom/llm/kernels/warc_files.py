"""Streaming writer and scanner for WARC files (ISO 28500), built on PyArrow file systems."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby, islice
from operator import itemgetter
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from skuloom.llm.kernels.texts import Batches, slice_batches

_VERSION_LINE = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_RECORD_END = b"\r\n\r\n"
_REQUIRED_FIELDS = (
    b"warc-record-id",
    b"warc-target-uri",
    b"warc-block-digest",
    b"content-length",
)

_READ_BYTES = 1 << 13
_BUFFER_BYTES = 4 << 20
_BATCH_ROWS = 4096

SEGMENT_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "inner_offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "sound": pa.bool_(),
        "in_damaged_member": pa.bool_(),
    }
)


class Record(NamedTuple):
    """Metadata parsed from a segment. ``sound`` is true if it passes its own checksum validation."""

    record_id: str | None = None
    target_uri: str | None = None
    sound: bool = False


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _build_resource_record(
    page_id: int | None, url: str | None, block: bytes, date: str
) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_END


def _assign_file_numbers(
    batches: Batches, file_bytes: int
) -> Iterator[tuple[int, dict]]:
    content_bytes = 0
    for page in (
        page for batch in slice_batches(batches) for page in batch.to_pylist()
    ):
        yield content_bytes // file_bytes, page
        content_bytes += len(page["text"] or b"")


def write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, compressed: bool
) -> Iterator[pa.RecordBatch]:
    """Write a task's ``(page_id, url, text)`` rows to WARC files, each under a temporary name until complete."""
    filesystem, root = locate(folder)
    for file_number, file_pages in groupby(
        _assign_file_numbers(batches, file_bytes), itemgetter(0)
    ):
        name = (
            f"pages-{TaskContext.get().partitionId():05d}-{file_number:05d}.warc"
            + ".gz" * compressed
        )
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for _, page in file_pages:
                record = _build_resource_record(
                    page["page_id"], page["url"], page["text"] or b"", date
                )
                file.write(
                    zlib.compress(record, 1, _GZIP_WBITS) if compressed else record
                )
                n_records += 1
            n_bytes = file.tell()
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _decompress_until_error(decompressor, chunk: bytes) -> bytes:
    """Decompress a corrupt chunk byte by byte and return the output produced before the first error."""
    parts = []
    with suppress(zlib.error):
        for i in range(len(chunk)):
            parts.append(decompressor.decompress(chunk[i : i + 1]))
    return b"".join(parts)


class _GzipMemberReader(io.RawIOBase):
    """Seekable reader over the recoverable decompressed content of the gzip member at an offset.

    Only one block is kept in memory. Seeking backward resumes from the nearest earlier checkpoint.
    """

    def __init__(self, file: io.BufferedReader, offset: int):
        self._file, self._position = file, 0
        self._noted = [(0, offset, zlib.decompressobj(_GZIP_WBITS))]
        self._resume()

    def _resume(self) -> None:
        checkpoint_index = (
            bisect_right(self._noted, self._position, key=itemgetter(0)) - 1
        )
        (self._start, self._offset, self._inflater), self._block = (
            self._noted[checkpoint_index],
            b"",
        )

    def _advance(self) -> bool:
        """Decompress the next block, or return ``False`` if there is none."""
        previous_inflater = self._inflater
        if previous_inflater is None or previous_inflater.eof:
            return False
        self._start += len(self._block)
        if self._start >= self._noted[-1][0] + _BUFFER_BYTES:
            self._noted.append((self._start, self._offset, previous_inflater))
        self._file.seek(self._offset)
        chunk = self._file.read(_READ_BYTES)
        inflater = previous_inflater.copy()
        try:
            self._block, self._inflater = inflater.decompress(chunk), (
                inflater if chunk else None
            )
            self._offset += len(chunk) - len(inflater.unused_data)
        except zlib.error:
            self._block, self._inflater = (
                _decompress_until_error(previous_inflater.copy(), chunk),
                None,
            )
        return True

    def extent(self) -> tuple[int, int | None]:
        """Return the decompressed size and the member's end offset (``None`` if truncated or corrupt)."""
        while self._advance():
            pass
        return self._start + len(self._block), self._offset if self._inflater else None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            position + {io.SEEK_SET: 0, io.SEEK_CUR: self._position}[whence]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position < self._start:
            self._resume()
        n_read = 0
        while n_read < len(buffer):
            block_offset = self._position + n_read - self._start
            chunk = self._block[block_offset : block_offset + len(buffer) - n_read]
            if not chunk and not self._advance():
                break
            buffer[n_read : n_read + len(chunk)] = chunk
            n_read += len(chunk)
        self._position += n_read
        return n_read


def _hash_next(
    stream: io.BufferedReader, n_bytes: int, algorithm: str = "sha256"
) -> bytes:
    digest = hashlib.new(algorithm)
    while n_bytes > 0 and (chunk := stream.read(min(n_bytes, _BUFFER_BYTES))):
        digest.update(chunk)
        n_bytes -= len(chunk)
    return digest.digest()


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    """Parse headers up to the blank line. Read required fields in full; skip others in chunks to bound memory."""
    headers, name = {}, b""
    while (line := stream.readline(_READ_BYTES)).strip():
        if line.startswith((b" ", b"\t")):
            value = headers.get(name, b"") + b" " + line.lstrip()
        else:
            name, colon, value = line.partition(b":")
            if not colon:
                raise ValueError("A header line is no field.")
            name = name.lower()
        if name in _REQUIRED_FIELDS:
            headers[name] = (
                value if line.endswith(b"\n") else value + stream.readline()
            ).strip()
        else:
            while line and not line.endswith(b"\n"):
                line = stream.readline(_READ_BYTES)
    return {
        name.decode(): value.decode(errors="replace") for name, value in headers.items()
    }


def _read_record(stream: io.BufferedReader) -> Record:
    """Consume one record and return its metadata. Raise ``ValueError`` if none starts at the current position."""
    if not stream.readline(_READ_BYTES).startswith(_VERSION_LINE):
        raise ValueError("The version line is missing.")
    headers = _read_headers(stream)

    algorithm, _, expected = (
        headers.get("warc-block-digest", "").lower().rstrip("=").partition(":")
    )
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    actual = _hash_next(
        stream,
        int(headers.get("content-length", "")),
        algorithm if is_supported else "sha256",
    )
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError("The record does not end where its length says.")
    is_valid = (
        not is_supported
        or expected == actual.hex()
        or expected == base64.b32encode(actual).decode().lower().rstrip("=")
    )
    return Record(
        headers.get("warc-record-id"), headers.get("warc-target-uri"), is_valid
    )


def _record_at(stream: io.BufferedReader, offset: int) -> Record | None:
    """Return the record at ``offset`` and leave the stream at its end, or return ``None`` if parsing fails."""
    stream.seek(offset)
    try:
        return _read_record(stream)
    except ValueError:
        return None


def _find_next_start(
    stream: io.BufferedReader, offset: int, size: int, magic: bytes, is_start: Callable
) -> int:
    """Return the first position from ``offset`` that matches ``magic`` and passes ``is_start``, or ``size`` if none."""
    while offset < size:
        stream.seek(offset)
        if (match_index := stream.read(_READ_BYTES + len(magic)).find(magic)) < 0:
            offset += _READ_BYTES
        elif is_start(stream, offset + match_index):
            return offset + match_index
        else:
            offset += match_index + 1
    return size


class _GzipMember(NamedTuple):
    """Gzip member metadata. ``shared`` means a record follows the first; ``end`` is ``None`` if unreadable."""

    first: Record | None
    shared: bool
    content_size: int
    end: int | None


def _member_at(file: io.BufferedReader, offset: int) -> _GzipMember:
    content = io.BufferedReader(reader := _GzipMemberReader(file, offset))
    first_record = _record_at(content, 0)
    search_start, (size, end) = content.tell() if first_record else 1, reader.extent()
    has_more_records = (
        _find_next_start(content, search_start, size, _VERSION_LINE, _record_at) < size
    )
    return _GzipMember(
        first_record,
        has_more_records,
        size,
        end if first_record or has_more_records else None,
    )


def _build_segment(
    stream: io.BufferedReader, offset: int, end: int, record: Record | None
) -> dict:
    stream.seek(offset)
    location = {"offset": offset, "length": end - offset, "in_damaged_member": False}
    return (
        location
        | {"digest": _hash_next(stream, end - offset)}
        | (record or Record())._asdict()
    )


def _scan_plain_segments(stream: io.BufferedReader, size: int) -> Iterator[dict]:
    """Yield a segment for each record or unparsable byte range, covering every byte of the stream."""
    offset = 0
    while offset < size:
        record = _record_at(stream, offset)
        end = (
            stream.tell()
            if record
            else _find_next_start(stream, offset + 1, size, _VERSION_LINE, _record_at)
        )
        yield _build_segment(stream, offset, end, record)
        offset = end


def _scan_gzip_segments(file: io.BufferedReader, size: int) -> Iterator[dict]:
    """Yield a segment for each gzip member or unreadable byte range, covering every byte of the file.

    A multi-record member is not a record itself, and is emitted after the segments it contains.
    """
    offset = 0
    while offset < size:
        member = _member_at(file, offset)
        end = member.end or _find_next_start(
            file, offset + 1, size, _GZIP_MAGIC, lambda *args: _member_at(*args).end
        )
        record = member.first if member.end else None
        if member.shared:
            content = io.BufferedReader(_GzipMemberReader(file, offset), _BUFFER_BYTES)
            is_valid = bool(member.end)
            for inner in _scan_plain_segments(content, member.content_size):
                is_valid &= inner["sound"]
                yield inner | {
                    "offset": offset,
                    "inner_offset": inner["offset"],
                    "in_damaged_member": not member.end,
                }
            record = Record(sound=is_valid)
        yield _build_segment(file, offset, end, record)
        offset = end


def _scan_segments(path: str) -> Iterator[dict]:
    filesystem, resolved_path = locate(path)
    with filesystem.open_input_file(resolved_path) as source:
        scan = _scan_gzip_segments if path.endswith(".gz") else _scan_plain_segments
        yield from scan(io.BufferedReader(source, _BUFFER_BYTES), source.size())


def scan_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Scan each ``(replica, file, path)`` entry and yield its segments as ``SEGMENT_SCHEMA`` batches."""
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        segments = _scan_segments(entry["path"])
        while rows := [entry | segment for segment in islice(segments, _BATCH_ROWS)]:
            yield pa.RecordBatch.from_pylist(rows, SEGMENT_SCHEMA)
