"""Best-fit packing of token ids into a bounded number of open windows."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext

from skuloom.llm.kernels.texts import Batches, slice_batches

ID_BYTES = 4

# A sequence id encodes the task's partition id, a flag for merged leftovers, and a counter.
TASK_SHIFT = 36
_MERGED_FLAG = 1 << TASK_SHIFT - 1

_SLICE_BYTES = 4 << 20
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, packed as bytes."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, end: int) -> Piece:
        """Return the slice of this piece from token ``start`` up to ``end``."""
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, len(ids) // ID_BYTES, ids
        )


@dataclass
class Window:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.room -= piece.length


class SequencePacker:
    """Best-fit packer that keeps at most ``max_open`` windows, sorted by ascending remaining capacity."""

    def __init__(self, capacity: int, max_open: int, max_padding: int):
        self._capacity = capacity
        self._max_open = max_open
        self._max_padding = max_padding
        self.open: list[Window] = []

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        """Pack documents in input order, yielding each window as it is closed."""
        for document in documents:
            aligned_length = document.length - document.length % self._capacity
            for start in range(0, aligned_length, self._capacity):
                yield Window(0, [document.part(start, start + self._capacity)])
            if aligned_length < document.length:
                yield from self._place(document.part(aligned_length, document.length))

    def _place(self, piece: Piece) -> Iterator[Window]:
        sort_key = attrgetter("room")
        if len(self.open) == self._max_open and self.open[-1].room < piece.length:
            fullest = self.open.pop(0)
            if (remaining := fullest.room) > self._max_padding:
                fullest.add(piece.part(0, remaining))
                piece = piece.part(remaining, piece.length)
            yield fullest

        best_fit_index = bisect_left(self.open, piece.length, key=sort_key)
        window = (
            self.open.pop(best_fit_index)
            if best_fit_index < len(self.open)
            else Window(self._capacity)
        )
        window.add(piece)
        if window.room:
            insort(self.open, window, key=sort_key)
        else:
            yield window


def _windows_to_batch(
    windows: list[Window], sequence_ids: Iterator[int], leftover: bool
) -> pa.RecordBatch:
    def iter_piece_rows(window: Window) -> Iterator[tuple]:
        offset = 0
        for piece in window.pieces:
            yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset
            offset += piece.length

    return pa.record_batch(
        {
            "sequence_id": pa.array(islice(sequence_ids, len(windows)), pa.int64()),
            "pieces": pa.array(
                [list(iter_piece_rows(window)) for window in windows],
                pa.list_(_PIECE_TYPE),
            ),
            "token_ids": pa.array(
                [b"".join(piece.ids for piece in window.pieces) for window in windows],
                pa.binary(),
            ),
            "leftover": pa.repeat(leftover, len(windows)),
        }
    )


def _encode_documents(
    batch: pa.RecordBatch, encoder: Broadcast, end_id: int
) -> Iterator[Piece]:
    ids, offsets = encoder.value.ids(batch["text"])
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    for doc_id, start, end in zip(
        batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
    ):
        yield Piece(
            doc_id,
            end - start + 1,
            0,
            end - start + 1,
            ids[start:end].tobytes() + eos_bytes,
        )


def pack_partition(
    batches: Batches,
    encoder: Broadcast,
    end_id: int,
    capacity: int,
    max_open: int,
    max_padding: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack a partition in one pass, flagging windows still open at the end as ``leftover``."""
    packer = SequencePacker(capacity, max_open, max_padding)
    sequence_ids = count(TaskContext.get().partitionId() << TASK_SHIFT)
    for batch in slice_batches(batches, _SLICE_BYTES):
        yield _windows_to_batch(
            list(packer.pack(_encode_documents(batch, encoder, end_id))),
            sequence_ids,
            leftover=False,
        )
    yield _windows_to_batch(packer.open, sequence_ids, leftover=True)


def _unpack_sequences(sequences: pa.Table) -> Iterator[Piece]:
    for piece_rows, ids in zip(
        sequences["pieces"].to_pylist(), sequences["token_ids"].to_pylist()
    ):
        for row in piece_rows:
            byte_offset = row.pop("offset") * ID_BYTES
            yield Piece(
                **row, ids=ids[byte_offset : byte_offset + row["length"] * ID_BYTES]
            )


def merge_leftovers(leftovers: pa.Table, capacity: int, max_padding: int) -> pa.Table:
    """Repack several tasks' leftover windows using best-fit decreasing, then split pieces to fill remaining gaps."""
    leftovers = leftovers.sort_by("sequence_id")
    pieces = sorted(
        _unpack_sequences(leftovers), key=attrgetter("length"), reverse=True
    )
    packer = SequencePacker(capacity, len(pieces), max_padding)
    gap_filler = SequencePacker(capacity, 1, max_padding)

    windows = list(packer.pack(pieces))
    for window in packer.open:
        windows += (
            [window] if window.room <= max_padding else gap_filler.pack(window.pieces)
        )
    first_task = leftovers["sequence_id"][0].as_py() >> TASK_SHIFT
    return pa.table(
        _windows_to_batch(
            windows + gap_filler.open,
            count(first_task << TASK_SHIFT | _MERGED_FLAG),
            leftover=False,
        )
    )
