"""Exact text deduplication using radix tries whose terminal nodes track the minimum id of each text."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from skuloom.llm.kernels.texts import Batches, slice_batches

TRIE_BYTES = 16 << 20
_ROW_BYTES = 256


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


class _Node:
    """A trie node with its incoming edge label. ``rows`` holds ``(row index, id)`` for each text ending here."""

    __slots__ = ("label", "children", "rows", "min_id")

    def __init__(self, label: bytes):
        self.label = label
        self.children = {}
        self.rows = []
        self.min_id = None


class RadixTrie:
    """A set of texts that stores each shared prefix once."""

    def __init__(self):
        self._root = _Node(b"")

    def _terminal(self, text: bytes) -> _Node:
        node, depth = self._root, 0
        while depth < len(text):
            child = node.children.get(text[depth])
            if child is None:
                child = node.children[text[depth]] = _Node(text[depth:])
            elif not text.startswith(child.label, depth):
                prefix_length = common_prefix_length(
                    child.label, text[depth : depth + len(child.label)]
                )
                split_node = node.children[text[depth]] = _Node(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]], child = child, split_node
            node, depth = child, depth + len(child.label)
        return node

    def insert(self, text: bytes, doc_id: int, row: int | None = None) -> int:
        """Insert a text and return its minimum id so far. If ``row`` is None, update the id without recording a row."""
        node = self._terminal(text)
        if row is not None:
            node.rows.append((row, doc_id))
        node.min_id = doc_id if node.min_id is None else min(node.min_id, doc_id)
        return node.min_id

    def duplicates(self) -> Iterator[int]:
        """Yield the indices of rows whose text was also inserted with a smaller id."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            yield from (row for row, doc_id in node.rows if doc_id > node.min_id)


def _rebatch_by_size(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` bytes of ``text``."""
    buffer, size = [], 0
    for batch in slice_batches(batches, max(target_bytes // 8, 1)):
        buffer.append(batch)
        size += batch["text"].nbytes + _ROW_BYTES * len(batch)
        if size >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def flag_local_duplicates(
    batches: Batches, boundaries: Sequence[bytes], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates within each trie-sized batch and assign each row a ``range`` partition by its ``key``.

    Only unresolved rows retain their ``key`` and their ``text``, which is compressed. The rest are
    distributed across all ranges by id, so a heavily duplicated text does not cause partition skew.
    """
    codec = pa.Codec("zstd", 1)
    for batch in _rebatch_by_size(batches, trie_bytes):
        ids, texts, keys = (
            batch[name].to_pylist() for name in ("doc_id", "text", "key")
        )
        trie, is_duplicate = RadixTrie(), np.zeros(len(batch), bool)
        for row, doc_id in enumerate(ids):
            if doc_id is not None:
                trie.insert(texts[row], doc_id, row)
        is_duplicate[list(trie.duplicates())] = True

        keys = [
            None if flag or doc_id is None else key
            for key, flag, doc_id in zip(keys, is_duplicate, ids)
        ]
        range_ids = [
            (
                (doc_id or 0) % (len(boundaries) + 1)
                if key is None
                else bisect_right(boundaries, key)
            )
            for key, doc_id in zip(keys, ids)
        ]
        compressed = [
            key and codec.compress(text, asbytes=True) for key, text in zip(keys, texts)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "carried": batch["carried"],
                "is_duplicate": is_duplicate,
                "range": pa.array(range_ids, pa.int32()),
                "key": pa.array(keys, pa.binary()),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "text": pa.array(compressed, pa.binary()),
            }
        )


def resolve_duplicates(batches: Batches, trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """Flag duplicates left unresolved by ``flag_local_duplicates``. Input must be sorted by ``key``, then by id.

    When a trie is full, its duplicates are flagged and it is discarded. Only texts with the current
    key can appear again, so only those are carried over to the next trie.
    """
    codec, current_key, min_id_by_text = pa.Codec("zstd"), None, {}

    def build_next_trie() -> RadixTrie:
        trie = RadixTrie()
        for text, min_id in min_id_by_text.items():
            trie.insert(text, min_id)
        return trie

    for batch in batches:
        is_duplicate = np.array(batch["is_duplicate"].to_pylist(), bool)
        trie, size = build_next_trie(), 0
        columns = (
            batch[name].to_pylist() for name in ("doc_id", "key", "n_bytes", "text")
        )
        for row, (doc_id, key, n_bytes, compressed) in enumerate(zip(*columns)):
            if key is None:
                continue
            if key != current_key:
                current_key, min_id_by_text = key, {}
            text = codec.decompress(compressed, n_bytes, asbytes=True)
            min_id_by_text[text] = trie.insert(text, doc_id, row)
            if (size := size + n_bytes) >= trie_bytes:
                is_duplicate[list(trie.duplicates())] = True
                trie, size = build_next_trie(), 0
        is_duplicate[list(trie.duplicates())] = True
        yield batch.select(["doc_id", "carried"]).append_column(
            "is_duplicate", pa.array(is_duplicate)
        )
