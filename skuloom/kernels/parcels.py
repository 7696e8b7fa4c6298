"""Pack index entries into compressed Parquet blobs (parcels) that store each term once for all its entries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Number of bytes a task buffers before packing them.
GATHERED_BYTES = 32 << 20

Batches = Iterable[pa.RecordBatch]


def _compress_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows),
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _pack_by_partition(rows: pa.RecordBatch) -> pa.RecordBatch:
    # Pre-sort by term so that the blobs only need merging after the shuffle.
    terms = rows["term"].dictionary_encode("encode")
    ranks = (
        pc.rank(terms.dictionary).to_numpy().astype(np.int64)[terms.indices.to_numpy()]
    )
    rows = rows.take(
        np.argsort(
            rows["term_partition"].to_numpy().astype(np.int64) << 32 | ranks,
            kind="stable",
        )
    )
    partitions = rows["term_partition"].to_numpy()
    boundaries = [0, *(np.flatnonzero(np.diff(partitions)) + 1).tolist(), len(rows)]
    # Split a partition skewed by a very common term into several blobs rather than one oversized blob.
    max_rows = 2 * len(rows) // (len(boundaries) - 1)
    starts = [
        start
        for first, end in pairwise(boundaries)
        for start in range(first, end, max_rows)
    ]
    chunks = [rows[start:end] for start, end in pairwise([*starts, len(rows)])]
    row_counts = list(map(len, chunks))
    blobs = list(map(_compress_rows, chunks))
    return pa.record_batch(
        {"term_partition": partitions[starts], "n_rows": row_counts, "parcel": blobs}
    )


def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compress rows that have a ``term`` and a ``term_partition`` into ``(term_partition, n_rows, parcel)``."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= GATHERED_BYTES:
            yield _pack_by_partition(pa.concat_batches(buffered))
            buffered, n_bytes = [], 0
    if buffered:
        yield _pack_by_partition(pa.concat_batches(buffered))


def unpack(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Decompress each blob in the ``parcel`` column and yield its rows."""
    for batch in batches:
        for blob in batch["parcel"]:
            yield from pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(
                use_threads=False
            ).to_batches()
