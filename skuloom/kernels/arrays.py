"""Convert between Arrow columns and NumPy matrices.

Vectors are passed between tasks as packed bytes, which Spark copies in bulk rather than element by element.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Values = pa.Array | pa.ChunkedArray


def _combine_chunks(column: Values) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column with one value per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(
        matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())],
    )


def unpack(column: Values, dtype: type = np.float64) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack`` into a matrix."""
    fixed_size = _combine_chunks(column).cast(pa.binary(len(column[0].as_py())))
    width = fixed_size.type.byte_width
    data = fixed_size.buffers()[1].slice(
        fixed_size.offset * width, len(fixed_size) * width
    )
    return np.frombuffer(data, dtype).reshape(len(fixed_size), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def from_lists(column: Values) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix. Nulls become NaN."""
    return (
        _combine_chunks(column)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(column), -1)
    )


def sum_packed_arrays(
    batches: Iterable[pa.RecordBatch], dtype: type
) -> Iterator[pa.RecordBatch]:
    """Sum the packed arrays in the ``part`` column element-wise into a single row."""
    total = None
    for batch in batches:
        for part in batch["part"]:
            values = np.frombuffer(part.as_buffer(), dtype)
            total = (
                values.astype(np.float64)
                if total is None
                else np.add(total, values, out=total)
            )
    if total is not None:
        yield pa.record_batch({"part": [total.astype(dtype).tobytes()]})
