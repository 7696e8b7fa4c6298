"""Prepare vector columns for the numeric kernels and aggregate their partial results."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skuloom.kernels import arrays, dense

# Output dimensionality of the external embedding model.
EMBEDDING_DIMENSIONS = 64

_FAN_IN = 16


def extend_schema(df: DataFrame, *extra_fields: str) -> str:
    """Return the schema of ``df`` as a DDL string, with extra ``"name type"`` fields appended."""
    return ", ".join(
        [*(f"`{name}` {dtype}" for name, dtype in df.dtypes), *extra_fields]
    )


def is_valid_vector(vector_col: str, dimensions: int = EMBEDDING_DIMENSIONS) -> Column:
    """Check that a vector is nonzero, has the expected dimensions and contains only finite values. Never null."""
    max_abs_sql = f"greatest(array_max({vector_col}), -array_min({vector_col}))"
    # NaN sorts above infinity, and null elements sort first.
    is_complete_sql = f"size({vector_col}) = {dimensions} AND get(sort_array({vector_col}), 0) IS NOT NULL"
    return expr(
        f"({is_complete_sql} AND {max_abs_sql} > 0 AND {max_abs_sql} < double('inf')) IS TRUE"
    )


def unit_vectors(df: DataFrame, vector_col: str, dimensions: int) -> DataFrame:
    """Keep rows that pass ``is_valid_vector``, replacing ``vector_col`` with a packed, L2-normalized ``vector``."""
    passthrough = df.drop(vector_col)
    return df.selectExpr(*passthrough.columns, f"{vector_col} AS vector").mapInArrow(
        lambda batches: dense.normalize_vectors(batches, dimensions),
        extend_schema(passthrough, "vector binary"),
    )


def unpack_vectors(df: DataFrame) -> DataFrame:
    """Convert the packed binary ``vector`` column back to an array of doubles."""
    passthrough = df.drop("vector")
    schema = extend_schema(passthrough, "vector array<double>")
    return df.select(*passthrough.columns, "vector").mapInArrow(dense.as_lists, schema)


def sum_parts(
    df: DataFrame, n_rows: int, size: int, dtype: type = np.float64
) -> np.ndarray:
    """Return the element-wise sum of the packed arrays of length ``size`` in the ``part`` column.

    Uses tree aggregation so that only a few partial sums are collected to the driver.
    """
    partial_sums = df.select("part")
    while n_rows > _FAN_IN:
        n_rows = math.ceil(n_rows / _FAN_IN)
        partial_sums = partial_sums.repartition(n_rows).mapInArrow(
            lambda batches: arrays.sum_packed_arrays(batches, dtype), "part binary"
        )
    return sum(
        (
            np.frombuffer(part.as_buffer(), dtype)
            for part in partial_sums.toArrow()["part"]
        ),
        np.zeros(size),
    )
