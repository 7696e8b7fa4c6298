"""Tests for how much data an exact vector search shuffles and sorts."""

import numpy as np
import pyarrow as pa

from skuloom.functions.scoring import UNFILTERED_FACET
from skuloom.kernels import dense
from skuloom.kernels.arrays import pack

# Each facet contains every nth member, where n is its stride.
STRIDES = {UNFILTERED_FACET: 1, "even": 2, "third": 3, "rare": 100}


def get_facets(index):
    return [facet for facet, stride in STRIDES.items() if index % stride == 0]


def test_top_k_skips_searches_with_no_cosine_above_threshold(monkeypatch):
    row_counts, original_partition = [], np.partition
    monkeypatch.setattr(
        np,
        "partition",
        lambda arr, kth, axis: row_counts.append(len(arr))
        or original_partition(arr, kth, axis),
    )
    searches = pa.table(
        {
            "search_id": [0, 1, 2],
            "depth": [1] * 3,
            "floor": [0.5] * 3,
            "vector": pack(np.eye(3)),
        }
    )
    result = dense.top_k_in_tile(
        searches, pa.table({"id": [7], "vector": pack(np.eye(3)[1:2])}), 0.0
    )
    assert result.to_pylist() == [{"search_id": 1, "depth": 1, "id": 7, "cosine": 1.0}]
    assert row_counts == [1]
