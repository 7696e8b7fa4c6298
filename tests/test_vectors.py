"""Tests comparing approximate nearest neighbours and clusters with brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from skuloom.kernels.arrays import pack
from skuloom.operators.search import search_by_embedding
from skuloom.plans import tables
from skuloom.queries import catalog, search
from tests.brute_force import group_records, get_valid_vectors
from tests.support import rows, stored, collect_tuples


def test_clusters_are_compact_and_converged(spark, data_dir, warehouse):
    records = stored(data_dir, "product_vectors")
    skus, vectors = get_valid_vectors(records)
    row_by_sku = {
        row["sku"]: row
        for row in rows(catalog.product_clusters(spark, data_dir, warehouse))
    }
    assert {sku: row["usable"] for sku, row in row_by_sku.items()} == {
        record["sku"]: record["sku"] in skus for record in records
    }
    assert all(
        row["usable"] or row["cluster_id"] is row["distance"] is None
        for row in row_by_sku.values()
    )

    cluster_ids = np.array([row_by_sku[sku]["cluster_id"] for sku in skus])
    centroids = np.array(
        [
            mean
            for _, mean in collect_tuples(
                warehouse.read(tables.CLUSTER_MEANS), "cluster_id", "mean"
            )
        ]
    )
    np.testing.assert_allclose(
        centroids,
        [vectors[cluster_ids == i].mean(axis=0) for i in range(64)],
        atol=1e-12,
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(skus)), cluster_ids]
    np.testing.assert_allclose(
        [row_by_sku[sku]["distance"] for sku in skus], assigned_distances, atol=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.99
    assert (assigned_distances**2).sum() <= 0.5 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def make_searches(spark, query_vectors, facet):
    searches_df = spark.createDataFrame(
        pa.table(
            {"search_id": range(len(query_vectors)), "vector": pack(query_vectors)}
        )
    )
    return searches_df.selectExpr("*", f"'{facet}' AS facet", "5 AS depth")
