"""Tests that index entries are shuffled to their output partitions in packed batches."""

import pyarrow as pa

from skuloom.kernels import parcels
from skuloom.operators.postings import build_postings
from skuloom.plans import indexes, tables
from tests.shuffles import checkpointed, published, get_shuffle_row_counts
from tests.support import assert_rows_equal, make_df, make_product_records


def test_saving_index_shuffles_fewer_rows_than_postings(spark, warehouse):
    products = make_product_records(
        *[{"description": " ".join(f"w{i % 50}" for i in range(80))}] * 100
    )
    postings = build_postings(make_df(spark, "catalog_products", products))
    with checkpointed() as checkpoints, published(tables.POSTINGS) as writes:
        index = indexes.save_keyword_index(postings, warehouse)
    assert_rows_equal(index.entries, postings)
    assert index.table.facts["n_rows"] == 5300 and max(
        get_shuffle_row_counts([*checkpoints, *writes])
    ) <= 3 * len(products)


def test_packing_preserves_rows_and_splits_skewed_terms(monkeypatch):
    monkeypatch.setattr(parcels, "GATHERED_BYTES", 1)
    rare_term_rows = [
        {"term": f"ż{i}" if i else None, "term_partition": i % 10, "positions": None}
        for i in range(100)
    ]
    rows = rare_term_rows + [
        {"term": "the", "term_partition": 3, "positions": [i]} for i in range(900)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    packed = list(parcels.pack([batch, batch[:0], batch]))
    assert max(pa.concat_batches(packed)["n_rows"].to_pylist()) == 200
    assert_rows_equal(
        pa.Table.from_batches(parcels.unpack(packed)).to_pylist(), rows * 2
    )
