"""Tests that processing a large feed batch and searching its catalog shuffle each row only a few times."""

import pytest
from skuloom.operators.ordering import with_rank
from skuloom.sources.point_reads import MAX_PUSHED_KEYS
from tests.shuffles import checkpointed, get_shuffle_row_counts


def make_bulk_records(first_position, **column_values):
    offsets = range(MAX_PUSHED_KEYS + 1)
    return [
        {"src_order": first_position + i, "sku": f"CD-{20000 + i}", **column_values}
        for i in offsets
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_ranking_shuffles_rows_once_with_broadcast_and_twice_without(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    df = spark.range(900).selectExpr("nullif(id % 3, 0) AS facet", "-id AS place", "id")
    with checkpointed() as checkpoints:
        ranked = with_rank(df, ["facet"], ["place"])
    assert {row.id: row.rank for row in ranked.collect()} == {
        i: 300 - i // 3 for i in range(900)
    }
    assert get_shuffle_row_counts([*checkpoints, ranked], "id") == [900] * (
        1 if broadcasts else 2
    )
