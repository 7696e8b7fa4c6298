"""Tests for record merging, SKU suffix deduplication, imputation and the normalization job."""

from datetime import datetime, timedelta, timezone
from itertools import combinations

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from skuloom.operators import dedup
from skuloom.queries import catalog, feed, quality
from tests.brute_force import components, group_records, is_within_edit_distance
from tests.support import (
    assert_rows_equal,
    make_feed_records,
    rows,
    sql_rows,
    stored,
    collect_tuples,
    write_tables,
)


def cell_strategy(*values):
    return st.sampled_from([*values, *values, None, "", " "])


NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
EDGE_CASE_ROWS = st.fixed_dictionaries(
    {
        "sku": cell_strategy(
            "AB-10001",
            " AB-10001",
            "AB-10001A",
            "AB-10001-1",
            "ab-10001",
            "AB-10002",
            "AB-10002Z",
            "?",
        ),
        "name": cell_strategy("Beaker", "Beaker\t"),
        "manufacturer": cell_strategy("Acme"),
        "category_raw": cell_strategy("glass", "GLASS ", "Plastic"),
        "pack_raw": cell_strategy("x5"),
        "price_raw": cell_strategy("10", "10,00 zl", "2 450", "ask"),
        "exported_at": st.sampled_from([None, NEW_YEAR, NEW_YEAR - timedelta(days=3)]),
        "received_at": st.just(NEW_YEAR),
    }
)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(records=st.lists(EDGE_CASE_ROWS, min_size=60, max_size=80))
def test_edge_case_feed_results_match_sql(spark, tmp_path_factory, records):
    folder = write_tables(
        tmp_path_factory.mktemp("odd"),
        feed_rows=make_feed_records(*records),
        category_aliases=[("glass", "Glassware")],
    )
    for query in (
        feed.category_impute,
        feed.merge_decisions,
        quality.price_history,
        quality.feed_quality_profile,
    ):
        assert_rows_equal(query(spark, folder), sql_rows(folder, query.__name__))


def test_detects_and_clusters_near_duplicates(spark, data_dir):
    merged = sorted(sql_rows(data_dir, "sku_merge"), key=lambda row: row["sku"])
    keyed_rows = [
        row | {"core": tuple(row[field] for field in dedup.IDENTITY_FIELDS)}
        for row in merged
    ]
    pairs = [
        (
            a["sku"],
            b["sku"],
            1 if is_within_edit_distance(a["sku"], b["sku"], 1) else 2,
            a["name"],
        )
        for block in group_records(
            (row for row in keyed_rows if row["name"] and row["manufacturer"]), "core"
        ).values()
        for a, b in combinations(block, 2)
        if is_within_edit_distance(a["sku"], b["sku"], 2)
    ]
    assert collect_tuples(
        feed.near_duplicate_skus(spark, data_dir), "sku_a", "sku_b", "distance", "name"
    ) == sorted(pairs)

    src_order_by_sku = {row["sku"]: row["src_order"] for row in merged}
    expected = [
        (
            sku,
            (
                canonical_sku := min(
                    members, key=lambda member: (len(member), src_order_by_sku[member])
                )
            ),
            len(members),
            sku != canonical_sku,
        )
        for sku, members in components(
            src_order_by_sku, [pair[:2] for pair in pairs]
        ).items()
    ]
    actual = feed.duplicate_clusters(spark, data_dir)
    assert (
        collect_tuples(actual, "sku", "canonical_sku", "cluster_size", "is_duplicate")
        == expected
    )
