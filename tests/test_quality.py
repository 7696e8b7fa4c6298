"""Tests for feed and price reports on skewed data."""

import random
from datetime import datetime, timedelta, timezone

from skuloom.queries import catalog, quality
from tests.brute_force import group_records
from tests.support import (
    assert_rows_equal,
    make_feed_records,
    make_product_records,
    rows,
    sql_rows,
    write_tables,
)


def test_price_history_handles_runs_spanning_chunks_and_tied_timestamps(
    spark, tmp_path
):
    rng = random.Random(3)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    prices = (
        [rng.choice(["10 zl", "10,00", "11"]) for _ in range(100)]
        + ["11"] * 900
        + ["10", "11", "ask"] * 20
    )
    records = [
        {
            "sku": "HOT",
            "price_raw": price,
            "received_at": start + timedelta(days=i // 400),
        }
        for i, price in enumerate(prices)
    ]
    records += [
        {
            "sku": rng.choice("AZ") + str(i % 9),
            "price_raw": str(i % 2),
            "received_at": start,
        }
        for i in range(90)
    ]
    records += [
        {
            "sku": "HOT",
            "price_raw": "9",
            "received_at": start + timedelta(days=9),
            "exported_at": start,
        }
    ]
    input_dir = write_tables(tmp_path, feed_rows=make_feed_records(*records))
    assert_rows_equal(
        quality.price_history(spark, input_dir), sql_rows(input_dir, "price_history")
    )


def test_medians_are_exact_in_small_and_very_large_categories(spark, tmp_path):
    rng = random.Random(4)
    sizes = {"four": 4, "five": 5, "six": 6, "odd": 30_001, "even": 60_000, None: 9}
    records = [
        {"category": name, "price": rng.lognormvariate(4, 3)}
        for name, size in sizes.items()
        for _ in range(size)
    ]
    records += [
        {"category": "six", "price": price}
        for price in (None, 0.0, -1.0, float("nan"), float("inf"))
    ]
    records += [
        {"category": "tied", "price": price}
        for price in (0.25, 5, 5, 5, 5, 100, 101, 0.2)
    ]
    input_dir = write_tables(tmp_path, catalog_products=make_product_records(*records))
    assert_rows_equal(
        catalog.price_outliers(spark, input_dir), sql_rows(input_dir, "price_outliers")
    )


def test_category_spelling_groups_handle_skewed_names(spark, tmp_path):
    rng = random.Random(5)
    pairs = [
        (f"crowded {rng.randrange(3)}", f"spelling {rng.randrange(300)}")
        for _ in range(900)
    ]
    pairs += [
        (f"name {rng.randrange(60)}", f"spelling {rng.randrange(280, 330)}")
        for _ in range(250)
    ]
    input_dir = write_tables(
        tmp_path,
        feed_rows=make_feed_records(
            *({"name": name, "category_raw": spelling} for name, spelling in pairs)
        ),
    )
    assert_rows_equal(
        quality.category_spelling_groups(spark, input_dir),
        sql_rows(input_dir, "category_spelling_groups"),
    )


def test_approx_feed_profile_is_within_error_bounds(spark, data_dir):
    cells_by_manufacturer = group_records(
        sql_rows(data_dir, "feed_cells"), "manufacturer"
    )
    profile = rows(quality.approx_feed_profile(spark, data_dir))
    assert len(profile) == len(cells_by_manufacturer)
    for row in profile:
        cells = cells_by_manufacturer[row["manufacturer"] or None]
        assert row["n_rows"] == len(cells)
        for column in ("sku", "name"):
            n_distinct = len({cell[column] for cell in cells} - {None})
            assert abs(row[f"n_{column}s"] - n_distinct) <= 0.03 * n_distinct
        prices = [cell["price"] for cell in cells if cell["price"] is not None]
        for quantile, estimate in ((0.5, row["price_p50"]), (0.95, row["price_p95"])):
            assert estimate in (prices or [None])
            assert sum(price < estimate for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= estimate for price in prices) >= (
                quantile - 0.01
            ) * len(prices)
