"""After each micro-batch, the streaming price history matches the batch result for all rows so far."""

from datetime import UTC, datetime

from skuloom.operators.prices import (
    extract_price_quotes,
    build_price_runs,
    find_changed_runs,
)
from skuloom.streaming import sinks
from skuloom.streaming.prices import PriceHistoryStream
from tests.support import (
    assert_rows_equal,
    make_feed_records,
    make_df,
    sql_rows,
    collect_tuples,
    write_tables,
)
from tests.test_streaming import replay_with_failures


def make_quote(day, price, sku="A", delivery_id=1):
    received_at = datetime(2025, 3, day, tzinfo=UTC)
    return {
        "sku": sku,
        "price_raw": str(price),
        "received_at": received_at,
        "delivery_id": delivery_id,
    }


def test_out_of_order_feed_matches_batch_after_restart_and_crash(
    spark, tmp_path, tiny_dir, warehouse
):
    job = replay_with_failures(
        spark, tmp_path, tiny_dir, "feed_rows", lambda: PriceHistoryStream(warehouse)
    )
    assert_rows_equal(job.table.read(), sql_rows(tiny_dir, "price_history"))


def test_late_rows_split_move_and_renumber_runs(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)
    records = make_feed_records(
        make_quote(20, 7, delivery_id=4),
        *(
            make_quote(day, price)
            for day, price in [
                (5, 10),
                (6, 10),
                (7, 10),
                (9, 10),
                (20, 12),
                (20, 13),
                (21, 13),
            ]
        ),
        *(make_quote(day, 1, "B") for day in (5, 6, 7)),
        make_quote(1, "na zapytanie", delivery_id=2),
        make_quote(1, 5, " ", delivery_id=2),
        make_quote(8, 11, delivery_id=3),
        make_quote(9, "1,00 PLN", " B ", delivery_id=3),
        make_quote(2, 1, "B", delivery_id=4),
        make_quote(3, 4, "a", delivery_id=4),
    )
    job = PriceHistoryStream(warehouse)
    seen_records = []
    for batch_id in (1, 2, 3, 4):
        batch_records = [
            record for record in records if record["delivery_id"] == batch_id
        ]
        seen_records += batch_records
        job.take(make_df(spark, "feed_rows", batch_records), batch_id)
        assert_rows_equal(
            job.table.read(),
            sql_rows(
                write_tables(tmp_path / str(batch_id), feed_rows=seen_records),
                "price_history",
            ),
        )


def test_in_order_quote_rewrites_only_latest_runs(spark, no_broadcasts):
    records = make_feed_records(
        *(make_quote(day, 1 + day // 2) for day in range(2, 22)), make_quote(25, 99)
    )
    quotes_df = extract_price_quotes(make_df(spark, "feed_rows", records))
    existing_df = quotes_df.filter("price != 99")
    new_df = quotes_df.filter("price = 99")
    changed_runs_df = find_changed_runs(
        build_price_runs(existing_df), existing_df, new_df
    )
    assert collect_tuples(changed_runs_df, "version", "price", "n_rows") == [
        (10, 11, 2),
        (11, 99, 1),
    ]
