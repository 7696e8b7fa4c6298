"""Streaming results must match the batch jobs regardless of arrival order or crashes."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from skuloom.plans.current import current_catalog
from skuloom.queries import inputs, search
from skuloom.schemas import INPUT_TABLES
from skuloom.sources import point_reads
from skuloom.streaming import sinks
from skuloom.streaming.pages import HarvestStream
from skuloom.streaming.requests import TrafficStream
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    rows,
    sum_scan_metric,
    sql_rows,
    stored,
    collect_tuples,
    write_tables,
)
from tests.test_harvest import make_card_html


class StreamInputDir:
    """A streaming source directory where tests write input table rows as Parquet files."""

    def __init__(self, spark, folder: Path, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = spark.readStream.schema(INPUT_TABLES[table]).parquet(str(folder))

    def deliver(self, records):
        pq.write_table(
            make_arrow_table(self.table, records),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def run_until_caught_up(job, stream_df):
    active_queries = job.start(stream_df)
    try:
        for query in reversed(active_queries):
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()
    return job


def crash_after_writing(job, stream_df):
    """Fail a micro-batch after it writes its output but before Spark commits it."""
    method_name = "apply" if hasattr(job.table, "apply") else "append"
    original_write = getattr(job.table, method_name)

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("crash made up for the test")

    setattr(job.table, method_name, write_and_crash)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_until_caught_up(job, stream_df)


def replay_with_failures(spark, tmp_path, data_dir, table, job_factory):
    """Replay a table in two randomly ordered halves, with a restart and a crash, and return the last job."""
    source = StreamInputDir(spark, tmp_path / "inbox", table)
    records = random.Random(8).sample(
        stored(data_dir, table), len(stored(data_dir, table))
    )
    source.deliver(records[::2])
    run_until_caught_up(job_factory(), source.stream)
    source.deliver(records[1::2] + (records[:9] if table == "search_requests" else []))
    crash_after_writing(job_factory(), source.stream)
    return run_until_caught_up(job_factory(), source.stream)


def test_keyed_table_handles_upserts_deletes_replays_and_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)
    table = sinks.KeyedTable(warehouse, "letters", ["key"])

    def make_key_value_df(**values):
        return make_df(spark, "key string, value int", values.items())

    table.create(make_key_value_df(a=0, b=0))
    table.apply(make_key_value_df(a=1, c=1), 1, deleted_keys=make_key_value_df(b=0))
    table.apply(make_key_value_df(a=99), 1)
    table.apply(make_key_value_df(b=2), 2, deleted_keys=make_key_value_df(c=0))
    table.apply(make_key_value_df(d=3), 3, deleted_keys=make_key_value_df(a=0))
    table.apply(make_key_value_df(b=None), 4)
    states = [
        dict(collect_tuples(table.read(before_batch), "key", "value"))
        for before_batch in (1, 2, 3, 4, None)
    ]
    assert states == [
        {"a": 0, "b": 0},
        {"a": 1, "c": 1},
        {"a": 1, "b": 2},
        {"b": 2, "d": 3},
        {"b": None, "d": 3},
    ]


def test_harvest_stream_matches_brute_force(spark, tmp_path, data_dir, warehouse):
    job = replay_with_failures(
        spark,
        tmp_path,
        data_dir,
        "snapshot_pages",
        lambda: HarvestStream(inputs.catalog(spark, data_dir), warehouse),
    )
    products = stored(data_dir, "catalog_products")
    cards = brute_force.matched_cards(stored(data_dir, "snapshot_pages"), products)
    assert_rows_equal(
        job.table.read().drop("note", "inserted_by"),
        brute_force.expected_harvest(cards, products),
    )
    assert_rows_equal(
        current_catalog(warehouse).drop("note"),
        brute_force.expected_catalog(cards, products),
    )
    rejected = [
        card
        for card in cards
        if not card["sku"] and not (card["sku_raw"] and card["card_name"])
    ]
    assert_rows_equal(job.rejected_cards.read().drop("reason"), rejected)


def test_hourly_traffic_matches_batch_counts(spark, tmp_path, data_dir, warehouse):
    job = replay_with_failures(
        spark,
        tmp_path,
        data_dir,
        "search_requests",
        lambda: TrafficStream(inputs.catalog(spark, data_dir), warehouse),
    )
    hour_by_request = {
        r["request_id"]: r["requested_at"].replace(minute=0, second=0, microsecond=0)
        for r in stored(data_dir, "search_requests")
    }
    queries = rows(
        search.request_parse(spark, data_dir)
        .filter("status = 200")
        .withColumnRenamed("request_id", "query_id")
    )
    folder = write_tables(
        tmp_path / "asked",
        search_queries=queries,
        catalog_products=stored(data_dir, "catalog_products"),
    )
    ids_per_metric = [
        hour_by_request.keys(),
        hour_by_request.keys() - {query["query_id"] for query in queries},
        {row["query_id"] for row in sql_rows(folder, "sku_lookup")},
        {
            row["query_id"]
            for row in sql_rows(folder, "facet_filter")
            if not row["n_products"]
        },
    ]
    counts = [
        Counter(hour_by_request[request_id] for request_id in request_ids)
        for request_ids in ids_per_metric
    ]
    traffic_df = job.table.read()
    assert collect_tuples(traffic_df, *traffic_df.columns) == [
        (hour, *(count[hour] for count in counts)) for hour in sorted(counts[0])
    ]


def test_point_reads_scan_similar_row_counts_when_state_grows_tenfold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(point_reads, "PAGE_ROWS", 16)
    monkeypatch.setattr(sinks, "DEFAULT_BUCKETS", 4)
    rows_scanned = []
    for size in (50_000, 500_000):
        table = sinks.KeyedTable(
            warehouse, f"state_{size}", ["id"], cluster_by=col("id")
        )
        table.create(spark.range(size).selectExpr("id", "-id AS value"))
        result_df = table.read(near=spark.range(0, 50_000, 50))
        rows_scanned.append(sum_scan_metric(result_df))
        assert collect_tuples(result_df, "id", "value") == [
            (key, -key) for key in range(0, 50_000, 50)
        ]
    assert 1000 <= rows_scanned[1] < 1.3 * rows_scanned[0] <= 1.3 * 16_000
    assert table.read(near=spark.range(5000)).filter("id < 5000").count() == 5000
