"""Streaming jobs for search requests. Request ids never expire from state, so duplicates are always dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skuloom.operators.query_insights import TrafficCounter
from skuloom.operators.requests import (
    accepted_queries,
    deduplicate_requests,
    parse_requests,
    refused_requests,
)
from skuloom.plans import tables
from skuloom.plans.search import CatalogSearch
from skuloom.runtime import run_concurrently
from skuloom.sources.warehouse import Warehouse
from skuloom.streaming.sinks import AppendTable, KeyedTable, start_foreach_batch

_MODEL_RUN = "stream"
_RESULT_SCHEMA = "request_id bigint, rank int, sku string, name string, score double, reason_code string"


class SearchStream:
    """Appends the search results for each valid request to ``table``.

    The model is fitted when the job is first initialized and reloaded on every restart.
    """

    def __init__(self, catalog: DataFrame, warehouse: Warehouse):
        self._warehouse = warehouse
        self._search = CatalogSearch.fit_once(
            catalog, Warehouse(warehouse.spark, warehouse.root, _MODEL_RUN)
        )
        self.table = AppendTable(
            warehouse, tables.REQUEST_RESULTS, StructType.fromDDL(_RESULT_SCHEMA)
        )
        self.refused_requests = AppendTable(warehouse, tables.REFUSED_REQUESTS)

    def start(
        self, requests_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start processing a stream of raw requests."""
        parsed_df = parse_requests(deduplicate_requests(requests_df))
        return [
            start_foreach_batch(
                parsed_df, "search", self._warehouse, self.take, trigger_interval
            )
        ]

    def take(self, parsed_df: DataFrame, batch_number: int) -> None:
        """Run the searches for a micro-batch of new requests and quarantine the rejected ones."""
        run_concurrently(
            self._warehouse.spark,
            lambda: self.table.append(self._results(parsed_df), batch_number),
            lambda: self.refused_requests.append(
                refused_requests(parsed_df), batch_number
            ),
        )

    def _results(self, parsed_df: DataFrame) -> DataFrame:
        results_df = self._search.search(accepted_queries(parsed_df)).rows()
        return results_df.withColumnRenamed("query_id", "request_id").selectExpr(
            *self.table.schema.names
        )


class TrafficStream:
    """Maintains hourly search traffic counts in ``table``. Late requests are counted by event time."""

    def __init__(self, catalog: DataFrame, warehouse: Warehouse):
        self._warehouse = warehouse
        self._counter = TrafficCounter(catalog)
        self.table = KeyedTable(warehouse, tables.HOURLY_TRAFFIC, ["hour_start"])
        columns = [
            "timestamp_micros(id) AS hour_start",
            *(f"id AS {metric}" for metric in TrafficCounter.COUNTS),
        ]
        self.table.create(warehouse.spark.range(0).selectExpr(*columns))

    def start(
        self, requests_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start processing a stream of raw requests."""
        parsed_df = parse_requests(deduplicate_requests(requests_df))
        return [
            start_foreach_batch(
                parsed_df, "traffic", self._warehouse, self.take, trigger_interval
            )
        ]

    def take(self, parsed_df: DataFrame, batch_number: int) -> None:
        """Merge a micro-batch of new requests into the hourly counts."""
        new_counts_df = self._counter.by_hour(parsed_df)
        previous_counts_df = self.table.read(before=batch_number).join(
            new_counts_df, "hour_start", "left_semi"
        )
        totals = [F.sum(metric).alias(metric) for metric in TrafficCounter.COUNTS]
        self.table.apply(
            new_counts_df.unionByName(previous_counts_df)
            .groupBy("hour_start")
            .agg(*totals),
            batch_number,
        )
