"""Incremental price history built from a stream of feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skuloom.operators.prices import extract_price_quotes, find_changed_runs
from skuloom.plans import tables
from skuloom.runtime import run_concurrently
from skuloom.sources.warehouse import Warehouse
from skuloom.streaming.sinks import KeyedTable, start_foreach_batch

_QUOTE_SCHEMA = "sku string, quoted_at timestamp, src_order bigint, price double"
_RUN_SCHEMA = "sku string, version bigint, price double, valid_from timestamp, valid_to timestamp, n_rows bigint"


class PriceHistoryStream:
    """Maintains ``table`` as the price history of all feed rows received so far, however late they arrive.

    A late row can split any price run, so there is no watermark and every quote is retained, in a table
    rather than in one task's state. Each batch reads only the buckets for its SKUs and publishes
    all changed runs atomically, so readers never see gaps or overlaps between validity intervals.

    Input rows must have a unique ``src_order`` and a ``received_at``.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse, sku = warehouse, col("sku")
        self._quotes = KeyedTable(
            warehouse,
            tables.PRICE_QUOTES,
            ["sku", "quoted_at", "src_order"],
            cluster_by=sku,
        )
        self.table = KeyedTable(
            warehouse, tables.PRICE_HISTORY, ["sku", "version"], cluster_by=sku
        )
        self._quotes.create(StructType.fromDDL(_QUOTE_SCHEMA))
        self.table.create(StructType.fromDDL(_RUN_SCHEMA))

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start processing a stream of feed rows."""
        return [
            start_foreach_batch(
                feed_df, "prices", self._warehouse, self.take, trigger_interval
            )
        ]

    def take(self, feed_df: DataFrame, batch_number: int) -> None:
        """Store a micro-batch's quotes and update the price history."""
        new_quotes_df = extract_price_quotes(feed_df)
        run_concurrently(
            self._warehouse.spark,
            lambda: self._quotes.apply(new_quotes_df, batch_number),
            lambda: self._revise(new_quotes_df, batch_number),
        )

    def _revise(self, new_quotes_df: DataFrame, batch_number: int) -> None:
        # Use a literal for the batch's earliest timestamp so that predicate pushdown skips files of older quotes.
        earliest_micros = lit(
            new_quotes_df.selectExpr("unix_micros(min(quoted_at))").first()[0]
        ).cast("bigint")
        stored_quotes_df = self._quotes.read(
            before=batch_number, near=new_quotes_df
        ).filter(col("quoted_at") >= timestamp_micros(earliest_micros))
        self.table.apply(
            find_changed_runs(
                self.table.read(before=batch_number, near=new_quotes_df),
                stored_quotes_df,
                new_quotes_df,
            ),
            batch_number,
        )
