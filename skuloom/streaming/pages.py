"""Streaming catalog enrichment from manufacturer pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, struct, substring
from pyspark.sql.streaming import StreamingQuery

from skuloom.operators.cards import DEFAULT_MARKUP, CardMarkup, extract_cards
from skuloom.operators.enrichment import (
    apply_cards,
    build_card_only_products,
    rejected_cards,
)
from skuloom.operators.lookup import Lookup
from skuloom.operators.matching import CardMatching
from skuloom.plans import tables
from skuloom.plans.current import PAGE_STREAM, follow_stream, streamed_products
from skuloom.runtime import materialize, run_concurrently
from skuloom.sources.warehouse import Warehouse
from skuloom.streaming.sinks import AppendTable, KeyedTable, start_foreach_batch

_PREFIX_LENGTH = 2  # SKUs are clustered by a prefix of this length.
_CARD_POSITION_TYPE = "struct<page_id: bigint, card_no: bigint>"


class HarvestStream:
    """Maintains ``table`` as the initial catalog enriched with all pages received so far.

    Each card is matched once against the initial catalog and logged. The products affected by a
    batch are then rebuilt from their initial state and full card history, so late pages are applied
    in the correct order and no text is appended twice. A batch reads only the buckets of the affected
    products and, for matching, the buckets of SKUs that share a prefix with those in the batch.

    After each batch, these products become the current catalog and are searchable as usual. In
    ``table``, a new product has no ``row_no`` yet, only its source card's position in ``inserted_by``.
    """

    def __init__(
        self,
        catalog: DataFrame,
        warehouse: Warehouse,
        markup: CardMarkup = DEFAULT_MARKUP,
    ):
        self._warehouse, self._markup = warehouse, markup
        card_keys = ["product", "page_id", "card_no"]
        sku_prefix = substring("sku", 1, _PREFIX_LENGTH)
        self._cards = KeyedTable(
            warehouse, tables.MATCHED_CARDS, card_keys, cluster_by=col("product")
        )
        self._numbers = KeyedTable(
            warehouse, tables.CATALOG_NUMBERS, ["sku"], cluster_by=sku_prefix
        )
        self.rejected_cards = AppendTable(warehouse, tables.REJECTED_CARDS)
        self.table = streamed_products(warehouse, PAGE_STREAM)
        self.table.create(
            catalog.withColumn("inserted_by", lit(None).cast(_CARD_POSITION_TYPE))
        )
        self._numbers.create(self.table.read(before=1).select("sku", "name"))

    def start(
        self, pages_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start processing a stream of pages."""
        if not self._warehouse.versions(tables.PRODUCTS):
            follow_stream(self._warehouse, PAGE_STREAM)
        return [
            start_foreach_batch(
                extract_cards(pages_df, self._markup),
                "harvest",
                self._warehouse,
                self.take,
                trigger_interval,
            )
        ]

    def _possible_matches(self, cards_df: DataFrame) -> DataFrame:
        """Read match candidates by card SKU and page prefix, or all SKUs if a prefix is too short for pruning."""
        if not cards_df.filter(length("sku_prefix") < _PREFIX_LENGTH).isEmpty():
            return self._numbers.read()
        return self._numbers.read(
            near=cards_df.selectExpr("explode(array(sku_raw, sku_prefix)) AS sku")
        )

    def take(self, cards_df: DataFrame, batch_number: int) -> None:
        """Match a micro-batch of cards and upsert the affected products."""
        matched_df = materialize(
            CardMatching(cards_df, self._possible_matches(cards_df)).matched_cards()
        )
        card_log_df = matched_df.selectExpr("*", "coalesce(sku, sku_raw) AS product")
        self._cards.create(card_log_df.schema)
        affected_skus, *_ = run_concurrently(
            self._warehouse.spark,
            lambda: Lookup(card_log_df.select("product").distinct()),
            lambda: self._cards.apply(card_log_df, batch_number),
            lambda: self.rejected_cards.append(
                rejected_cards(matched_df), batch_number
            ),
        )
        history_df = affected_skus.join_to(
            self._cards.read(before=batch_number + 1, near=affected_skus.table),
            ["product"],
            "left_semi",
        )
        updates_df = apply_cards(
            self.table.read(before=1, near=affected_skus.table.toDF("sku")),
            history_df,
            "inner",
        )
        inserts_df = build_card_only_products(history_df).withColumn(
            "inserted_by", struct("page_id", "card_no").cast(_CARD_POSITION_TYPE)
        )
        self.table.apply(
            updates_df.unionByName(inserts_df, allowMissingColumns=True), batch_number
        )
        follow_stream(self._warehouse, PAGE_STREAM)
