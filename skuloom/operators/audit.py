"""Audit logs and run metrics, as tables and human-readable messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import Formatter

from pyspark.sql import DataFrame

FEED_LOG_COLUMNS = (
    "event",
    "src_order",
    "sku",
    "other_sku",
    "field",
    "kept_value",
    "other_value",
    "n",
)
HARVEST_LOG_TYPES = {
    "event": "string",
    "page_id": "bigint",
    "card_no": "int",
    "manufacturer": "string",
    "sku": "string",
    "other_sku": "string",
    "kept_value": "string",
    "other_value": "string",
    "n": "bigint",
}

FEED_MESSAGE_TEMPLATES = {
    "exact_duplicate": "Row {src_order} repeats {sku} and adds nothing.",
    "field_filled": 'Row {src_order} gives {sku} its {field}: "{kept_value}".',
    "field_conflict": 'Row {src_order} has {field} "{other_value}" for {sku}; the earlier "{kept_value}" stays.',
    "suffix_duplicate": "{sku} only repeats {other_sku} under a suffix and is dropped.",
    "row_rejected": "Row {src_order} has no catalog number and is set aside.",
    "product_rejected": "{sku} lacks a name or a manufacturer and is set aside.",
    "categories_imputed": "{n} products took their category from a product of the same name.",
}
HARVEST_MESSAGE_TEMPLATES = {
    "fuzzy_match": "Card {card_no} of page {page_id}: {other_sku} is read as a typo for {sku}.",
    "card_redirected": "Card {card_no} of page {page_id}: {other_sku} was folded into {sku}, which takes the card.",
    "name_mismatch": 'Card {card_no} of page {page_id} calls {sku} "{other_value}"; "{kept_value}" stays.',
    "card_inserted": "Card {card_no} of page {page_id} matches nothing and becomes the new product {sku}.",
    "card_rejected": "Card {card_no} of page {page_id} lacks a catalog number or a name and is set aside.",
    "without_description": "{manufacturer} still has {n} products without a description.",
}
RECONCILE_MESSAGE_TEMPLATES = {
    "product_folded": "{sku}, known only from a page, is read as a typo for {other_sku} and folded into it.",
    "no_candidate": "{sku}, known only from a page, resembles no product and stays.",
    "several_candidates": "{sku}, known only from a page, could be any of {n} products and stays for review.",
}


def union_events(columns: Sequence[str], *events: DataFrame) -> DataFrame:
    """Union event DataFrames into one log, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), events
    ).selectExpr(*columns)


def unpivot_metrics(*totals: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames of counts into ``(metric, value)`` rows."""
    return reduce(
        DataFrame.unionByName,
        (df.unpivot([], df.columns, "metric", "value") for df in totals),
    )


def format_log_messages(log: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Format each event as a single-line message, replacing line breaks in values with a pilcrow."""

    def template_to_sql(template: str) -> str:
        parts = []
        for text, column, _, _ in Formatter().parse(template):
            parts += (
                [f"'{text}'", f"CAST({column} AS string)"] if column else [f"'{text}'"]
            )
        return f"concat_ws('', {', '.join(parts)})"

    cases = " ".join(
        f"WHEN '{event}' THEN {template_to_sql(template)}"
        for event, template in templates.items()
    )
    return log.selectExpr(
        rf"regexp_replace(CASE event {cases} END, r'\R', '¶') AS value"
    )
