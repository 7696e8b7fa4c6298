"""Extract product cards from manufacturer pages and detect page and card changes between fetches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from skuloom.kernels.cards import CARD_FIELDS, explode_pages
from skuloom.operators.ordering import with_previous
from skuloom.runtime import materialize


class CardMarkup(NamedTuple):
    """The CSS classes and HTML attribute that identify a site's product cards."""

    card: str = "product-card"
    sku: str = "data-sku"
    name: str = "product-name"
    description: str = "product-desc"
    specs: str = "specs"


DEFAULT_MARKUP = CardMarkup()


def extract_cards(pages: DataFrame, markup: CardMarkup = DEFAULT_MARKUP) -> DataFrame:
    """Extract one row per card from batch or streaming input; ``page_id`` and ``card_no`` define card order."""
    selectors = markup._asdict()
    source = pages.select("page_id", "manufacturer", "sku_prefix", "html")
    schema = StructType([*source.drop("html").schema, *from_arrow_schema(CARD_FIELDS)])
    return source.mapInArrow(
        lambda batches: explode_pages(batches, selectors), schema
    ).selectExpr(
        "page_id",
        "card_no",
        "manufacturer",
        "sku_prefix",
        "sku_raw",
        "card_name",
        "description",
        "specs",
    )


def fetch_quarter() -> Column:
    """Return the UTC calendar quarter of a page's ``fetched_at``, formatted like ``2025-Q1``."""
    utc_date = "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"
    return expr(f"format_string('%04d-Q%d', year({utc_date}), quarter({utc_date}))")


def list_fetch_quarters(pages: DataFrame) -> list[str]:
    """List the quarters in which pages were fetched, in chronological order."""
    return sorted(
        quarter for (quarter,) in pages.select(fetch_quarter()).distinct().collect()
    )


def fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Compute each page's size and SHA-256, and flag pages unchanged since the previous fetch of their URL."""
    fingerprints = pages.selectExpr(
        "page_id",
        "url",
        "manufacturer",
        "CAST(length(html) AS bigint) AS n_chars",
        "CAST(octet_length(html) AS bigint) AS n_bytes",
        "sha2(html, 256) AS digest",
    )
    lagged = with_previous(materialize(fingerprints), ["url"], ["page_id"], "digest")
    return lagged.selectExpr(
        *fingerprints.columns, "digest <=> previous_digest AS unchanged"
    )


def diff_consecutive_fetches(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the cards added, removed or changed between consecutive fetches of a URL.

    Pages where no card has a SKU are skipped, so an error page is not treated as the removal of
    every product. If a page has multiple cards with the same SKU, the last one is used.
    """
    content = expr("max_by(struct(card_name, description, specs), card_no) AS content")
    deduped_cards = materialize(
        cards.where("sku_raw != ''").groupBy("page_id", "sku_raw").agg(content)
    )
    fetches = pages.select("page_id", "url", "fetched_at").join(
        deduped_cards.select("page_id").distinct(), "page_id"
    )
    pairs = with_previous(fetches, ["url"], ["fetched_at", "page_id"], "page_id").where(
        "previous_page_id IS NOT NULL"
    )
    current = pairs.join(deduped_cards.toDF("page_id", "sku_raw", "later"), "page_id")
    previous = pairs.join(
        deduped_cards.toDF("previous_page_id", "sku_raw", "earlier"), "previous_page_id"
    )
    join_keys = ["url", "page_id", "previous_page_id", "sku_raw"]
    change = "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change"
    return (
        current.join(previous, join_keys, "full")
        .where("NOT earlier <=> later")
        .selectExpr(*join_keys, change)
    )
