"""Update and insert catalog products from matched cards."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from skuloom.functions.text import FIELD_SEPARATOR, join_fields
from skuloom.operators import audit
from skuloom.operators.cards import DEFAULT_MARKUP, CardMarkup, extract_cards
from skuloom.operators.catalog_changes import CatalogUpdate
from skuloom.operators.matching import CardMatching
from skuloom.operators.ordering import with_row_numbers
from skuloom.runtime import materialize
from skuloom.sources.catalog import get_catalog_bucket_spec

# description_source is this prefix plus the card's SKU, with a suffix unless the match is exact.
SOURCE_PREFIX = "harvester:"
FUZZY_SUFFIX = " (fuzzy(edit_distance<=1))"
FOLDED_SUFFIX = " (folded)"
UNMATCHED_SUFFIX = " (unmatched)"

CARD_ONLY_NOTE = (
    "Known only from a manufacturer's page; price, category and package are unknown."
)

_CARD_ORDER = "struct(page_id, card_no)"
_CAN_BECOME_PRODUCT = "sku_raw != '' AND coalesce(card_name, '') != ''"


def _ordered_concat_sql(position: str, text: str) -> str:
    """Return a SQL aggregate that concatenates ``text`` values ordered by ``position``."""
    return f"array_join(sort_array(collect_list(struct({position} AS position, {text} AS text))).text, '')"


def aggregate_card_updates(matched_cards: DataFrame) -> DataFrame:
    """Aggregate matched cards into ``last_card``, ``appended`` and ``n_cards`` per product.

    Cards are pre-aggregated per page to limit skew: the task handling a SKU with many cards
    receives only the text needed for its output row.
    """
    suffix = f"CASE method WHEN 'fuzzy' THEN '{FUZZY_SUFFIX}' WHEN 'redirected' THEN '{FOLDED_SUFFIX}' ELSE '' END"
    source = f"concat('{SOURCE_PREFIX}', sku_raw, {suffix}) AS description_source"
    appended_text = f"concat('{FIELD_SEPARATOR}', coalesce(description, ''))"
    per_page = (
        matched_cards.filter("sku IS NOT NULL")
        .groupBy("sku", "page_id")
        .agg(
            expr(f"max_by(struct(description, specs, {source}), card_no) AS last_card"),
            expr(f"{_ordered_concat_sql('card_no', appended_text)} AS appended"),
            expr("count(*) AS n_cards"),
        )
    )
    return per_page.groupBy("sku").agg(
        expr("max_by(last_card, page_id) AS last_card"),
        expr(f"{_ordered_concat_sql('page_id', 'appended')} AS appended"),
        expr("sum(n_cards) AS n_cards"),
    )


def apply_cards(catalog: DataFrame, matched_cards: DataFrame, how: str) -> DataFrame:
    """Apply card updates and add ``n_cards``, returning all (``left``) or only matched (``inner``) products.

    The last card overwrites the description, specs and description source, even with empty values.
    Every card appends to the search text. The product name is never overwritten.
    """
    updated_columns = {
        column: expr(f"if(n_cards IS NULL, {column}, last_card.{column})")
        for column in ("description", "specs", "description_source")
    }
    updated_columns["search_text"] = expr("concat(search_text, coalesce(appended, ''))")
    # Align the updates with the catalog's buckets so the join does not shuffle the stored catalog.
    updates = get_catalog_bucket_spec(catalog).arrange(
        aggregate_card_updates(matched_cards)
    )
    return (
        catalog.join(updates, "sku", how)
        .withColumns(updated_columns)
        .drop("last_card", "appended")
    )


def build_card_only_products(matched_cards: DataFrame) -> DataFrame:
    """Build a partial product record for each unmatched SKU from its last valid card."""
    card_struct = (
        "struct(card_name AS name, manufacturer, description, specs, page_id, card_no)"
    )
    last_cards = (
        matched_cards.filter(f"sku IS NULL AND {_CAN_BECOME_PRODUCT}")
        .groupBy("sku_raw")
        .agg(expr(f"max_by({card_struct}, {_CARD_ORDER}) AS card"))
        .selectExpr(
            "sku_raw AS sku",
            "card.*",
            "true AS price_missing",
            "false AS category_imputed",
        )
    )
    return last_cards.withColumns(
        {
            "description_source": expr(
                f"concat('{SOURCE_PREFIX}', sku, '{UNMATCHED_SUFFIX}')"
            ),
            "note": lit(CARD_ONLY_NOTE),
            "search_text": join_fields("name", "description"),
        }
    )


def rejected_cards(matched_cards: DataFrame) -> DataFrame:
    """Return unmatched cards that lack a SKU or name, with the rejection reason."""
    return matched_cards.filter(
        f"sku IS NULL AND NOT ({_CAN_BECOME_PRODUCT})"
    ).selectExpr(
        "* EXCEPT (sku, catalog_name, method)",
        "if(sku_raw = '', 'missing catalog number', 'missing name') AS reason",
    )


class Harvest:
    """Upserts cards from a set of pages into a catalog. Cards are parsed and matched once, before any insert.

    ``folds`` maps merged SKUs to their canonical SKU as ``(folded_sku, sku, n_redirected)``. If given,
    a card with a merged SKU enriches the canonical product instead of being inserted again.
    """

    def __init__(
        self,
        catalog: DataFrame,
        pages: DataFrame,
        markup: CardMarkup = DEFAULT_MARKUP,
        folds: DataFrame | None = None,
    ):
        self.stored = catalog
        self.pages = pages
        self.folds = folds
        matcher = CardMatching(
            materialize(extract_cards(pages, markup)), catalog, folds
        )
        self.cards = materialize(matcher.matched_cards())

    @property
    def updated(self) -> DataFrame:
        """Existing products matched by at least one card, with updates applied."""
        return apply_cards(self.stored, self.cards, "inner")

    @cached_property
    def inserted(self) -> DataFrame:
        """New products built from unmatched cards."""
        return materialize(build_card_only_products(self.cards))

    @property
    def touched(self) -> DataFrame:
        """The union of updated and inserted products, with an ``is_new`` flag."""
        inserts = self.inserted.selectExpr("*", "true AS is_new")
        return self.updated.selectExpr("*", "false AS is_new").unionByName(
            inserts, allowMissingColumns=True
        )

    @property
    def name_mismatches(self) -> DataFrame:
        """Matched cards whose non-empty name differs from the catalog name."""
        return self.cards.filter("card_name != '' AND card_name != catalog_name")

    def catalog(self) -> DataFrame:
        """Return the full updated catalog, with new products after existing ones in card order."""
        return self.update().products()

    def update(
        self, run_name: str | None = None, crawl_no: int | None = None
    ) -> CatalogUpdate:
        """Return the updated catalog, split into existing and new products.

        If ``run_name`` is set, also track product history: ``inserted_in`` is the run that inserted
        the product, and ``n_runs`` counts the runs that inserted or matched it. If ``crawl_no`` is
        set, record it as ``last_crawl`` on inserted and matched products.
        """
        run_metadata = {
            "inserted_in": lit(run_name).cast("string"),
            "last_crawl": lit(crawl_no).cast("int"),
        }
        inserts = with_row_numbers(
            self.inserted, ["page_id", "card_no"], after=self.stored
        )
        inserts = inserts.withColumns({**run_metadata, "n_runs": lit(1)})
        history_columns = [
            *(["inserted_in", "n_runs"] if run_name else []),
            *(["last_crawl"] if crawl_no else []),
        ]
        before = self.stored.unionByName(
            inserts.select("sku", *history_columns).limit(0), allowMissingColumns=True
        )
        history = {
            "n_runs": expr("coalesce(n_runs, 0) + int(n_cards IS NOT NULL)"),
            "last_crawl": coalesce(
                when(isnotnull("n_cards"), run_metadata["last_crawl"]), "last_crawl"
            ),
        }
        after = apply_cards(before.hint("merge"), self.cards, "left")
        return CatalogUpdate.of(
            after.select(*(history.get(c, col(c)).alias(c) for c in before.columns)),
            inserts,
        )

    def counted_folds(self) -> DataFrame:
        """Return ``folds`` with this harvest's redirected card counts added to ``n_redirected``."""
        redirected = (
            self.cards.filter("method = 'redirected'")
            .groupBy(col("sku_raw").alias("folded_sku"))
            .count()
        )
        total = "n_redirected + coalesce(count, 0) AS n_redirected"
        return self.folds.join(redirected, "folded_sku", "left").selectExpr(
            "folded_sku", "sku", total
        )

    def coverage(self) -> DataFrame:
        """Compute product description coverage for each manufacturer with a harvested page."""
        columns = ("manufacturer", "description IS NULL AS undescribed")
        products_and_pages = (
            apply_cards(self.stored, self.cards, "left")
            .selectExpr(*columns, "false AS is_new")
            .unionByName(self.inserted.selectExpr(*columns, "true AS is_new"))
            .unionByName(
                self.pages.selectExpr("manufacturer", "true AS is_page"),
                allowMissingColumns=True,
            )
        )
        totals = products_and_pages.groupBy("manufacturer").agg(
            expr("count(is_new) AS n_products"),
            expr("count_if(is_new) AS n_inserted"),
            expr("count_if(undescribed) AS n_without_description"),
            expr("bool_or(is_page) AS harvested"),
        )
        coverage_sql = (
            "try_divide(n_products - n_without_description, n_products) AS coverage"
        )
        return totals.filter("harvested").selectExpr(
            "* EXCEPT (harvested)", coverage_sql
        )

    def page_effects(self) -> DataFrame:
        """Summarize the catalog changes made by each page that has cards.

        ``n_cards`` includes ``n_matched`` and ``n_rejected``. The other columns count products whose
        last card is on the page: new products (``n_inserted``) and those whose description is added
        (``n_described``), changed (``n_reworded``) or cleared (``n_erased``).
        """
        card_counts = self.cards.groupBy("page_id").agg(
            expr("count(*) AS n_cards"),
            expr("count(sku) AS n_matched"),
            expr(
                f"count_if(sku IS NULL AND NOT ({_CAN_BECOME_PRODUCT})) AS n_rejected"
            ),
        )
        last_card = expr(
            f"max_by(struct(page_id, coalesce(description, '') AS new), {_CARD_ORDER}) AS card"
        )
        description_counts = (
            self.cards.filter("sku IS NOT NULL")
            .groupBy("sku")
            .agg(last_card)
            .join(self.stored.hint("merge"), "sku")
            .selectExpr("card.*", "coalesce(description, '') AS old")
            .groupBy("page_id")
            .agg(
                expr("count_if(old = '' AND new != '') AS n_described"),
                expr("count_if(old != '' AND new NOT IN ('', old)) AS n_reworded"),
                expr("count_if(old != '' AND new = '') AS n_erased"),
            )
        )
        insert_counts = self.inserted.groupBy("page_id").agg(
            expr("count(*) AS n_inserted")
        )
        return (
            card_counts.join(insert_counts, "page_id", "left")
            .join(description_counts, "page_id", "left")
            .fillna(0)
        )

    def decisions(self) -> DataFrame:
        """Build the audit log of fuzzy matches, redirects, name mismatches, inserts, rejects and coverage."""
        source_cols = ("page_id", "card_no", "manufacturer")
        card_cols = (*source_cols, "sku_raw AS other_sku")
        name_cols = ("catalog_name AS kept_value", "card_name AS other_value")
        return audit.union_events(
            list(audit.HARVEST_LOG_TYPES),
            self.cards.filter("method = 'fuzzy'").selectExpr(
                "'fuzzy_match' AS event", *card_cols, "sku"
            ),
            self.cards.filter("method = 'redirected'").selectExpr(
                "'card_redirected' AS event", *card_cols, "sku"
            ),
            self.name_mismatches.selectExpr(
                "'name_mismatch' AS event", *card_cols, "sku", *name_cols
            ),
            self.inserted.selectExpr(
                "'card_inserted' AS event", *source_cols, "sku", "sku AS other_sku"
            ),
            rejected_cards(self.cards).selectExpr(
                "'card_rejected' AS event", *card_cols
            ),
            self.coverage().selectExpr(
                "'without_description' AS event",
                "manufacturer",
                "n_without_description AS n",
            ),
        )

    def counts(self) -> DataFrame:
        """Return card counts by match method and product totals as ``(metric, value)`` rows."""
        products = self.stored.selectExpr("false AS is_new").union(
            self.inserted.selectExpr("true")
        )
        return audit.unpivot_metrics(
            self.cards.selectExpr(
                "count(*) AS cards_parsed",
                "count_if(method = 'exact') AS cards_exact",
                "count_if(method = 'fuzzy') AS cards_fuzzy",
                "count_if(method = 'no_match') AS cards_unmatched",
                *(
                    []
                    if self.folds is None
                    else ["count_if(method = 'redirected') AS cards_redirected"]
                ),
            ),
            products.selectExpr(
                "count_if(is_new) AS products_inserted", "count(*) AS products_total"
            ),
        )
