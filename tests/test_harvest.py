"""Tests for product card extraction, SKU matching and catalog enrichment."""

from itertools import pairwise

import pytest

from skuloom.kernels.cards import read_cards
from skuloom.operators.cards import DEFAULT_MARKUP, CardMarkup, extract_cards
from skuloom.operators.enrichment import Harvest
from skuloom.operators.postings import apply_changes, build_postings
from skuloom.plans import tables
from skuloom.plans.indexes import load_keyword_index
from skuloom.queries import harvest, text
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_df,
    make_product_records,
    rows,
    sql_rows,
    stored,
    collect_tuples,
)


def make_card_html(sku, name="Beaker", description=None):
    fields = (("product-name", name), ("product-desc", description))
    inner_html = "".join(
        f'<p class="{css_class}">{value}</p>'
        for css_class, value in fields
        if value is not None
    )
    return f'<div class="product-card" data-sku="{sku}">{inner_html}</div>'


def pages(spark, *specs):
    records = [
        {"page_id": page_id, "manufacturer": "Acme", "sku_prefix": prefix, "html": html}
        for page_id, prefix, html in specs
    ]
    return make_df(spark, "snapshot_pages", records)


CARD_OPEN_TAG = '<div class="product-card">'


# Synthetic input with deliberately malformed HTML.
@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            make_card_html(" A&#45;1&nbsp;", "A <b>B</b> &amp; C", ""),
            [("A-1", "AB& C", "", [])],
        ),
        (
            make_card_html("A", "1 < 2 <!-- no --> x<br>y<script>z</script>"),
            [("A", "1 < 2xy", None, [])],
        ),
        (
            f"<!-- {make_card_html('A')} --><script>'{make_card_html('B')}'</script><i class='product-cards'></i>",
            [],
        ),
        (f"<![broken]>{make_card_html('A')}", [("A", "Beaker", None, [])]),
        (
            "<DIV title='a > b' class='x product-card'></span><P class=product-name>n</DIV>after",
            [("", "n", None, [])],
        ),
        (
            f'{CARD_OPEN_TAG}<li>no</li><ul class="specs"><li>a<li>b</ul><li>no',
            [("", None, None, ["ab", "b"])],
        ),
        (
            f'<ul class="specs">{CARD_OPEN_TAG}<li>not the list of this card',
            [("", None, None, [])],
        ),
        (
            f'{CARD_OPEN_TAG}<img class="product-name">x<p class="product-desc">cut o',
            [("", "", "cut o", [])],
        ),
        (
            CARD_OPEN_TAG + make_card_html("B", "inner"),
            [("", "inner", None, []), ("B", "inner", None, [])],
        ),
    ],
)
def test_parses_malformed_html(html, expected):
    assert [card[1:] for card in read_cards(html, DEFAULT_MARKUP._asdict())] == expected


def test_extracts_cards_with_custom_markup(spark):
    site_pages = pages(
        spark,
        (1, None, '<a class="item" id="A"><b class="title">n</b></a>'),
        (2, None, None),
    )
    assert collect_tuples(
        extract_cards(site_pages, CardMarkup("item", "id", "title")),
        "sku_raw",
        "card_name",
    ) == [("A", "n")]


def test_fuzzy_match_requires_unique_candidate(spark, no_broadcasts):
    catalog = make_df(
        spark,
        "catalog_products",
        make_product_records(
            *({"sku": s} for s in ("AB-316", "AB-420", "AB-421", "CD-777", "X"))
        ),
    )
    cases = [
        ("AB-420", "AB-", "AB-420", "exact", None),
        ("CD-777", None, "CD-777", "exact", None),
        ("AB-3l6", "AB-", "AB-316", "fuzzy", 1),
        ("A8-316", "AB-", "AB-316", "fuzzy", 1),
        ("CD-7777", "", "CD-777", "fuzzy", 1),
        ("CD-77", "AB-", None, "no_match", 0),
        ("AB-3l6", None, None, "no_match", 0),
        ("AB-42", "AB-", None, "no_match", 2),
        ("AB-361", "AB-", None, "no_match", 0),
        ("ab-316", "AB-", None, "no_match", 0),
        ("", "", None, "no_match", 0),
    ]
    run = Harvest(
        catalog,
        pages(
            spark,
            *(
                (i, prefix, make_card_html(sku_raw))
                for i, (sku_raw, prefix, *_) in enumerate(cases)
            ),
        ),
    )
    actual = collect_tuples(
        run.cards, "page_id", "sku_raw", "sku_prefix", "sku", "method", "n_candidates"
    )
    assert [row[1:] for row in actual] == cases


def test_last_card_sets_description_and_all_cards_append_to_search_text(spark):
    catalog = make_product_records(
        {"search_text": "old", "description": "stored"}, {"search_text": None}
    )
    later_html = (
        make_card_html("AB-10001") + make_card_html("NEW", None) + make_card_html("")
    )
    earlier_html = (
        make_card_html("AB-10001", description="first")
        + make_card_html("AB-10002", description="d")
        + make_card_html("NEW", "Flask", "e")
    )
    run = Harvest(
        make_df(spark, "catalog_products", catalog),
        pages(spark, (9, "AB-", later_html), (-2, "AB-", earlier_html)),
    )
    assert collect_tuples(
        run.catalog(), "sku", "name", "description", "search_text"
    ) == [
        ("AB-10001", "Beaker", None, "old | first | "),
        ("AB-10002", "Beaker", "d", None),
        ("NEW", "Flask", "e", "Flask | e"),
    ]


@pytest.fixture(scope="module")
def cards(data_dir):
    return brute_force.matched_cards(
        stored(data_dir, "snapshot_pages"), stored(data_dir, "catalog_products")
    )


@pytest.fixture(scope="module")
def products(data_dir, cards):
    return brute_force.expected_harvest(cards, stored(data_dir, "catalog_products"))


@pytest.fixture(scope="module")
def coverage(data_dir, products):
    by_manufacturer = brute_force.group_records(products, "manufacturer")
    return [
        {
            "manufacturer": name,
            "n_products": len(by_manufacturer[name]),
            "n_inserted": sum(
                "page_id" in product for product in by_manufacturer[name]
            ),
            "n_without_description": (
                n_missing := sum(
                    product["description"] is None for product in by_manufacturer[name]
                )
            ),
            "coverage": (
                1 - n_missing / len(by_manufacturer[name])
                if by_manufacturer[name]
                else None
            ),
        }
        for name in {
            page["manufacturer"] for page in stored(data_dir, "snapshot_pages")
        }
    ]


def find_name_mismatches(cards):
    return [
        c
        for c in cards
        if c["sku"] and c["card_name"] and c["card_name"] != c["catalog_name"]
    ]


def test_extracts_and_matches_cards_from_sample_pages(spark, data_dir, cards):
    assert_rows_equal(harvest.card_extract(spark, data_dir), cards)
    assert_rows_equal(harvest.card_match(spark, data_dir), cards)
    assert_rows_equal(
        harvest.sku_match_exact(spark, data_dir),
        [c if c["method"] == "exact" else c | {"sku": None} for c in cards],
    )
    assert_rows_equal(
        harvest.sku_match_fuzzy(spark, data_dir),
        [c for c in cards if c["method"] != "exact"],
    )
    assert_rows_equal(
        harvest.name_mismatch(spark, data_dir), find_name_mismatches(cards)
    )


def test_ambiguous_cards_list_all_candidates(spark, data_dir, cards):
    names = {
        product["sku"]: product["name"]
        for product in stored(data_dir, "catalog_products")
    }
    expected = [
        c
        | {
            "candidate_sku": sku,
            "candidate_name": names[sku],
            "same_name": names[sku] == c["card_name"],
        }
        for c in cards
        if len(c["candidates"]) > 1
        for sku in c["candidates"]
    ]
    assert_rows_equal(harvest.ambiguous_card_candidates(spark, data_dir), expected)


def test_updates_inserts_and_coverage(spark, data_dir, products, coverage):
    assert_rows_equal(
        harvest.enrich_matched(spark, data_dir),
        [product for product in products if "n_cards" in product],
    )
    assert_rows_equal(
        harvest.append_unmatched(spark, data_dir).drop("note"),
        [p for p in products if "page_id" in p],
    )
    assert_rows_equal(harvest.enrichment_coverage(spark, data_dir), coverage)


def test_harvest_publishes_catalog_log_and_rejected_cards(
    spark, data_dir, warehouse, cards, products, coverage
):
    enriched = harvest.harvest_catalog(spark, data_dir, warehouse)
    assert_rows_equal(enriched.drop("note", "row_no"), products)
    inserted = sorted(
        (p for p in products if "page_id" in p),
        key=lambda p: (p["page_id"], p["card_no"]),
    )
    sorted_rows = collect_tuples(enriched, "row_no", "sku", "note")
    assert sorted_rows[: -len(inserted)] == collect_tuples(
        stored(data_dir, "catalog_products"), "row_no", "sku", "note"
    )
    assert [(sku, bool(note)) for _, sku, note in sorted_rows[-len(inserted) :]] == [
        (product["sku"], True) for product in inserted
    ]

    def make_event(name, record, **overrides):
        context = {
            column: record.get(column)
            for column in ("page_id", "card_no", "manufacturer", "sku")
        }
        defaults = dict.fromkeys(["kept_value", "other_value", "n"])
        return {
            "event": name,
            "other_sku": record.get("sku_raw"),
            **context,
            **defaults,
            **overrides,
        }

    rejected = [
        c
        for c in cards
        if c["method"] == "no_match" and not (c["sku_raw"] and c["card_name"])
    ]
    expected_log = [
        make_event("fuzzy_match", c) for c in cards if c["method"] == "fuzzy"
    ]
    expected_log += [
        make_event(
            "name_mismatch", c, kept_value=c["catalog_name"], other_value=c["card_name"]
        )
        for c in find_name_mismatches(cards)
    ]
    expected_log += [make_event("card_inserted", product) for product in inserted] + [
        make_event("card_rejected", c) for c in rejected
    ]
    expected_log += [
        make_event("without_description", row, n=row["n_without_description"])
        for row in coverage
    ]
    assert_rows_equal(warehouse.read(tables.HARVEST_LOG), expected_log)
    assert_rows_equal(harvest.harvest_audit(spark, data_dir, warehouse), expected_log)
    assert warehouse.read(
        f"{tables.HARVEST_LOG}_text", file_format="text"
    ).count() == len(expected_log)
    assert_rows_equal(warehouse.read(tables.REJECTED_CARDS).drop("reason"), rejected)


def test_index_refresh_matches_full_rebuild(spark, data_dir, warehouse, products):
    changes = text.postings_refresh(spark, data_dir, warehouse)
    rebuilt = rows(build_postings(make_df(spark, "catalog_products", products)))
    assert_rows_equal(load_keyword_index(warehouse).entries, rebuilt)
    assert_rows_equal(
        apply_changes(load_keyword_index(warehouse).entries, changes), rebuilt
    )
    old_positions = {
        (row["term"], row["sku"], row["field"]): row["positions"]
        for row in sql_rows(data_dir, "postings_build")
    }
    for *key, change, positions in collect_tuples(
        changes, "term", "sku", "field", "change", "positions"
    ):
        assert positions != old_positions.get(tuple(key), [])
        assert change == (
            "added"
            if tuple(key) not in old_positions
            else "changed" if positions else "removed"
        )


def test_detects_card_changes_between_fetches(spark, data_dir, cards):
    snapshots = {
        page_id: {
            c["sku_raw"]: (c["card_name"], c["description"], c["specs"])
            for c in page_cards
        }
        for page_id, page_cards in brute_force.group_records(
            (c for c in cards if c["sku_raw"]), "page_id"
        ).items()
    }
    fetches = sorted(
        (p["url"], p["fetched_at"], p["page_id"])
        for p in stored(data_dir, "snapshot_pages")
        if p["page_id"] in snapshots
    )
    expected = [
        (
            url,
            new_id,
            old_id,
            sku,
            (
                "added"
                if sku not in snapshots[old_id]
                else "changed" if sku in snapshots[new_id] else "removed"
            ),
        )
        for (old_url, _, old_id), (url, _, new_id) in pairwise(fetches)
        for sku in snapshots[old_id] | snapshots[new_id]
        if url == old_url and snapshots[old_id].get(sku) != snapshots[new_id].get(sku)
    ]
    actual = harvest.card_changes(spark, data_dir)
    assert expected and collect_tuples(actual, *actual.columns) == sorted(expected)
