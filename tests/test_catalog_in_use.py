"""Tests for jobs that build on the latest published catalog."""

from collections import Counter

import pytest
from skuloom.plans import tables
from skuloom.queries import harvest, search
from tests import brute_force
from tests.support import assert_rows_equal, rows, stored, collect_tuples
from tests.test_harvest import make_card_html, pages


def test_quarterly_harvests_are_incremental_and_idempotent(spark, tiny_dir, warehouse):
    pages_with_quarter = [
        page
        | {
            "quarter": f"{page['fetched_at'].year}-Q{(page['fetched_at'].month + 2) // 3}"
        }
        for page in stored(tiny_dir, "snapshot_pages")
    ]
    products, inserted_in, n_runs = stored(tiny_dir, "catalog_products"), {}, Counter()
    for quarter, quarter_pages in sorted(
        brute_force.group_records(pages_with_quarter, "quarter").items()
    ):
        cards = brute_force.matched_cards(quarter_pages, products)
        n_existing, products = len(products), brute_force.expected_harvest(
            cards, products
        )
        new_skus = [
            sku
            for *_, sku in collect_tuples(
                products[n_existing:], "page_id", "card_no", "sku"
            )
        ]
        inserted_in |= dict.fromkeys(new_skus, quarter)
        n_runs.update({*new_skus, *(card["sku"] for card in cards)})

    result = harvest.successive_harvests(spark, tiny_dir, warehouse)
    expected = [
        p | {"inserted_in": inserted_in.get(p["sku"]), "n_runs": n_runs[p["sku"]]}
        for p in products
    ]
    assert_rows_equal(result.drop("note", "row_no"), expected)
    assert [sku for _, sku in collect_tuples(result, "row_no", "sku")][
        -len(inserted_in) :
    ] == list(inserted_in)

    versions = warehouse.versions(tables.PRODUCTS)
    harvest.successive_harvests(spark, tiny_dir, warehouse)
    assert warehouse.versions(tables.PRODUCTS) == versions and len(versions) > 2
