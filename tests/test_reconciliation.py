"""Tests for merging page-only products into their matching catalog products."""

from collections import Counter

import pytest

from skuloom import cli
from skuloom.operators.reconciliation import Reconciliation
from skuloom.plans import tables
from skuloom.plans.current import current_catalog, folded_skus, for_update, has_update
from skuloom.plans.reconcile import reconcile_catalog
from skuloom.queries.catalog import reconcile_page_products
from skuloom.queries.harvest import harvest_and_reconcile
from skuloom.sources.catalog import InvalidCatalogError, publish_catalog
from tests.brute_force import (
    expected_catalog,
    group_records,
    matched_cards,
    is_within_edit_distance,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    make_product_records,
    rows,
    stop,
    stored,
    collect_tuples,
)
from tests.test_harvest import make_card_html, pages

PAGE_ONLY = {"note": "from a page"}

PRODUCTS = make_product_records(
    {"sku": "AB-12345", "search_text": "Beaker"},
    {"sku": "AB-12354", "description": "older", "specs": ["a"], **PAGE_ONLY},
    {"sku": "ĄB-1234", "description": "newer", "specs": ["b"], **PAGE_ONLY},
    {"sku": "ab-12345", **PAGE_ONLY},
    {"sku": "AB-12346", "name": "Flask", **PAGE_ONLY},
    {"sku": "AB-12347", "manufacturer": "Other", **PAGE_ONLY},
    {"sku": "CD-70001", "description": "", "search_text": "its own"},
    {"sku": "CD-7000199", "description": "unwanted", **PAGE_ONLY},
    {"sku": "EF-55551"},
    {"sku": "EF-55552"},
    {"sku": "EF-55553", **PAGE_ONLY},
    {"sku": "G"},
    {"sku": "HI", "description": "", "note": ""},
)


def expected_reconciled_products(products):
    """Return the reconciled catalog by brute force, comparing each page-only product with every regular product."""
    result = {p["sku"]: p | {"folded_skus": [], "n_candidates": None} for p in products}
    regular_products = [p for p in products if p["note"] is None]
    for source in sorted(
        (p for p in products if p["note"] is not None), key=lambda p: p["row_no"]
    ):
        name_matches = [
            p
            for p in regular_products
            if (p["name"], p["manufacturer"])
            == (source["name"], source["manufacturer"])
        ]
        candidates = [
            p
            for p in name_matches
            if is_within_edit_distance(p["sku"], source["sku"], 2)
        ]
        result[source["sku"]]["n_candidates"] = len(candidates)
        if len(candidates) == 1:
            target = candidates[0]
            merged = result[candidates[0]["sku"]]
            merged["folded_skus"] = sorted(
                [*merged["folded_skus"], result.pop(source["sku"])["sku"]]
            )
            if target["description"] is None and source["description"] is not None:
                merged |= {
                    "description": source["description"],
                    "specs": source["specs"],
                }
                merged["description_source"] = f"harvester:{source['sku']} (folded)"
                if target["search_text"] is not None:
                    merged["search_text"] = (
                        f"{target['search_text']} | {source['description']}"
                    )
    return list(result.values())


def test_reconciliation_matches_brute_force_and_logs_every_page_product(
    spark, data_dir, warehouse
):
    products = stored(data_dir, "catalog_products")
    expected = expected_reconciled_products(products)
    assert_rows_equal(reconcile_page_products(spark, data_dir, warehouse), expected)

    merged = [
        {"sku": sku, "other_sku": p["sku"], "n": 1}
        for p in expected
        for sku in p["folded_skus"]
    ]
    unmerged = [
        {"sku": p["sku"], "other_sku": None, "n": p["n_candidates"]}
        for p in expected
        if p["note"] is not None
    ]
    assert merged and unmerged
    assert_rows_equal(
        warehouse.read(tables.RECONCILE_LOG).drop("event"), merged + unmerged
    )


def test_reconciles_edge_cases_without_broadcasts(spark, no_broadcasts):
    catalog_df = make_df(spark, "catalog_products", PRODUCTS)
    result = rows(Reconciliation(catalog_df).catalog())
    assert_rows_equal(result, expected_reconciled_products(rows(catalog_df)))
    first_row = collect_tuples(result, "sku", "folded_skus", "search_text")[0]
    assert first_row == (
        "AB-12345",
        ["AB-12354", "ab-12345", "ĄB-1234"],
        "Beaker | newer",
    )


def test_reruns_and_invalid_products_leave_current_catalog_unchanged(spark, warehouse):
    products_df = make_df(spark, "catalog_products", PRODUCTS)
    publish_catalog(for_update(warehouse, "earlier"), tables.PRODUCTS, products_df)
    for _ in range(2):
        cli.main(["reconcile", "--warehouse", warehouse.root])
    with pytest.raises(InvalidCatalogError):
        reconcile_catalog(
            make_df(spark, "catalog_products", make_product_records({"name": None})),
            warehouse,
        )

    assert current_catalog(warehouse).columns == products_df.columns
    assert_rows_equal(
        current_catalog(warehouse), expected_reconciled_products(rows(products_df))
    )
    assert has_update(warehouse, "earlier")


def test_alternating_harvest_and_reconciliation_matches_brute_force(
    spark, data_dir, warehouse
):
    dated_pages = [
        page | {"quarter": (page["fetched_at"].month - 1) // 3}
        for page in stored(data_dir, "snapshot_pages")
    ]
    products, redirects, n_redirected = (
        stored(data_dir, "catalog_products"),
        {},
        Counter(),
    )
    for _, quarter_pages in sorted(group_records(dated_pages, "quarter").items()):
        cards = matched_cards(quarter_pages, products, redirects)
        n_redirected.update(
            card["sku"] for card in cards if card["method"] == "redirected"
        )
        products = expected_reconciled_products(expected_catalog(cards, products))
        redirects |= {
            merged_sku: product["sku"]
            for product in products
            for merged_sku in product["folded_skus"]
        }
    for product in products:
        product["folded_skus"] = sorted(
            merged_sku for merged_sku, sku in redirects.items() if sku == product["sku"]
        )
        product["n_redirected"] = n_redirected[product["sku"]]

    result_df = harvest_and_reconcile(spark, data_dir, warehouse)
    assert redirects and n_redirected
    assert_rows_equal(result_df.drop("note", "row_no"), products)
    assert [sku for _, sku in collect_tuples(result_df, "row_no", "sku")] == [
        sku for _, sku in collect_tuples(products, "row_no", "sku")
    ]

    versions = warehouse.versions(tables.PRODUCTS)
    assert_rows_equal(harvest_and_reconcile(spark, data_dir, warehouse), result_df)
    assert warehouse.versions(tables.PRODUCTS) == versions
