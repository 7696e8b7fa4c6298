"""Merge duplicate products that harvests inserted from cards with mistyped SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.operators.audit import RECONCILE_MESSAGE_TEMPLATES
from skuloom.operators.reconciliation import Reconciliation
from skuloom.plans import tables
from skuloom.plans.current import (
    CatalogSnapshot,
    folded_skus,
    for_update,
    publish_products,
)
from skuloom.sources.warehouse import Warehouse

_UPDATE_NAME = "reconcile"


def reconcile_catalog(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish a reconciled copy of the catalog and return the published table.

    Also publishes its full-text index, an audit log and the persistent mapping of merged SKUs that
    harvests can use. The copy is validated first and published last, so an interrupted run leaves
    the previous catalog active. It is recorded as an update, so previously applied harvests are
    still recognized. The job is idempotent: rerunning it on its output merges nothing and appends no text.
    """
    reconciliation = Reconciliation(catalog)
    return publish_products(
        for_update(warehouse, _UPDATE_NAME),
        reconciliation.catalog(),
        records={tables.FOLDED_SKUS: reconciliation.folds(folded_skus(warehouse))},
        reports=[
            lambda: tables.publish_audit_log(
                warehouse,
                tables.RECONCILE_LOG,
                reconciliation.decisions(),
                RECONCILE_MESSAGE_TEMPLATES,
            )
        ],
    )


def reconcile_current_catalog(warehouse: Warehouse) -> None:
    """Reconcile the current catalog unless it is unchanged since the last reconciliation."""
    snapshot = CatalogSnapshot(warehouse)
    if not snapshot.is_update(_UPDATE_NAME):
        reconcile_catalog(snapshot.products, warehouse)
