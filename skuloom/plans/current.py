"""Read and publish the current catalog: the latest version of the product table, whichever job wrote it.

A job either replaces the catalog or updates it. An update's run id identifies the change it applied,
so the table's version history records which updates the catalog already contains.

Indexes, models and record tables are scoped to one catalog version: they are published and resolved only
under a run id derived from its token. A job writes them before the catalog's commit marker, so they
become visible to readers atomically, even if the job fails partway through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skuloom.operators.catalog_changes import as_catalog, number_inserts
from skuloom.operators.postings import build_postings
from skuloom.plans import tables
from skuloom.plans.indexes import (
    save_keyword_index_delta,
    extend_keyword_index_delta,
    save_keyword_index,
)
from skuloom.runtime import run_concurrently
from skuloom.sources.catalog import get_catalog_bucket_spec, check_catalog
from skuloom.sources.warehouse import StagedVersion, Version, Warehouse
from skuloom.streaming.sinks import KeyedTable

_UPDATE_PREFIX = "update."

# Run ids of the versions that point the catalog at a streaming table.
FEED_STREAM = "stream"
PAGE_STREAM = "stream.pages"
_CATALOG_CONVERTERS = {FEED_STREAM: as_catalog, PAGE_STREAM: number_inserts}


def _owner_id(version: Version) -> str:
    return f"{tables.PRODUCTS}.{version.token}"


def _recent_updates(warehouse: Warehouse) -> list[Version]:
    """Return the versions published since the catalog was last replaced, newest first."""
    newest_first = reversed(warehouse.versions(tables.PRODUCTS))
    return list(
        takewhile(
            lambda version: version.run_id.startswith(_UPDATE_PREFIX), newest_first
        )
    )


class CatalogSnapshot:
    """A point-in-time view of the catalog, with access to the tables scoped to that version."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._version = warehouse.latest(tables.PRODUCTS)
        run_id = self._version.run_id
        self._streamed = (
            streamed_products(warehouse, run_id)
            if run_id in _CATALOG_CONVERTERS
            else None
        )
        self._batch = self._streamed and self._streamed.last_batch()

    @cached_property
    def products(self) -> DataFrame:
        """The products, excluding the audit columns added by an upsert or reconciliation."""
        if self._streamed:
            return _CATALOG_CONVERTERS[self._version.run_id](
                self._streamed.read(before=self._batch + 1)
            )
        return self._warehouse.load(self._version).drop(
            "action", "folded_skus", "n_candidates"
        )

    @property
    def belongings(self) -> Warehouse:
        """The warehouse scoped to this snapshot, used to publish and load its indexes and models."""
        return self._warehouse.for_run(
            _owner_id(self._version)
            + ("" if self._batch is None else f".{self._batch}")
        )

    def is_update(self, update_name: str) -> bool:
        """Return whether the named update is the most recent change to the catalog."""
        return self._version.run_id == _UPDATE_PREFIX + update_name


def current_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the products in the current catalog."""
    return CatalogSnapshot(warehouse).products


def _read_record_table(
    warehouse: Warehouse, table_name: str, catalog_versions: Sequence[Version]
) -> DataFrame:
    """Read a record table from the first of ``catalog_versions`` that has it, or return an empty DataFrame."""
    paths_by_run_id = {
        version.run_id: version.path for version in warehouse.versions(table_name)
    }
    paths = [
        paths_by_run_id[run_id]
        for run_id in map(_owner_id, catalog_versions)
        if run_id in paths_by_run_id
    ]
    return warehouse.spark.read.schema(tables.RECORD_SCHEMAS[table_name]).parquet(
        *paths[:1]
    )


def applied_pages(warehouse: Warehouse) -> DataFrame:
    """Return ``(url, digest, crawl_no)`` for the content last applied per URL. Resets when the catalog is replaced."""
    return _read_record_table(
        warehouse, tables.APPLIED_PAGES, _recent_updates(warehouse)
    )


def folded_skus(warehouse: Warehouse) -> DataFrame:
    """Return ``(folded_sku, sku, n_redirected)`` for every SKU ever merged. Persists when the catalog is replaced."""
    return _read_record_table(
        warehouse, tables.FOLDED_SKUS, warehouse.versions(tables.PRODUCTS)[::-1]
    )


def for_update(warehouse: Warehouse, update_name: str) -> Warehouse:
    """Return a warehouse scoped to the named update, for publishing the resulting catalog."""
    return warehouse.for_run(_UPDATE_PREFIX + update_name)


def has_update(warehouse: Warehouse, update_name: str) -> bool:
    """Return whether the named update has been applied since the catalog was last replaced."""
    return any(
        version.run_id == _UPDATE_PREFIX + update_name
        for version in _recent_updates(warehouse)
    )


def _find_latest_owner(warehouse: Warehouse, table_name: str) -> Version | None:
    """Return the latest catalog version that owns a version of the named table, if any."""
    owner_ids = {version.run_id for version in warehouse.versions(table_name)}
    newest_first = reversed(warehouse.versions(tables.PRODUCTS))
    return next(
        (version for version in newest_first if _owner_id(version) in owner_ids), None
    )


def _index_products(warehouse: Warehouse, draft: StagedVersion) -> None:
    """Publish a catalog's full-text index. Updates write a delta over the last full index, for at most two layers."""
    scoped_warehouse = warehouse.for_run(_owner_id(draft.version))
    base_owner, delta_owner = (
        _find_latest_owner(warehouse, name)
        for name in (tables.POSTINGS, tables.AMENDED_POSTINGS)
    )
    if not base_owner or not warehouse.run_id.startswith(_UPDATE_PREFIX):
        save_keyword_index(build_postings(draft.rows, sized=True), scoped_warehouse)
        return
    has_delta = delta_owner and delta_owner.number > base_owner.number
    if not (
        has_delta
        and extend_keyword_index_delta(
            warehouse.load(delta_owner),
            _owner_id(delta_owner),
            draft.rows,
            scoped_warehouse,
        )
    ):
        save_keyword_index_delta(
            warehouse.load(base_owner),
            _owner_id(base_owner),
            draft.rows,
            scoped_warehouse,
        )


def publish_products(
    warehouse: Warehouse,
    *parts: DataFrame,
    records: Mapping[str, DataFrame] | None = None,
    reports: Sequence[Callable[[], object]] = (),
    index: bool = True,
) -> DataFrame:
    """Publish the union of ``parts`` as the current catalog, and return it as written.

    Products are bucketed by SKU, and a part that was read from those buckets is not shuffled.
    The ``records`` tables and, if ``index`` is set, a full-text index are scoped to the new version.
    ``reports`` run concurrently. If any step fails, the current catalog is left unchanged.
    """
    bucket_spec = get_catalog_bucket_spec(parts[0])

    def stage_version() -> StagedVersion:
        products = reduce(DataFrame.unionByName, map(bucket_spec.arrange, parts))
        draft = warehouse.draft(tables.PRODUCTS, products, buckets=bucket_spec)
        scoped_warehouse = warehouse.for_run(_owner_id(draft.version))
        tasks = [
            partial(scoped_warehouse.publish, table_name, df)
            for table_name, df in (records or {}).items()
        ]
        if index:
            tasks.append(partial(_index_products, warehouse, draft))
        run_concurrently(warehouse.spark, partial(check_catalog, draft.rows), *tasks)
        return draft

    return run_concurrently(warehouse.spark, stage_version, *reports)[0].publish()


def streamed_products(warehouse: Warehouse, stream: str) -> KeyedTable:
    """Return the product table maintained by ``FEED_STREAM`` or ``PAGE_STREAM``."""
    if stream == PAGE_STREAM:
        return KeyedTable(
            warehouse, tables.ENRICHED_PRODUCTS, ["sku"], check_catalog, col("sku")
        )
    return KeyedTable(
        warehouse, tables.STREAMED_PRODUCTS, ["name", "sku"], check_catalog, col("name")
    )


def follow_stream(warehouse: Warehouse, stream: str) -> None:
    """Make a stream's product table the current catalog until another job publishes one."""
    versions = warehouse.versions(tables.PRODUCTS)
    if not versions or versions[-1].run_id != stream:
        warehouse.for_run(stream).publish_marker(tables.PRODUCTS)
