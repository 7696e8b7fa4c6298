"""Tests for the CSV and HTML file sources and the warehouse."""

import hashlib
import os
import random

import pytest
from pyspark.errors import PySparkException

from skuloom.operators.dedup import merge_by_sku
from skuloom.sources.catalog import InvalidCatalogError, publish_catalog
from skuloom.sources.warehouse import Warehouse
from tests.support import make_df, make_product_records, rows, collect_tuples

HEADER = "nazwa,nr_katalogowy,producent,kategoria,opakowanie,cena,atrybuty_dodatkowe"


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


@pytest.mark.parametrize(
    "fault",
    [{"sku": "AB-10001"}, {"sku": None}, {"name": None}, {"manufacturer": None}],
)
def test_invalid_catalog_does_not_replace_published_catalog(spark, warehouse, fault):
    publish_catalog(
        warehouse,
        "products",
        make_df(spark, "catalog_products", make_product_records({})),
    )
    with pytest.raises(InvalidCatalogError):
        publish_catalog(
            warehouse,
            "products",
            make_df(spark, "catalog_products", make_product_records({}, fault)),
        )
    assert warehouse.read("products").count() == 1


def test_publish_is_atomic_and_can_overwrite_its_source_table(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")
    warehouse.publish("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.publish(
            "numbers", spark.range(100).filter("assert_true(id < 99) IS NULL")
        )
    next_run = Warehouse(spark, warehouse.root, "2025-01-02")
    assert not next_run.has_published("numbers")
    next_run.publish("numbers", next_run.read("numbers").selectExpr("id + 10 AS id"))
    assert next_run.has_published("numbers")
    assert collect_tuples(warehouse.read("numbers"), "id") == [(10,), (11,), (12,)]
    assert collect_tuples(next_run.read("numbers", warehouse.run_id), "id") == [
        (0,),
        (1,),
        (2,),
    ]
