"""Fixtures for the shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from skuloom.operators.lookup import BROADCAST_LIMIT_SETTING
from skuloom.session import build_session
from skuloom.sources.warehouse import Warehouse
from tests.support import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # On a few thousand rows, compilation takes longer than execution.
        "spark.sql.codegen.wholeStage": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # Use an unusual UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def only_scalable_plans(monkeypatch):
    """Assert that every DataFrame checkpointed or published during a test has a scalable query plan."""
    original_checkpoint = DataFrame.checkpoint
    original_draft = Warehouse.draft

    def checked_draft(warehouse, name, df, *args, **kwargs):
        return original_draft(warehouse, name, assert_scalable(df), *args, **kwargs)

    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(assert_scalable(df))
    )
    monkeypatch.setattr(Warehouse, "draft", checked_draft)


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join uses its large-table code path."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
