"""Tests for the shared directory and plan checks, plus a helper for injecting task failures."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from skuloom.runtime import CHECKPOINT_SETTING, new_scratch_path, get_shared_dir
from tests.support import assert_scalable


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it emits its output."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("failure made up for the test")

    return df.mapInArrow(emit_then_fail, df.schema)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark, "example")


def test_cluster_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(9)
    for unscalable_df in (
        df.join(df.toDF("other")),
        df.selectExpr("row_number() OVER (ORDER BY -id)"),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)
