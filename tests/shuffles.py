"""Helpers for inspecting shuffle metrics in a job's executed plans."""

from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from skuloom.sources.warehouse import Warehouse
from tests.support import _iter_operators


def get_operator_metrics(dfs, node_suffix, metric):
    """Return (column names, metric value) for each operator whose name ends with ``node_suffix``.

    The DataFrames must already have been executed.
    """
    operators = (
        op
        for df in dfs
        for op in _iter_operators(df._jdf.queryExecution().executedPlan())
    )
    matching_operators = (
        op
        for op in operators
        if op.nodeName().endswith(node_suffix) and op.metrics().contains(metric)
    )
    return [
        (set(op.schema().fieldNames()), op.metrics().apply(metric).value())
        for op in matching_operators
    ]


def get_shuffle_row_counts(dfs, *columns):
    """Return the number of rows written by each shuffle whose schema includes all of the given columns."""
    return [
        n_rows
        for names, n_rows in get_operator_metrics(
            dfs, "Exchange", "shuffleRecordsWritten"
        )
        if names >= set(columns)
    ]


@contextmanager
def checkpointed():
    """Capture the DataFrames checkpointed within the context."""
    captured_dfs = []
    original_checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: captured_dfs.append(df) or original_checkpoint(df),
        )
        yield captured_dfs


@contextmanager
def published(table_name):
    """Capture the DataFrames published to ``table_name``, then re-execute them on exit to populate their metrics."""
    captured_dfs, original_draft = [], Warehouse.draft

    def spy_draft(warehouse, name, df, *args, **kwargs):
        captured_dfs.extend([df.select("*")] if name == table_name else [])
        return original_draft(warehouse, name, df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "draft", spy_draft)
        yield captured_dfs
    for df in captured_dfs:
        df.collect()
