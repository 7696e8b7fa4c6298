"""Test helpers for building small inputs and comparing results."""

import math
import re
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skuloom.queries.sql import build_statement
from skuloom.schemas import INPUT_TABLES


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            r if isinstance(r, dict) else dict(zip(arrow_schema.names, r))
            for r in records
        ],
        arrow_schema,
    )


def make_df(spark, schema, records):
    """Build a DataFrame. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_feed_records(*records):
    """Build feed records in the given order, merging each over valid defaults."""
    defaults = {
        "sku": "AB-10001",
        "name": "Beaker",
        "manufacturer": "Acme",
        "delivery_id": 1,
    }
    return [
        {**defaults, "src_order": position, **record}
        for position, record in enumerate(records, 1)
    ]


def make_product_records(*records):
    """Build catalog records in the given order, merging each over valid defaults."""
    defaults = {"name": "Beaker", "manufacturer": "Acme"}
    return [
        {**defaults, "sku": f"AB-{10000 + i}", "row_no": i, **record}
        for i, record in enumerate(records, 1)
    ]


@cache
def stored(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(result):
    """Collect a DataFrame or an iterable of records into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_tuples(result, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row[column] for column in columns) for row in rows(result)),
        key=_sort_key,
    )


@cache
def sql_rows(data_dir, name):
    """Run the named SQL statement on ``data_dir`` with DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(build_statement(name))).to_pylist()


def _sort_key(values):
    return [
        (
            (0, 0)
            if value is None
            else (1, str(value) if isinstance(value, (list, dict)) else value)
        )
        for value in values
    ]


def _close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected, columns=None):
    """Assert that rows match on ``columns`` (default: all columns of ``actual``), ignoring row order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    # Sort by float columns last so rounding errors do not affect which rows are compared.
    columns = sorted(
        columns or actual[0],
        key=lambda column: any(isinstance(row[column], float) for row in actual),
    )
    for actual_row, expected_row in zip(
        collect_tuples(actual, *columns), collect_tuples(expected, *columns)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\n  wanted {expected_row}"


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _iter_operators(plan):
    """Yield every operator in an executed plan, including those inside AQE query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_operators(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_operators(plan.plan())
    for i in range(plan.children().size()):
        yield from _iter_operators(plan.children().apply(i))


def sum_scan_metric(df, metric="numOutputRows"):
    """Execute ``df`` and sum a metric across its Parquet scans (default: rows decoded)."""
    df.collect()
    scans = (
        node
        for node in _iter_operators(df._jdf.queryExecution().executedPlan())
        if "parquet" in node.nodeName()
    )
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if scan.metrics().contains(metric)
    )


def stop(*_args, **_kwargs):
    """Simulate a job interruption when patched in for one of its steps."""
    raise InterruptedError


def assert_scalable(df):
    """Assert that the plan has no Cartesian or nested loop joins, row-at-a-time UDFs, or single-partition sorts."""
    unscalable_pattern = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
    assert not re.search(unscalable_pattern, plan := get_physical_plan(df)), plan
    return df
