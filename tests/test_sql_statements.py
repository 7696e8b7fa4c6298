"""Every query that has a SQL statement must return exactly that statement's rows."""

import pytest

from skuloom.queries import catalog, feed, harvest, quality, search, text
from skuloom.queries.sql import list_statement_names
from tests.support import assert_rows_equal, assert_scalable, sql_rows

QUERIES_WITH_SQL = [
    getattr(module, name)
    for module in (
        feed,
        quality,
        catalog,
        harvest,
        text,
        search,
    )
    for name in list_statement_names()
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_statement(spark, data_dir, query):
    expected = sql_rows(data_dir, query.__name__)
    result_df = assert_scalable(query(spark, data_dir))
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
