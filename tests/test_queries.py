"""Compare each built-in query that has a SQL definition with the result of that SQL in DuckDB."""

import inspect
import re

import pytest

from rollbook.queries import all_queries
from tests.support import Dataset, assert_same_rows, run_query_with_schema_check


def queries_with_sql():
    for name, query in all_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data, query, sql):
    expected = data.sql(sql)
    assert expected, "the data must give the query something to find"

    result = run_query_with_schema_check(spark, query.__name__, data)

    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.slow
@pytest.mark.parametrize("name", all_queries())
def test_empty_tables_return_empty_result(spark, name, tmp_path):
    assert (
        run_query_with_schema_check(spark, name, Dataset.write(tmp_path, {})).collect()
        == []
    )
