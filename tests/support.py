"""Helpers for Parquet test datasets and order-insensitive row comparisons."""

import math
import tomllib
from datetime import UTC, datetime
from decimal import Decimal
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from rollbook.plans.scratch import materialize
from rollbook.queries import all_queries
from rollbook.schema import FEEDS, STUDENT_COURSES, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(6,2)": pa.decimal128(6, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_ENROLLMENT_STRUCT = pa.struct(
    {name: _ARROW_TYPES[dtype] for name, dtype in STUDENT_COURSES.types.items()}
)
_COLUMN_TYPES = {source.name: source.types for source in (*TABLES.values(), *FEEDS)} | {
    "import_rows": {
        "line_id": "bigint",
        "table_name": "string",
        "cells": "array<string>",
    }
}
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


class Dataset:
    """A directory of Parquet files holding the record tables, the request feeds and an extract."""

    def __init__(self, directory):
        self.folder = str(directory)

    @staticmethod
    def write(directory, tables):
        """Write rows, given as dicts or as tuples in column order. Omitted tables are written empty."""
        directory.mkdir(exist_ok=True)
        for name in _COLUMN_TYPES:
            write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
        return Dataset(directory)

    @cached_property
    def rows(self):
        return {
            name: pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            for name in _COLUMN_TYPES
        }

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in _COLUMN_TYPES:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_rows(path, table_name, rows):
    columns = _COLUMN_TYPES[table_name]
    schema = pa.schema(
        {
            name: _ARROW_TYPES.get(dtype, _ENROLLMENT_STRUCT)
            for name, dtype in columns.items()
        }
    )
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_enrollment(student_id, course_id, session="2022-2023", semester=1, grade="7"):
    return dict(
        zip(
            STUDENT_COURSES.columns,
            (student_id, course_id, session, semester, grade and Decimal(grade)),
        )
    )


def change(seq, op, old_row=None, new_row=None):
    received_at = datetime(2025, 7, 7, tzinfo=UTC)
    return {
        "seq": seq,
        "op": op,
        "old_row": old_row,
        "new_row": new_row,
        "received_at": received_at,
    }


def run_query_with_schema_check(spark, name, dataset):
    """Run a predefined query, assert its column names and types, and return the result."""
    result_df = all_queries()[name](spark, dataset.folder)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(RESULT_COLUMNS[name]).simpleString()
    )
    return result_df


def create_df(spark, rows):
    return materialize(spark.createDataFrame(pa.Table.from_pylist(rows)))


def collect_rows(df):
    return df.toArrow().to_pylist()


def plan_nodes(plan):
    """Yield every node of a non-adaptive physical plan."""
    yield plan
    for index in range(plan.children().size()):
        yield from plan_nodes(plan.children().apply(index))


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of rows shuffled. Adaptive query execution must be disabled."""
    df.collect()
    nodes = plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def collect_column(df, name):
    """Return a column's values ordered by ``seq``."""
    return [row[name] for row in collect_rows(df.orderBy("seq"))]


def assert_same_rows(df, expected, missing=None):
    """Assert that ``df`` matches the expected dicts in any order. Absent keys default to ``missing``."""
    actual_rows = _sort_rows([list(row.values()) for row in collect_rows(df)])
    expected_rows = _sort_rows(
        [[row.get(name, missing) for name in df.columns] for row in expected]
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_match, left, right))
    ]
    assert (
        mismatches[:5] == []
    ), f"{len(mismatches)} rows of {df.columns} differ, first {mismatches[:5]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows of {df.columns}, expected {len(expected_rows)}"


def assert_same_tables(records, registrar):
    for name, rows in registrar.tables().items():
        assert_same_rows(records[name], rows)


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value in row if not isinstance(value, (float, Decimal))]
        ),
    )


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
