"""Helpers for writing rules as Column expressions."""

import json
import operator
from collections.abc import Iterable
from functools import cache, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, when

from rollbook.policy import Policy

# Any object that supports Column lookup by name: ``ROW``, a struct Column or a dict of Columns.
RowLike = Any


class _CurrentRow:
    """Struct-style accessor for top-level columns, so the same rule works on both rows and structs."""

    _column = staticmethod(cache(col))

    def __getitem__(self, name: str) -> Column:
        return self._column(name)

    def __getattr__(self, name: str) -> Column:
        if name.startswith("_"):
            raise AttributeError(name)
        return self._column(name)


ROW = _CurrentRow()

VERDICT_COLUMNS = ["seq", "accepted", "reason", "message"]


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. The result is never null."""
    conditions = list(conditions)
    return is_true(reduce(operator.or_, conditions)) if conditions else lit(False)


def first_match(*cases: tuple[Column, str | Column | None]) -> Column:
    """Return the value for the first true condition, or null. A null condition never matches."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def composite_key(columns: list[str]) -> Column:
    """Combine columns into a struct key that is null if any of the columns is null."""
    return when(~any_of(col(name).isNull() for name in columns), struct(*columns))


def with_reason(requests: DataFrame, reason: Column) -> DataFrame:
    """Add the ``reason`` and ``accepted`` columns. A request is accepted if and only if its reason is null."""
    return requests.withColumn("reason", reason).withColumn(
        "accepted", ROW.reason.isNull()
    )


def with_verdict(requests: DataFrame, reason: Column, policy: Policy) -> DataFrame:
    """Add the ``reason``, ``accepted`` and user-facing ``message`` columns."""
    messages = nested_literal(policy.messages, "map<string,string>")
    return with_reason(requests, reason).withColumn("message", messages[ROW.reason])


def nested_literal(value: dict | list, spark_type: str) -> Column:
    """Convert a nested Python value to a single literal that the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), spark_type)
