"""Validate typed record tables against all schema constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit

from rollbook.functions.rules import ROW, first_match
from rollbook.plans.joins import union_all
from rollbook.records import Records
from rollbook.schema import TABLES, Table
from rollbook.sources.extracts import row_key


def find_violations(records: Records) -> DataFrame:
    """Return one row per violated constraint and offending ``value``, with the number of affected ``rows``.

    The value is the row's key, the duplicated key or unique value, or the missing parent key.
    Child rows are aggregated by foreign key before joining, so a hot key contributes only one row.
    """
    violations = []
    for name, table in TABLES.items():
        df = records[name]
        violations += [
            _find_row_violations(df, table),
            _find_duplicate_keys(df, table, "primary_key", table.key),
        ]
        violations += [
            _find_duplicate_keys(df, table, "unique", [field.name])
            for field in table.fields
            if field.unique
        ]
        for field in table.fields:
            if field.parent:
                parent_keys = (
                    records[field.parent]
                    .select(*TABLES[field.parent].key)
                    .toDF(field.name)
                )
                orphans = (
                    df.groupBy(field.name)
                    .count()
                    .dropna()
                    .join(parent_keys, field.name, "left_anti")
                )
                violations.append(
                    _to_violation_rows(
                        orphans,
                        table,
                        lit("foreign_key"),
                        ROW[field.name],
                        ROW["count"],
                    )
                )
    return union_all(violations)


def _find_row_violations(df: DataFrame, table: Table) -> DataFrame:
    rule = first_match(
        (table.too_wide(ROW), "type"),
        (table.lacks_value(ROW), "not_null"),
        (table.fails_check(ROW), "check"),
    )
    return _to_violation_rows(
        df.where(rule.isNotNull()), table, rule, row_key(table), lit(1)
    )


def _find_duplicate_keys(
    df: DataFrame, table: Table, rule: str, columns: list[str]
) -> DataFrame:
    duplicates = (
        df.dropna(subset=columns).groupBy(*columns).count().where(ROW["count"] > 1)
    )
    return _to_violation_rows(
        duplicates, table, lit(rule), concat_ws("|", *columns), ROW["count"]
    )


def _to_violation_rows(
    df: DataFrame, table: Table, rule: Column, value: Column, row_count: Column
) -> DataFrame:
    return df.select(lit(table.name), rule, value, row_count.cast("bigint")).toDF(
        "table_name", "rule", "value", "rows"
    )
