"""Parsing and validation of text extracts, where each line holds a table name and a row's cells as strings.

The field specs are embedded in the query plan as a single literal, so all eight tables are read in
one scan. Each valid cell is *normalized* to the string form of its typed value (``' +03'`` becomes
``'3'``, ``'7.5'`` becomes ``'7.50'``), so values of any type and table can be compared, grouped and
joined in the same column. A cell that exceeds its column width or cannot be parsed becomes null.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_size,
    arrays_zip,
    expr,
    forall,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    rtrim,
    transform,
    when,
    zip_with,
)

from rollbook.functions.numbers import INTEGER_PATTERN, parse_integer
from rollbook.functions.rules import (
    ROW,
    RowLike,
    any_of,
    nested_literal,
    first_match,
    is_true,
)
from rollbook.schema import DECIMAL_PLACES, TABLES, Table

DECIMAL_PATTERN = r"\A *[+-]?[0-9]+([.][0-9]+)? *\z"
# Matches a decimal with a non-zero digit beyond the stored scale.
NEEDS_ROUNDING_PATTERN = rf"[.][0-9]{{{DECIMAL_PLACES}}}0*[1-9]"

_FIELD_SPECS = {
    name: [
        asdict(f)
        | {"required": f.name in table.required, "in_key": f.name in table.key}
        for f in table.fields
    ]
    for name, table in TABLES.items()
}
_FIELD_SPECS_TYPE = (
    "map<string, array<struct<name string, kind string, width int, "
    "required boolean, `unique` boolean, parent string, in_key boolean>>>"
)


def get_field_specs() -> Column:
    """Return the field specs of a line's table as ``Field``-like structs, or null for an unknown table."""
    return nested_literal(_FIELD_SPECS, _FIELD_SPECS_TYPE)[ROW.table_name]


def is_well_formed() -> Column:
    """Return whether a line names a record table and has one cell per column. Never null."""
    return is_true(array_size("cells") == array_size(get_field_specs()))


def cells(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per ``cell``, with its field spec and normalized ``value``.

    If ``lines`` has a ``texts`` column from ``normalize_line_values``, it is reused to avoid reparsing.
    """
    is_parsed = "texts" in lines.columns
    values = (ROW.texts if is_parsed else ROW.cells).alias("value")
    zipped = arrays_zip(
        ROW.cells.alias("cell"), get_field_specs().alias("declared"), values
    )
    cells_df = (
        lines.where(is_well_formed())
        .select("line_id", "table_name", inline(zipped))
        .selectExpr("line_id", "table_name", "cell", "declared.*", "value")
        .withColumnRenamed("name", "column_name")
    )
    return (
        cells_df
        if is_parsed
        else cells_df.withColumn("value", _normalize_cell(ROW.cell, ROW))
    )


def normalize_line_values() -> Column:
    """Return an array of a line's normalized cell values, or null if the line is malformed."""
    return when(is_well_formed(), zip_with("cells", get_field_specs(), _normalize_cell))


def extract_line_key() -> Column:
    """Return an array of a line's normalized primary key values, or null if the line is malformed."""
    pairs = arrays_zip(ROW.cells.alias("cell"), get_field_specs().alias("declared"))
    key_pairs = F.filter(pairs, lambda pair: pair.declared.in_key)
    return when(
        is_well_formed(),
        transform(key_pairs, lambda pair: _normalize_cell(pair.cell, pair.declared)),
    )


def is_key_complete(key: Column) -> Column:
    """Return whether a key from ``extract_line_key`` is non-null and has no null elements."""
    return is_true(forall(key, isnotnull))


def lacks_required_cell() -> Column:
    """Return whether a well-formed line has a null cell in a key or required column."""
    missing_flags = zip_with(
        "cells",
        get_field_specs(),
        lambda cell, declared: cell.isNull() & declared.required,
    )
    return array_contains(missing_flags, True)


def has_invalid_cell(normalized_values: Column) -> Column:
    """Return whether a line has an oversized or unparseable cell, given its ``normalize_line_values`` output."""
    return array_size(array_compact(normalized_values)) < array_size(
        array_compact("cells")
    )


def classify_invalid_cell() -> Column:
    """Return the error code for a row from ``cells`` that has a non-null ``cell`` but a null ``value``."""
    return first_match(
        (ROW.kind.isin("char", "varchar"), "too_wide"),
        (ROW.cell.rlike(INTEGER_PATTERN), "does_not_fit"),
        (ROW.cell.rlike(DECIMAL_PATTERN) & (ROW.kind == "decimal"), "does_not_fit"),
    ).otherwise("not_a_number")


class LineAccessor:
    """Column accessor for one table's lines: ``line["grade"]`` is the typed value, ``line.cell("grade")`` the raw text."""

    def __init__(self, table: Table):
        self._table = table

    def __getitem__(self, column: str) -> Column:
        field = self._table[column]
        return _CELL_PARSERS[field.kind](self.cell(column), lit(field.width)).cast(
            field.spark_type
        )

    def cell(self, column: str) -> Column:
        return get("cells", self._table.columns.index(column))

    def applies(self) -> Column:
        """Return whether a line belongs to this table and is well-formed."""
        return (ROW.table_name == self._table.name) & (
            array_size("cells") == len(self._table.fields)
        )


def fails_check() -> Column:
    """Return whether a well-formed line violates any check constraint. Never null."""
    accessors = (
        (table, LineAccessor(table)) for table in TABLES.values() if table.checks
    )
    return any_of(
        accessor.applies() & table.fails_check(accessor)
        for table, accessor in accessors
    )


def typed_column_exprs(table: Table) -> list[str]:
    """Return SQL expressions that cast ``texts`` (from ``normalize_line_values``) to the columns of ``table``."""
    return [
        f"CAST(texts[{index}] AS {f.spark_type}) AS {f.name}"
        for index, f in enumerate(table.fields)
    ]


def to_text_array(columns: list[str]) -> Column:
    """Cast typed columns to an array of normalized strings."""
    return expr(
        "array({})".format(", ".join(f"CAST({name} AS string)" for name in columns))
    )


def row_key(table: Table) -> Column:
    """Return a stored row's primary key as a pipe-delimited string."""
    return array_join(to_text_array(table.key), "|")


def _parse_decimal(text: Column, digits: Column) -> Column:
    number = text.try_cast(f"decimal(18,{DECIMAL_PLACES})")
    is_exact = text.rlike(DECIMAL_PATTERN) & ~text.rlike(NEEDS_ROUNDING_PATTERN)
    return when(
        is_exact & (F.abs(number) < F.pow(lit(10), digits - DECIMAL_PLACES)),
        number.cast("string"),
    )


# Parsers by column type. Each takes the raw text and declared width and returns the normalized string.
_CELL_PARSERS = {
    "char": lambda text, width: when(length(rtrim(text)) <= width, rtrim(text)),
    "varchar": lambda text, width: when(
        length(rtrim(text)) <= width, left(text, width)
    ),
    "text": lambda text, _: text,
    "integer": lambda text, _: parse_integer(text).cast("string"),
    "decimal": _parse_decimal,
}


def _normalize_cell(text: Column, declared: RowLike) -> Column:
    return first_match(
        *(
            (declared.kind == kind, parse(text, declared.width))
            for kind, parse in _CELL_PARSERS.items()
        )
    )
