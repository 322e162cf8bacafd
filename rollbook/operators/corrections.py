"""Update and delete individual records as if extract lines were applied sequentially in ``line_id`` order.

Keys are immutable and nothing cascades, so most rules can be checked against the stored tables alone.
Only unique constraints make edits interdependent: an accepted edit frees its row's old value for a later
edit. Running reference counts per value resolve this without collecting all edits of a row or value in
one partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    count_if,
    exists,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    stack,
    struct,
    transform,
    when,
)

from rollbook.functions.numbers import coalesce_zero
from rollbook.functions.rules import ROW, any_of, first_match, is_true, with_reason
from rollbook.operators.loading import as_lines
from rollbook.plans.iteration import iterate_to_fixpoint
from rollbook.plans.joins import semi_join, lookup, union_all
from rollbook.plans.ordering import Queues
from rollbook.plans.scratch import materialize
from rollbook.plans.sieve import Sieve
from rollbook.records import Change, Decision, Patch, Records
from rollbook.schema import (
    COURSE_OFFERS,
    COURSES,
    DEPARTMENT,
    PROFESSOR,
    STUDENT,
    STUDENT_COURSES,
    TABLES,
    Table,
)
from rollbook.sources import extracts

EDITABLE = (DEPARTMENT, STUDENT, COURSES, PROFESSOR, COURSE_OFFERS)
DELETABLE = (STUDENT, COURSES, PROFESSOR)
# Student columns that are read-only here; only enrollments and transfers change them.
_KEPT_BY_STUDENTS = ("tot_credits", "dept_id")
# Child tables whose rows block a delete, keyed by the name of their reference count column.
_REFERRERS = {"enrollments": STUDENT_COURSES, "offerings": COURSE_OFFERS}
_LINE = ["line_id", "table_name", "cells"]


def select_valid_lines(extract: DataFrame, tables: tuple[Table, ...]) -> DataFrame:
    """Return the well-formed extract lines that belong to ``tables``."""
    return extract.where(
        any_of(extracts.LineAccessor(table).applies() for table in tables)
    )


def edit(records: Records, extract: DataFrame) -> Decision:
    """Update department, student, course, professor and offering rows from the lines with matching keys.

    Only schema constraints are enforced. Each verdict lists its ``changed_columns`` in schema order.
    """
    cases = _build_edit_cases(records, select_valid_lines(extract, EDITABLE))
    cases = cases.join(_find_unique_conflicts(records, cases), "seq", "left")
    reason = coalesce(
        "fault",
        first_match((ROW.clashes, "duplicate_key"), (ROW.dangling, "foreign_key")),
    )
    verdicts = Queues.measure(cases, ROW.record).last_earlier(
        with_reason(cases, reason), "edited", when(ROW.accepted, ROW.texts)
    )
    previous_values = coalesce("edited", "stored")
    changed_columns = F.filter(
        extracts.get_field_specs()["name"],
        lambda _, index: ROW.accepted
        & ~ROW.texts[index].eqNullSafe(previous_values[index]),
    )
    verdicts = materialize(
        verdicts.select(
            *_LINE,
            "accepted",
            "reason",
            changed_columns.alias("changed_columns"),
            "texts"
        )
    )

    def build_patch(table: Table) -> Patch:
        edits = verdicts.where(
            (ROW.table_name == table.name) & (size("changed_columns") > 0)
        )
        edits_by_key = edits.selectExpr(
            "line_id", *extracts.typed_column_exprs(table)
        ).groupBy(*table.key)
        return Patch.of(
            table.key,
            edits_by_key.agg(
                max_by(struct(*table.columns), "line_id").alias("row")
            ).select("row.*"),
        )

    return Decision(
        verdicts.drop("texts"),
        Change(patched={table.name: build_patch(table) for table in EDITABLE}),
    )


def delete(records: Records, extract: DataFrame) -> Decision:
    """Delete the student, course and professor rows that match the lines' keys, unless they are referenced.

    Each verdict counts the referencing ``enrollments`` and ``offerings``. Deletes do not cascade.
    """
    lines = materialize(
        select_valid_lines(extract, DELETABLE).withColumn(
            "record", _record_key(ROW.table_name, extracts.extract_line_key())
        )
    )
    lines = lines.select("*", _record_key_string(ROW.table_name, ROW.record.key))
    stored_keys = as_lines(records, DELETABLE).select(
        _record_key_string(ROW.table_name, ROW.key)
    )
    references = union_all(
        records[table.name].select(
            _record_key_string(lit(field.parent), ROW[field.name]),
            lit(name).alias("by"),
        )
        for name, table in _REFERRERS.items()
        for field in table.fields
        if field.parent
    )
    # Filter to the requested keys and aggregate before joining, so a hot course key costs one row per task.
    key_filter = Sieve.of(lines, ROW.label)
    count_exprs = (count_if(ROW.by == name).alias(name) for name in _REFERRERS)
    reference_counts = (
        key_filter.keep(references, ROW.label).groupBy("label").agg(*count_exprs)
    )
    first_lines = lines.groupBy("label").agg(F.min("line_id").alias("first_line"))
    key_stats = semi_join(first_lines, key_filter.keep(stored_keys, ROW.label)).join(
        reference_counts, "label", "left"
    )

    is_referenced = any_of(ROW[name] > 0 for name in _REFERRERS)
    reason = first_match(
        (is_referenced, "foreign_key"),
        (~ROW.line_id.eqNullSafe(ROW.first_line), "not_found"),
    )
    verdicts = with_reason(lookup(lines, key_stats, "label"), reason).fillna(
        0, list(_REFERRERS)
    )
    verdicts = materialize(
        verdicts.select(*_LINE, "accepted", "reason", *_REFERRERS, "record")
    )

    def build_patch(table: Table) -> Patch:
        deleted = verdicts.where(ROW.accepted & (ROW.table_name == table.name))
        return Patch.of(
            table.key, remove=deleted.select(ROW.record.key[0]).toDF(*table.key)
        )

    return Decision(
        verdicts.drop("record"),
        Change(patched={table.name: build_patch(table) for table in DELETABLE}),
    )


def _record_key(table_name: Column, key: Column) -> Column:
    return struct(table_name.alias("table_name"), key.alias("key")).alias("record")


def _record_key_string(table_name: Column, key: Column) -> Column:
    """Encode a single-column record key as a string, which is far cheaper to group and sort than a ``_record_key``."""
    return concat_ws("|", key, table_name).alias("label")


def _build_edit_cases(records: Records, lines: DataFrame) -> DataFrame:
    """Enrich each edit with its ``stored`` row, its resulting values (``texts``) and order-independent errors."""

    def override_read_only(values: Column, overrides: Column) -> Column:
        def select_value(value: Column, index: Column) -> Column:
            is_read_only = (ROW.table_name == STUDENT.name) & index.isin(
                [*map(STUDENT.columns.index, _KEPT_BY_STUDENTS)]
            )
            return when(is_read_only, get(overrides, index)).otherwise(value)

        return transform(values, select_value)

    edits = lines.withColumns(
        {"given": ROW.cells, "cells": override_read_only(ROW.cells, array())}
    )
    edits = edits.select(
        "*",
        extracts.normalize_line_values().alias("texts"),
        _record_key(ROW.table_name, extracts.extract_line_key()),
    )
    stored_rows = as_lines(records, EDITABLE).select(
        _record_key(ROW.table_name, ROW.key), ROW.cells.alias("stored")
    )
    required_values = F.filter(
        override_read_only(ROW.texts, ROW.stored),
        lambda _, index: extracts.get_field_specs()[index].required,
    )
    error_reason = first_match(
        (extracts.has_invalid_cell(ROW.texts), "malformed"),
        (ROW.stored.isNull(), "not_found"),
        (exists(required_values, isnull), "not_null"),
        (extracts.fails_check(), "check"),
    )
    derived_columns = {
        "seq": ROW.line_id,
        "fault": error_reason,
        "texts": override_read_only(ROW.texts, ROW.stored),
        "tested": ROW.texts,
    }
    cases = materialize(
        lookup(edits, stored_rows, "record")
        .withColumns(derived_columns | {"cells": ROW.given})
        .drop("given")
    )

    parent_tables = {
        field.parent for table in EDITABLE for field in table.fields if field.parent
    }
    parent_keys = as_lines(
        records, [TABLES[name] for name in sorted(parent_tables)]
    ).select(_record_key(ROW.table_name, ROW.key))
    references = _explode_values(cases, "tested").dropna(subset=["value", "parent"])
    orphans = lookup(
        references.select("seq", _record_key(ROW.parent, array("value"))),
        parent_keys,
        "record",
        "left_anti",
    )
    orphan_flags = materialize(
        orphans.select("seq", lit(True).alias("dangling")).distinct()
    )
    return (
        cases.drop("tested").join(orphan_flags, "seq", "left").fillna(False, "dangling")
    )


def _explode_values(lines: DataFrame, texts: str) -> DataFrame:
    """Explode the ``texts`` column into one row per ``value``, with its index (``place``) and column constraints."""
    exploded = lines.select("*", posexplode(texts).alias("place", "value"))
    return exploded.withColumns(
        {
            name: extracts.get_field_specs()[ROW.place][name]
            for name in ("unique", "parent")
        }
    )


def _find_unique_conflicts(records: Records, cases: DataFrame) -> DataFrame:
    """For each edit without a ``fault``, flag in ``clashes`` whether it violates a unique constraint when applied in order."""

    def build_unique_key(value: Column) -> Column:
        return when(
            value.isNotNull(), struct("table_name", "place", value.alias("value"))
        ).alias("claim")

    candidates = _explode_values(cases.where(ROW.fault.isNull()), "texts").where(
        "`unique`"
    )
    stored_key = build_unique_key(ROW.stored[ROW.place]).alias("held")
    candidates = candidates.select(
        "seq", "record", "place", "dangling", build_unique_key(ROW.value), stored_key
    )
    existing_keys = (
        _explode_values(as_lines(records, EDITABLE), "cells")
        .where("`unique`")
        .select(build_unique_key(ROW.value))
    )
    reference_counts = (
        semi_join(existing_keys, candidates.select("claim"))
        .groupBy("claim")
        .agg(count("*").alias("users"))
    )
    candidates = materialize(
        lookup(candidates, reference_counts, "claim").withColumn("clashes", lit(False))
    )
    cell_queues = Queues.measure(candidates, struct("record", "place"))

    def recompute_conflicts(df: DataFrame) -> DataFrame:
        """Recompute ``clashes``; each tentatively accepted edit increments its new value's count and decrements the old one's."""
        is_accepted = ~ROW.clashes & ~ROW.dangling
        with_previous = cell_queues.last_earlier(
            df, "last", when(is_accepted, struct("claim"))
        )
        previous_key = when(ROW.last.isNull(), ROW.held).otherwise(ROW.last.claim)
        delta = (is_accepted & ~previous_key.eqNullSafe(ROW.claim)).cast("int")
        events = stack(
            lit(2), lit(True), ROW.claim, delta, lit(False), previous_key, -delta
        )
        events = materialize(
            with_previous.select(
                "*", previous_key.alias("had"), events.alias("asks", "subject", "gain")
            )
        )
        running_counts = (
            Queues.measure(events, ROW.subject, "asks")
            .sum_earlier(events, "gained", ROW.gain)
            .where("asks")
        )
        other_row_count = (
            coalesce_zero("users")
            + ROW.gained
            - is_true(ROW.had == ROW.claim).cast("int")
        )
        return running_counts.withColumn(
            "clashes", F.max(other_row_count > 0).over(Window.partitionBy("seq"))
        ).select(df.columns)

    return (
        iterate_to_fixpoint(candidates, recompute_conflicts, ROW.clashes)
        .select("seq", "clashes")
        .distinct()
    )
