"""Apply already-decided enrollment inserts, updates and deletes; the latest change per key wins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, struct, when

from rollbook.functions.rules import ROW, first_match
from rollbook.records import REMOVED_COLUMN, Patch
from rollbook.schema import DELETE, ENROLLMENT_KEY, INSERT, STUDENT_COURSES, UPDATE


def adds_row() -> Column:
    """Return whether a change writes its ``new_row``."""
    return ROW.op.isin(INSERT, UPDATE)


def removes_row() -> Column:
    """Return whether a change removes the enrollment identified by its ``old_row``."""
    return ROW.op.isin(UPDATE, DELETE)


def affected_student_id() -> Column:
    """Return the id of the student whose credit total a change affects."""
    return when(adds_row(), ROW.new_row.student_id).when(
        removes_row(), ROW.old_row.student_id
    )


def select_referenced_values(changes: DataFrame, column: str) -> DataFrame:
    """Select ``column`` from every old and new row, including duplicates and nulls."""
    return changes.select(
        explode(array(f"old_row.{column}", f"new_row.{column}")).alias(column)
    )


def row_fault(row: Column) -> Column:
    """Return the first row-level constraint that an enrollment struct violates, or null if it is valid."""
    return first_match(
        (STUDENT_COURSES.too_wide(row), "malformed"),
        (STUDENT_COURSES.lacks_value(row), "not_null"),
        (STUDENT_COURSES.fails_check(row), "check"),
    )


def change_error_reason() -> Column:
    """Return the reason a change must be skipped entirely, or null if it can be merged."""
    old_row = ROW.old_row
    return first_match(
        (~ROW.op.isin(INSERT, UPDATE, DELETE), "unknown_op"),
        (
            removes_row() & (old_row.student_id.isNull() | old_row.course_id.isNull()),
            "missing_key",
        ),
        (adds_row(), row_fault(ROW.new_row)),
    )


def latest_by_key(changes: DataFrame) -> DataFrame:
    """Return the final state of each changed key, with the ``last_seq`` that produced it.

    A deleted enrollment is a tombstone: its key with a null grade. An update that keeps its key emits
    both a tombstone and a new row with the same ``seq``; the new row wins because null sorts first.
    """
    tombstone = (
        ROW.old_row.withField("session", lit(None).cast("string"))
        .withField("semester", lit(None).cast("int"))
        .withField("grade", lit(None).cast(STUDENT_COURSES["grade"].spark_type))
    )
    row_versions = array(when(removes_row(), tombstone), when(adds_row(), ROW.new_row))
    version = struct(
        ROW.seq.alias("last_seq"), "row.session", "row.semester", "row.grade"
    )
    return (
        changes.select("seq", explode(row_versions).alias("row"))
        .where(ROW.row.isNotNull())
        .groupBy("row.student_id", "row.course_id")
        .agg(F.max(version).alias("latest"))
        .select(
            *ENROLLMENT_KEY,
            "latest.session",
            "latest.semester",
            "latest.grade",
            "latest.last_seq",
        )
    )


def as_patch(latest_df: DataFrame) -> Patch:
    """Convert the output of ``latest_by_key`` to a patch of enrollment upserts and deletes."""
    return Patch(
        ENROLLMENT_KEY,
        latest_df.select(
            *STUDENT_COURSES.columns, ROW.grade.isNull().alias(REMOVED_COLUMN)
        ),
    )
