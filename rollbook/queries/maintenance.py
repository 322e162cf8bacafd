"""Queries that return table contents after a bulk job: rewrite, backfill, merge, repair or cleanup."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.rules import ROW
from rollbook.jobs import maintenance
from rollbook.jobs.maintenance import BACKLOAD_VERDICTS_TABLE, PROVENANCE_TABLE
from rollbook.operators.loading import as_lines
from rollbook.plans.scratch import new_scratch_path
from rollbook.queries._sql import (
    PROPOSED_ENROLLMENTS,
    RECORDS_AS_TEXT,
    valid_enrollment_expr,
)
from rollbook.schema import ENROLLMENT_KEY
from rollbook.sources.snapshots import open_snapshot


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all eight tables with their declared schemas and serialize each record as text."""
    return as_lines(open_snapshot(spark, data_dir)).drop("key")


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new snapshot version and read its records back as text."""
    return as_lines(
        maintenance.rewrite_snapshot(spark, data_dir, new_scratch_path(spark))
    ).drop("key")


STORED_RECORDS_SQL = f"SELECT table_name, array_to_string(key, '|') AS row_key, cells FROM ({RECORDS_AS_TEXT})"
SNAPSHOT_WRITE_SQL = STORED_RECORDS_SQL


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments after a backfill, with the request ``seq`` of each appended row."""
    snapshot = maintenance.backload_enrollments(
        spark, data_dir, data_dir, new_scratch_path(spark)
    )
    appended_df = (
        snapshot[BACKLOAD_VERDICTS_TABLE]
        .where("accepted")
        .select("new_row.student_id", "new_row.course_id", "seq")
    )
    return snapshot.student_courses.join(appended_df, ENROLLMENT_KEY, "left")


APPEND_ROWS_SQL = f"""
SELECT *, NULL::BIGINT AS seq FROM student_courses
UNION ALL BY NAME
SELECT p.* FROM {PROPOSED_ENROLLMENTS} p
SEMI JOIN student USING (student_id) SEMI JOIN courses USING (course_id)
ANTI JOIN student_courses USING (student_id, course_id)
WHERE {valid_enrollment_expr("p")}
QUALIFY seq = min(seq) OVER (PARTITION BY p.student_id, p.course_id)
"""


def enrollment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments after merging the change feed, with the ``last_seq`` of each upserted row."""
    snapshot = maintenance.merge_enrollments(
        spark, data_dir, data_dir, new_scratch_path(spark)
    )
    return snapshot.student_courses.join(
        snapshot[PROVENANCE_TABLE], ENROLLMENT_KEY, "left"
    ).withColumnRenamed("seq", "last_seq")


ENROLLMENT_MERGE_SQL = f"""
WITH usable AS (
    SELECT * FROM enrollment_requests
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
      AND (op = 'INSERT' OR old_row.student_id IS NOT NULL AND old_row.course_id IS NOT NULL)
      AND (op = 'DELETE' OR {valid_enrollment_expr("new_row")})
), history AS (
    SELECT *, NULL::BIGINT AS last_seq, true AS present FROM student_courses
    UNION ALL
    SELECT rtrim(old_row.student_id, ' '), rtrim(old_row.course_id, ' '), NULL, NULL, NULL, seq, false
    FROM usable WHERE op <> 'INSERT'
    UNION ALL
    SELECT rtrim(new_row.student_id, ' '), rtrim(new_row.course_id, ' '),
           new_row.session, new_row.semester, new_row.grade, seq, true
    FROM usable WHERE op <> 'DELETE'
)
SELECT * EXCLUDE (present) FROM history
QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY last_seq DESC NULLS LAST, present DESC) = 1
    AND present
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's credit total before and after repairing inconsistent totals."""
    before_df = open_snapshot(spark, data_dir).student.select(
        "student_id", ROW.tot_credits.alias("old_credits")
    )
    after_df = maintenance.repair_credit_totals(
        spark, data_dir, new_scratch_path(spark)
    ).student
    return before_df.join(after_df, "student_id").select(
        "student_id",
        "old_credits",
        "tot_credits",
        (ROW.old_credits != ROW.tot_credits).alias("updated"),
    )


UPDATE_WHERE_SQL = """
WITH recounts AS (
    SELECT student_id, round(sum(credits))::INTEGER AS recount
    FROM student_courses JOIN courses USING (course_id) GROUP BY ALL
)
SELECT student_id, s.tot_credits AS old_credits, coalesce(recount, s.tot_credits) AS tot_credits,
       coalesce(recount <> s.tot_credits, false) AS updated
FROM student s LEFT JOIN recounts USING (student_id)
"""


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offerings that remain after deleting those with no enrollments."""
    return maintenance.prune_offerings(
        spark, data_dir, new_scratch_path(spark)
    ).course_offers


DELETE_WHERE_SQL = """
SELECT * FROM course_offers
EXCEPT
SELECT * FROM course_offers ANTI JOIN student_courses USING (course_id, session, semester) WHERE enrollments = 0
"""
