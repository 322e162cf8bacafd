"""Dry-run queries for editing or deleting the records in the extract, and for repairing stored counters."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.corrections import delete_records, edit_records
from rollbook.jobs.maintenance import COUNTER_CORRECTIONS_TABLE, repair_counters
from rollbook.plans.scratch import new_scratch_path
from rollbook.queries._inputs import extract_path
from rollbook.queries.reconciliation import COHORT_COUNTER_RECONCILE_SQL

_VERDICT_COLUMNS = ["line_id", "table_name", "accepted", "reason"]


def record_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each extract line that edits a record, with the changed columns."""
    snapshot = edit_records(
        spark, data_dir, extract_path(data_dir), new_scratch_path(spark)
    )
    return snapshot.edit_verdicts.select(*_VERDICT_COLUMNS, "changed_columns")


def record_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each line that deletes a student, course or professor, with counts of referencing rows."""
    snapshot = delete_records(
        spark, data_dir, extract_path(data_dir), new_scratch_path(spark)
    )
    return snapshot.delete_verdicts.select(
        *_VERDICT_COLUMNS, "enrollments", "offerings"
    )


RECORD_DELETE_SQL = """
WITH asked AS (
    SELECT line_id, table_name,
           CASE WHEN table_name <> 'professor' THEN rtrim(cells[1], ' ')
                WHEN length(rtrim(cells[1], ' ')) <= 10 THEN cells[1][:10] END AS id
    FROM import_rows
    WHERE len(cells) = CASE table_name WHEN 'student' THEN 8 WHEN 'courses' THEN 5 WHEN 'professor' THEN 8 END
), stored(table_name, id, in_enrollments, in_offerings) AS (
    SELECT 'student', student_id, (SELECT count(*) FROM student_courses e WHERE e.student_id = s.student_id), 0
    FROM student s
    UNION ALL
    SELECT 'courses', course_id, (SELECT count(*) FROM student_courses e WHERE e.course_id = c.course_id),
           (SELECT count(*) FROM course_offers o WHERE o.course_id = c.course_id)
    FROM courses c
    UNION ALL
    SELECT 'professor', professor_id, 0, (SELECT count(*) FROM course_offers o WHERE o.professor_id = p.professor_id)
    FROM professor p
)
SELECT line_id, table_name, reason IS NULL AS accepted, reason,
       coalesce(in_enrollments, 0) AS enrollments, coalesce(in_offerings, 0) AS offerings
FROM (
    SELECT *, CASE WHEN in_enrollments IS NULL THEN 'not_found'
                   WHEN in_enrollments + in_offerings > 0 THEN 'foreign_key'
                   WHEN line_id > min(line_id) OVER (PARTITION BY table_name, id) THEN 'not_found' END AS reason
    FROM asked LEFT JOIN stored USING (table_name, id)
)
"""


def counter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every drifted seat counter and lagging cohort counter, with its corrected value."""
    return repair_counters(spark, data_dir, new_scratch_path(spark))[
        COUNTER_CORRECTIONS_TABLE
    ]


COUNTER_REPAIR_SQL = f"""
SELECT 'course_offers' AS table_name, concat_ws('|', course_id, session, semester) AS row_key,
       enrollments AS old_value, count(student_id)::INTEGER AS new_value
FROM course_offers LEFT JOIN student_courses USING (course_id, session, semester)
GROUP BY course_id, session, semester, enrollments HAVING enrollments IS DISTINCT FROM count(student_id)
UNION ALL
SELECT 'valid_entry', concat_ws('|', dept_id, entry_year), seq_number, coalesce(max_serial, 0) + 1
FROM ({COHORT_COUNTER_RECONCILE_SQL}) WHERE status = 'behind'
"""
