"""Data quality checks on the stored tables: IDs, counters, referential integrity and limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, rtrim

from rollbook.operators import lineage, reconciliation
from rollbook.plans.joins import union_all
from rollbook.queries._sql import TRANSFER_LOG_IDS, integer, year_expr
from rollbook.schema import ENROLLMENT_REQUESTS, STUDENT_REQUESTS
from rollbook.sources.snapshots import open_snapshot
from rollbook.sources.tables import read_feed


def student_id_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored or requested student ID into entry year, department code and serial number."""
    sources = [
        (open_snapshot(spark, data_dir).student, ["student_id"]),
        (
            read_feed(spark, data_dir, STUDENT_REQUESTS),
            ["student_id", "old_student_id", "new_student_id"],
        ),
        (
            read_feed(spark, data_dir, ENROLLMENT_REQUESTS),
            ["old_row.student_id", "new_row.student_id"],
        ),
    ]
    ids_df = union_all(
        df.select(explode(array(*map(rtrim, id_columns)))) for df, id_columns in sources
    )
    return reconciliation.parse_student_ids(ids_df)


STUDENT_ID_PARSE_SQL = f"""
WITH mentions AS (
    SELECT student_id AS id FROM student
    UNION ALL SELECT unnest([student_id, old_student_id, new_student_id]) FROM student_requests
    UNION ALL SELECT unnest([old_row.student_id, new_row.student_id]) FROM enrollment_requests
)
SELECT student_id, {year_expr("student_id")} AS entry_year, substr(student_id, 5, 3) AS dept_code,
       {integer("right(student_id, 3)")} AS serial,
       entry_year IS NULL OR serial IS NULL OR length(student_id) > 11 AS malformed
FROM (SELECT DISTINCT rtrim(id, ' ') AS student_id FROM mentions WHERE id IS NOT NULL)
"""


def student_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each student ID in the transfer log to a canonical person key."""
    return lineage.resolve_id_lineage(open_snapshot(spark, data_dir))


STUDENT_ID_LINEAGE_SQL = """
WITH RECURSIVE links(a, b) AS (
    SELECT unnest([old_student_id, new_student_id]), unnest([new_student_id, old_student_id]) FROM student_dept_change
), reach(id, other) AS (
    SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON other = a
)
SELECT id AS student_id, min(other) AS person_key, count(*) AS id_count, min(s.student_id) AS current_student_id
FROM reach LEFT JOIN student s ON other = s.student_id GROUP BY id
"""


def seat_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each offering's seat counter against its actual enrollment count and capacity."""
    return reconciliation.reconcile_seat_counters(open_snapshot(spark, data_dir))


SEAT_COUNT_RECONCILE_SQL = """
SELECT *, stored_count - actual_count AS drift,
       CASE WHEN actual_count > capacity THEN 'overbooked'
            WHEN capacity IS NULL OR stored_count IS NULL THEN 'unguarded'
            WHEN actual_count = capacity THEN 'full'
            WHEN stored_count >= capacity THEN 'falsely_full' ELSE 'open' END AS status
FROM (
    SELECT course_id, session, semester, capacity, enrollments AS stored_count, count(student_id) AS actual_count
    FROM course_offers LEFT JOIN student_courses USING (course_id, session, semester) GROUP BY ALL
)
"""


def cohort_counter_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cohort's counter against the serial numbers already issued."""
    return reconciliation.reconcile_cohort_counters(open_snapshot(spark, data_dir))


COHORT_COUNTER_RECONCILE_SQL = f"""
WITH ids AS (
    SELECT substr(student_id, 5, 3) AS dept_id, {year_expr("student_id")} AS entry_year,
           {integer("right(student_id, 3)")} AS serial
    FROM (SELECT student_id FROM student UNION {TRANSFER_LOG_IDS})
    WHERE entry_year IS NOT NULL AND serial IS NOT NULL
)
SELECT dept_id, entry_year, count(serial) AS issued, max(serial) AS max_serial, seq_number,
       CASE sign(seq_number::BIGINT - coalesce(max(serial), 0) - 1)
            WHEN -1 THEN 'behind' WHEN 0 THEN 'ok' WHEN 1 THEN 'ahead' ELSE 'missing' END AS status
FROM ids FULL JOIN valid_entry USING (dept_id, entry_year) GROUP BY dept_id, entry_year, seq_number
"""


def enrollments_without_offering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with no matching offering in their term, along with the likely cause."""
    return reconciliation.find_unoffered_enrollments(open_snapshot(spark, data_dir))


ENROLLMENTS_WITHOUT_OFFERING_SQL = """
SELECT student_id, course_id, session, semester,
       CASE WHEN course_id NOT IN (SELECT course_id FROM course_offers) THEN 'never_offered'
            WHEN EXISTS (SELECT 1 FROM course_offers o WHERE o.course_id = e.course_id AND o.semester = e.semester
                         AND left(o.session, 4) = left(e.session, 4)) THEN 'session_spelling'
            ELSE 'other_term' END AS cause
FROM student_courses e ANTI JOIN course_offers USING (course_id, session, semester)
"""


def stored_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission limit violations already present in the stored records."""
    return reconciliation.find_limit_violations(open_snapshot(spark, data_dir))


STORED_RULE_BREACHES_SQL = f"""
WITH held AS (SELECT * FROM student_courses LEFT JOIN courses USING (course_id))
SELECT 'first_year_only' AS rule, student_id AS person_id, course_id, session, semester,
       ({year_expr("session")})::BIGINT AS observed
FROM held WHERE round(credits) = 5 AND observed <> {year_expr("student_id")}
UNION ALL
SELECT 'term_courses', student_id, NULL, session, semester, count(*) AS n
FROM held GROUP BY student_id, session, semester HAVING n > 5
UNION ALL
SELECT 'term_credits', student_id, NULL, session, semester, round(sum(credits))::BIGINT AS n
FROM held GROUP BY student_id, session, semester HAVING n > 26
UNION ALL
SELECT 'total_credits', student_id, NULL, NULL, NULL, round(sum(credits))::BIGINT AS n
FROM held GROUP BY student_id HAVING n > 60
UNION ALL
SELECT 'teaching_load', professor_id, NULL, session, NULL, count(*) AS n
FROM course_offers GROUP BY professor_id, session HAVING n > 4
UNION ALL
SELECT 'resigned', professor_id, course_id, session, semester, {year_expr("session")} AS n
FROM course_offers JOIN professor USING (professor_id) WHERE n >= resign_year
"""
