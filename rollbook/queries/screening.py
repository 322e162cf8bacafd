"""Queries that validate requests against each admission rule in isolation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.requests import CLOSE, ENROLL, REGISTER, SCHEDULE, TRANSFER
from rollbook.operators import eligibility, screening
from rollbook.policy import DEFAULT_POLICY
from rollbook.queries._sql import (
    TRANSFER_LOG_IDS,
    PROPOSED_ENROLLMENTS,
    integer,
    year_expr,
)
from rollbook.sources.snapshots import open_snapshot


def student_cohort_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each registration references a cohort that is open for entry."""
    return screening.check_cohort(
        open_snapshot(spark, data_dir), REGISTER.read(spark, data_dir)
    )


STUDENT_COHORT_CHECK_SQL = f"""
SELECT seq, id_year AS entry_year, seq_number IS NOT NULL AS accepted,
       CASE WHEN student_id IS NOT NULL AND id_year IS NULL THEN 'malformed'
            WHEN seq_number IS NULL THEN 'unknown_cohort' END AS reason
FROM (SELECT *, {year_expr("rtrim(student_id, ' ')")} AS id_year FROM student_requests WHERE op = 'REGISTER') r
LEFT JOIN valid_entry v ON v.dept_id = rtrim(r.dept_id, ' ') AND v.entry_year = id_year
"""


def student_serial_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each registration uses its cohort's next serial number."""
    return screening.check_serial(
        open_snapshot(spark, data_dir), REGISTER.read(spark, data_dir)
    )


STUDENT_SERIAL_CHECK_SQL = f"""
WITH RECURSIVE ids AS (
    SELECT seq, rtrim(student_id, ' ') AS id, substr(id, 5, 3) AS dept_id, {year_expr("id")} AS entry_year,
           {integer("right(id, 3)")} AS serial
    FROM student_requests WHERE op = 'REGISTER'
), queue AS (
    SELECT *, row_number() OVER (PARTITION BY dept_id, entry_year ORDER BY seq) AS turn
    FROM ids JOIN valid_entry USING (dept_id, entry_year) WHERE serial IS NOT NULL
), walk AS (
    SELECT *, seq_number AS expected FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, w.expected + (w.serial = w.expected)::INTEGER
    FROM walk w JOIN queue q ON q.dept_id = w.dept_id AND q.entry_year = w.entry_year AND q.turn = w.turn + 1
), judged AS (
    SELECT seq, expected,
           CASE WHEN i.id IS NOT NULL AND (i.entry_year IS NULL OR i.serial IS NULL) THEN 'malformed'
                WHEN i.serial <> expected THEN 'wrong_serial' END AS reason
    FROM ids i LEFT JOIN walk USING (seq)
)
SELECT seq, expected AS expected_serial, reason IS NULL AS accepted, reason FROM judged
"""


def student_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each registration's email address is derived from its student ID."""
    return screening.check_email(REGISTER.read(spark, data_dir))


STUDENT_EMAIL_CHECK_SQL = """
SELECT seq, fault IS NULL AS accepted, fault FROM (
    SELECT seq, rtrim(student_id, ' ') AS id,
           CASE WHEN NOT contains(email_id, '@') THEN 'no_at'
                WHEN email_id[:10] <> id THEN 'wrong_id'
                WHEN regexp_replace(email_id, '^[^@]*@', '') <> id[5:7] || '.example.edu' THEN 'wrong_domain'
           END AS fault
    FROM student_requests WHERE op = 'REGISTER'
)
"""

_TRANSFER_STATUS = f"""(
    SELECT *, CASE WHEN NOT first_transfer THEN 'already_transferred' WHEN NOT year_ok THEN 'entry_year'
                   WHEN NOT grade_ok THEN 'low_grade' END AS obstacle
    FROM (
        SELECT student_id, dept_id, student_id NOT IN {TRANSFER_LOG_IDS} AS first_transfer,
               coalesce({year_expr("student_id")} >= 2022, false) AS year_ok,
               coalesce(sum(grade - 8.5) > 0, false) AS grade_ok
        FROM student LEFT JOIN student_courses USING (student_id) GROUP BY student_id, dept_id
    )
)"""


def transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's current eligibility for a department transfer, with the reason if ineligible."""
    return eligibility.candidates(open_snapshot(spark, data_dir))


TRANSFER_CANDIDATES_SQL = f"""
SELECT student_id, dept_id, obstacle IS NULL AS eligible, obstacle AS reason FROM {_TRANSFER_STATUS}
"""


def transfer_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transfer request against the single-transfer, entry-year and grade rules."""
    return eligibility.screen(
        open_snapshot(spark, data_dir), TRANSFER.read(spark, data_dir)
    )


TRANSFER_ELIGIBILITY_SQL = f"""
SELECT seq, first_transfer, year_ok, grade_ok, reason IS NULL AS accepted, reason,
       CASE reason WHEN 'already_transferred' THEN 'Department can be changed only once'
                   WHEN 'entry_year' THEN 'Entry year must be >= 2022' WHEN 'low_grade' THEN 'Low Grade' END AS message
FROM (
    SELECT seq, first_transfer, year_ok, grade_ok,
           CASE WHEN s.student_id IS NULL THEN 'not_found'
                WHEN s.dept_id IS DISTINCT FROM rtrim(new_dept_id, ' ') THEN obstacle END AS reason
    FROM student_requests LEFT JOIN {_TRANSFER_STATUS} s ON s.student_id = rtrim(old_student_id, ' ')
    WHERE op = 'TRANSFER'
)
"""


def _build_transfer_rule_sql(pass_condition: str, reason: str, message: str) -> str:
    return f"""
    SELECT seq, coalesce(stored AND dept_id IS NOT DISTINCT FROM new_dept_id OR {pass_condition}, false) AS accepted,
           if(accepted, NULL, '{reason}') AS reason, if(accepted, NULL, '{message}') AS message
    FROM (
        SELECT seq, rtrim(old_student_id, ' ') AS student_id, rtrim(new_dept_id, ' ') AS new_dept_id
        FROM student_requests WHERE op = 'TRANSFER'
    )
    LEFT JOIN (SELECT student_id, dept_id, true AS stored FROM student) USING (student_id)
    LEFT JOIN (SELECT DISTINCT student_id, true AS logged FROM {TRANSFER_LOG_IDS}) USING (student_id)
    LEFT JOIN (SELECT student_id, sum(grade) AS points, count(*) AS n FROM student_courses GROUP BY ALL)
        USING (student_id)
    """


def transfer_once_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transfer request against the limit of one department change per student."""
    return eligibility.screen_by(
        "first_transfer", open_snapshot(spark, data_dir), TRANSFER.read(spark, data_dir)
    )


TRANSFER_ONCE_CHECK_SQL = _build_transfer_rule_sql(
    "logged IS NULL", "already_transferred", "Department can be changed only once"
)


def transfer_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transfer request against the earliest eligible entry year."""
    return eligibility.screen_by(
        "year_ok", open_snapshot(spark, data_dir), TRANSFER.read(spark, data_dir)
    )


TRANSFER_YEAR_CHECK_SQL = _build_transfer_rule_sql(
    f"{year_expr('student_id')} >= 2022", "entry_year", "Entry year must be >= 2022"
)


def transfer_grade_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transfer request against the mean grade threshold."""
    return eligibility.screen_by(
        "grade_ok", open_snapshot(spark, data_dir), TRANSFER.read(spark, data_dir)
    )


TRANSFER_GRADE_CHECK_SQL = _build_transfer_rule_sql(
    "points > 8.5 * n", "low_grade", "Low Grade"
)


def enroll_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enrollment request against the offering's remaining seats, in ``seq`` order."""
    return screening.check_capacity(
        open_snapshot(spark, data_dir), ENROLL.read(spark, data_dir)
    )


ENROLL_CAPACITY_CHECK_SQL = f"""
SELECT seq, CASE WHEN room < 0 THEN 0 ELSE room END AS seats_left, coalesce(room > 0, true) AS accepted,
       CASE WHEN room <= 0 THEN 'course is full' END AS message
FROM (
    SELECT seq, capacity::BIGINT - enrollments + 1
                - row_number() OVER (PARTITION BY course_id, session, semester ORDER BY seq) AS room
    FROM {PROPOSED_ENROLLMENTS} LEFT JOIN course_offers USING (course_id, session, semester)
)
"""


def enroll_course_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enrollment request against the per-term course limit."""
    return screening.check_term_courses(
        open_snapshot(spark, data_dir), ENROLL.read(spark, data_dir)
    )


ENROLL_COURSE_LIMIT_SQL = f"""
WITH asked AS {PROPOSED_ENROLLMENTS}, earlier AS (
    SELECT * FROM asked UNION ALL BY NAME SELECT * FROM student_courses
), counted AS (
    SELECT a.seq, count(e.course_id) FILTER (e.seq IS NULL) AS kept, count(DISTINCT e.course_id) AS wanted
    FROM asked a LEFT JOIN earlier e ON e.student_id = a.student_id AND e.session = a.session
        AND e.semester = a.semester AND coalesce(e.seq < a.seq, true)
    GROUP BY a.seq
)
SELECT seq, greatest(kept, least(wanted, 5)) AS courses_held, wanted < 5 AS accepted FROM counted
"""


def enroll_total_credit_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enrollment request against the student's total credit cap."""
    return screening.check_total_credits(
        open_snapshot(spark, data_dir), ENROLL.read(spark, data_dir)
    )


ENROLL_TOTAL_CREDIT_CAP_SQL = f"""
WITH RECURSIVE asked AS {PROPOSED_ENROLLMENTS}, held AS (
    SELECT student_id, sum(credits) AS exact FROM student_courses JOIN courses USING (course_id) GROUP BY ALL
), queue AS (
    SELECT seq, student_id, credits, row_number() OVER (PARTITION BY student_id ORDER BY seq) AS turn
    FROM asked JOIN courses USING (course_id)
), walk AS (
    SELECT q.*, tot_credits AS total, coalesce(exact, 0)::DECIMAL(30, 2) AS exact
    FROM queue q JOIN student USING (student_id) LEFT JOIN held USING (student_id) WHERE turn = 1
    UNION ALL
    SELECT q.*, if(w.total + round(w.credits) > 60, w.total, round(w.exact + w.credits)::INTEGER),
           if(w.total + round(w.credits) > 60, w.exact, w.exact + w.credits)
    FROM walk w JOIN queue q ON q.student_id = w.student_id AND q.turn = w.turn + 1
)
SELECT seq, total AS total_before, coalesce(total + round(credits) <= 60, true) AS accepted
FROM asked LEFT JOIN walk USING (seq)
"""


def enroll_first_year_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enrollment request against the rule restricting some courses to first-year students."""
    return screening.check_first_year(
        open_snapshot(spark, data_dir), ENROLL.read(spark, data_dir)
    )


ENROLL_FIRST_YEAR_RULE_SQL = f"""
SELECT seq, reason IS NULL AS accepted, reason FROM (
    SELECT seq, {year_expr("student_id")} AS entered, {year_expr("session")} AS taken,
           CASE WHEN student_id IS NOT NULL AND entered IS NULL THEN 'malformed'
                WHEN session IS NOT NULL AND taken IS NULL THEN 'malformed'
                WHEN round(credits) = 5 AND entered <> taken THEN 'first_year_only' END AS reason
    FROM {PROPOSED_ENROLLMENTS} LEFT JOIN courses USING (course_id)
)
"""


def enroll_term_credit_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enrollment request against the term credit cap, with and without double-counting its course."""
    return screening.check_term_credits(
        open_snapshot(spark, data_dir),
        ENROLL.read(spark, data_dir),
        accepted=DEFAULT_POLICY,
        accepted_counted_once=replace(DEFAULT_POLICY, term_cap_counts_new_twice=False),
    )


ENROLL_TERM_CREDIT_CAP_SQL = f"""
WITH RECURSIVE asked AS {PROPOSED_ENROLLMENTS}, held AS (
    SELECT student_id, session, semester, sum(credits) AS exact
    FROM student_courses JOIN courses USING (course_id) GROUP BY ALL
), queue AS (
    SELECT seq, student_id, session, semester, credits,
           lag(seq) OVER (PARTITION BY student_id, session, semester ORDER BY seq) AS previous
    FROM asked JOIN courses USING (course_id)
    WHERE student_id IS NOT NULL AND session IS NOT NULL AND semester IS NOT NULL
), walk AS (
    SELECT seq, credits, unnest([1, 0]) AS again, coalesce(exact, 0)::DECIMAL(30, 2) AS exact
    FROM queue LEFT JOIN held USING (student_id, session, semester) WHERE previous IS NULL
    UNION ALL
    SELECT q.seq, q.credits, again, exact + if(round(exact + w.credits) + again * round(w.credits) > 26, 0, w.credits)
    FROM walk w JOIN queue q ON q.previous = w.seq
), refused AS (
    SELECT seq, again FROM walk WHERE round(exact + credits) + again * round(credits) > 26
)
SELECT seq, seq NOT IN (SELECT seq FROM refused WHERE again = 1) AS accepted,
       seq NOT IN (SELECT seq FROM refused WHERE again = 0) AS accepted_counted_once
FROM asked
"""


def offer_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each proposed offering references an existing course and professor."""
    return screening.check_references(
        open_snapshot(spark, data_dir), SCHEDULE.read(spark, data_dir)
    )


OFFER_REFERENCE_CHECK_SQL = """
SELECT seq, reason IS NULL AS accepted, reason FROM (
    SELECT seq, CASE WHEN c.course_id IS NULL THEN 'unknown_course'
                     WHEN p.professor_id IS NULL THEN 'unknown_professor' END AS reason
    FROM catalog_requests r
    LEFT JOIN courses c ON c.course_id = rtrim(r.course_id, ' ')
    LEFT JOIN professor p ON p.professor_id = r.professor_id
    WHERE op = 'SCHEDULE'
)
"""


def offer_teaching_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each proposed offering against the professor's per-session teaching load limit."""
    return screening.check_teaching_load(
        open_snapshot(spark, data_dir), SCHEDULE.read(spark, data_dir)
    )


OFFER_TEACHING_LOAD_SQL = """
SELECT seq, if(kept >= 4, kept, least(kept + ahead, 4)) AS prior_load, kept + ahead < 4 AS accepted FROM (
    SELECT seq,
           (SELECT count(*) FROM course_offers o
            WHERE o.professor_id = r.professor_id AND o.session = r.session) AS kept,
           (SELECT count(*) FROM catalog_requests e WHERE e.op = 'SCHEDULE' AND e.seq < r.seq
            AND e.professor_id = r.professor_id AND e.session = r.session) AS ahead
    FROM catalog_requests r WHERE op = 'SCHEDULE'
)
"""


def offer_resignation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each proposed offering's session starts before its professor's resignation year."""
    return screening.check_resignation(
        open_snapshot(spark, data_dir), SCHEDULE.read(spark, data_dir)
    )


OFFER_RESIGNATION_CHECK_SQL = f"""
SELECT seq, session_year, resign_year, reason IS NULL AS accepted, reason FROM (
    SELECT seq, {year_expr("session")} AS session_year, resign_year,
           CASE WHEN session IS NOT NULL AND session_year IS NULL THEN 'malformed'
                WHEN session_year >= resign_year THEN 'resigned' END AS reason
    FROM catalog_requests LEFT JOIN professor USING (professor_id) WHERE op = 'SCHEDULE'
)
"""


def dept_delete_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the department in each closure request has no students."""
    return screening.check_no_students(
        open_snapshot(spark, data_dir), CLOSE.read(spark, data_dir)
    )


DEPT_DELETE_GUARD_SQL = """
SELECT seq, rtrim(r.dept_id, ' ') AS dept_id, count(student_id) AS students, count(student_id) = 0 AS accepted,
       CASE WHEN count(student_id) > 0 THEN 'Department has students' END AS message
FROM catalog_requests r LEFT JOIN student s ON s.dept_id = rtrim(r.dept_id, ' ')
WHERE op = 'CLOSE' GROUP BY seq, r.dept_id
"""
