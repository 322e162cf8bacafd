"""Ad hoc course and term queries that are simple enough not to need a dedicated operator."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    lit,
    substr,
    substring,
)

from rollbook.functions.identifiers import extract_course_prefix, parse_year
from rollbook.functions.numbers import CREDIT_SUM_TYPE, mean, safe_divide, whole
from rollbook.functions.rules import ROW, is_true
from rollbook.jobs.requests import ENROLL
from rollbook.operators.proposals import free_seats
from rollbook.operators.reports import is_pass
from rollbook.plans.joins import lookup
from rollbook.policy import DEFAULT_POLICY
from rollbook.queries._sql import PROPOSED_ENROLLMENTS, year_expr
from rollbook.schema import OFFERING_KEY, STUDENT_COURSES, TERM_KEY
from rollbook.sources.snapshots import open_snapshot

# Failing grades within this margin of the pass grade are flagged for review.
NEAR_PASS_MARGIN = Decimal("0.5")


def grades_to_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with a near-pass grade or a zero, which may indicate a missing grade."""
    is_near_pass = (
        ROW.grade >= lit(DEFAULT_POLICY.pass_grade - NEAR_PASS_MARGIN)
    ) & ~is_pass(DEFAULT_POLICY)
    return open_snapshot(spark, data_dir).student_courses.where(
        is_near_pass | (ROW.grade == 0)
    )


GRADES_TO_RECHECK_SQL = (
    "SELECT * FROM student_courses WHERE grade >= 4.5 AND grade < 5 OR grade = 0"
)


def off_calendar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment requests with an invalid semester."""
    requests_df = ENROLL.read(spark, data_dir).select("seq", "new_row.*")
    return requests_df.where(~STUDENT_COURSES.checks["semester"](ROW)).drop("grade")


OFF_CALENDAR_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (grade) FROM {PROPOSED_ENROLLMENTS} WHERE semester NOT IN (1, 2)"
)


def irregular_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose session is not in ``YYYY-YYYY`` format; reports group these separately."""
    return open_snapshot(spark, data_dir).student_courses.where(
        ~ROW.session.rlike(r"\A[0-9]{4}-[0-9]{4}\z")
    )


IRREGULAR_SESSIONS_SQL = "SELECT * FROM student_courses WHERE NOT regexp_full_match(session, '[0-9]{4}-[0-9]{4}')"


def open_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offerings that are not full, flagging those with no enforced capacity limit."""
    is_full = ROW.enrollments >= ROW.capacity
    offerings_df = open_snapshot(spark, data_dir).course_offers
    return offerings_df.where(~is_true(is_full)).select(
        *OFFERING_KEY, is_full.isNull().alias("unlimited")
    )


OPEN_OFFERINGS_SQL = """
SELECT course_id, session, semester, capacity IS NULL OR enrollments IS NULL AS unlimited
FROM course_offers WHERE unlimited OR enrollments < capacity
"""


def offering_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute free seats and occupancy percentage per offering from its stored counter and capacity."""
    percent_taken = safe_divide(ROW.enrollments.cast("bigint") * 100, ROW.capacity)
    offerings_df = open_snapshot(spark, data_dir).course_offers
    return offerings_df.select(
        *OFFERING_KEY,
        free_seats().alias("free_seats"),
        percent_taken.alias("percent_taken"),
    )


OFFERING_OCCUPANCY_SQL = """
SELECT course_id, session, semester, capacity::BIGINT - enrollments AS free_seats,
       enrollments::DOUBLE * 100 / nullif(capacity, 0) AS percent_taken
FROM course_offers
"""


def course_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course count and highest course number per department code and level (the number's first digit)."""
    level = substring("course_id", 4, 1).alias("level")
    by_level = open_snapshot(spark, data_dir).courses.groupBy(
        extract_course_prefix(ROW.course_id).alias("code"), level
    )
    return by_level.agg(
        count("*").alias("courses"),
        F.max(substr("course_id", lit(4))).alias("highest_number"),
    )


COURSE_LEVELS_SQL = """
SELECT course_id[:3] AS code, course_id[4:4] AS level, count(*) AS courses, max(course_id[4:]) AS highest_number
FROM courses GROUP BY ALL
"""


def fractional_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses with fractional credits, which are rounded for limits and refunds but not for grade reports."""
    courses_df = open_snapshot(spark, data_dir).courses.withColumn(
        "counted_as", whole(ROW.credits)
    )
    return courses_df.where(ROW.credits != ROW.counted_as).select(
        "course_id", "credits", "counted_as"
    )


FRACTIONAL_COURSES_SQL = """
SELECT course_id, credits, round(credits)::BIGINT AS counted_as FROM courses WHERE credits <> floor(credits)
"""


def results_by_study_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment count and mean grade per course and study year (null if a year cannot be parsed)."""
    study_year = (parse_year(ROW.session) - parse_year(ROW.student_id) + 1).alias(
        "study_year"
    )
    by_study_year = open_snapshot(spark, data_dir).student_courses.groupBy(
        "course_id", study_year
    )
    return by_study_year.agg(
        count("*").alias("enrollments"), mean("grade").alias("mean_grade")
    )


RESULTS_BY_STUDY_YEAR_SQL = f"""
SELECT course_id, {year_expr("session")} - {year_expr("student_id")} + 1 AS study_year, count(*) AS enrollments,
       sum(grade)::DOUBLE / count(*) AS mean_grade
FROM student_courses GROUP BY ALL
"""


def grade_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich enrollments with the course name and credits."""
    snapshot = open_snapshot(spark, data_dir)
    enriched_df = lookup(
        snapshot.student_courses, snapshot.courses, "course_id", "inner"
    )
    return enriched_df.select(*STUDENT_COURSES.columns, "course_name", "credits")


GRADE_SHEET_SQL = "SELECT e.*, course_name, credits FROM student_courses e JOIN courses USING (course_id)"


def course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course with its department name, or null if it has no department."""
    snapshot = open_snapshot(spark, data_dir)
    catalog_df = lookup(snapshot.courses, snapshot.department, "dept_id")
    return catalog_df.select("course_id", "course_name", "credits", "dept_name")


COURSE_CATALOG_SQL = """
SELECT course_id, course_name, credits, (SELECT dept_name FROM department d WHERE d.dept_id = c.dept_id) AS dept_name
FROM courses c
"""


def generous_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses whose mean grade is above the overall mean grade."""
    enrollments_df = open_snapshot(spark, data_dir).student_courses
    course_means_df = enrollments_df.groupBy("course_id").agg(
        mean("grade").alias("mean_grade")
    )
    return course_means_df.where(
        ROW.mean_grade > enrollments_df.select(mean("grade")).scalar()
    )


GENEROUS_COURSES_SQL = """
SELECT course_id, sum(grade)::DOUBLE / count(*) AS mean_grade FROM student_courses
GROUP BY course_id HAVING mean_grade > (SELECT sum(grade)::DOUBLE / count(*) FROM student_courses)
"""


def pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and passing enrollments per course department code and term."""
    by_dept_term = open_snapshot(spark, data_dir).student_courses.groupBy(
        extract_course_prefix(ROW.course_id).alias("code"), *TERM_KEY
    )
    return by_dept_term.agg(
        count("*").alias("enrollments"),
        count_if(is_pass(DEFAULT_POLICY)).alias("passed"),
    )


PASS_COUNTS_SQL = """
SELECT course_id[:3] AS code, session, semester, count(*) AS enrollments, count(*) FILTER (grade >= 5) AS passed
FROM student_courses GROUP BY ALL
"""


def career_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offerings per professor across all sessions, returning 0 for professors with none."""
    snapshot = open_snapshot(spark, data_dir)
    counts_df = snapshot.course_offers.groupBy("professor_id").agg(
        count("*").alias("offerings")
    )
    return (
        snapshot.professor.select("professor_id", "dept_id")
        .join(counts_df, "professor_id", "left")
        .fillna(0)
    )


CAREER_OFFERINGS_SQL = """
SELECT professor_id, dept_id, count(course_id) AS offerings
FROM professor LEFT JOIN course_offers USING (professor_id) GROUP BY ALL
"""


def term_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct student count per term."""
    by_term = open_snapshot(spark, data_dir).student_courses.groupBy(*TERM_KEY)
    return by_term.agg(count_distinct("student_id").alias("students"))


TERM_HEAD_COUNTS_SQL = """
SELECT session, semester, count(DISTINCT student_id) AS students FROM student_courses GROUP BY ALL
"""


def catalog_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum course credits per department, returning null for departments with no courses."""
    snapshot = open_snapshot(spark, data_dir)
    totals_df = snapshot.courses.groupBy("dept_id").agg(
        F.sum("credits").cast(CREDIT_SUM_TYPE).alias("credits")
    )
    return snapshot.department.join(totals_df, "dept_id", "left")


CATALOG_CREDITS_SQL = """
SELECT dept_id, dept_name, sum(credits)::DECIMAL(16, 2) AS credits
FROM department LEFT JOIN courses USING (dept_id) GROUP BY ALL
"""
