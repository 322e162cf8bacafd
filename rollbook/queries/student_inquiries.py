"""Ad hoc student queries that are simple enough not to need a dedicated operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    count_distinct,
    instr,
    rtrim,
    substr,
    substring,
    when,
)

from rollbook.functions.identifiers import build_student_email, parse_serial, parse_year
from rollbook.functions.numbers import CREDIT_SUM_TYPE, safe_divide
from rollbook.functions.rules import ROW, first_match
from rollbook.jobs.requests import CANCEL, REGISTER
from rollbook.operators.eligibility import logged_ids
from rollbook.operators.reports import with_credits_by_student, is_pass, with_credits
from rollbook.plans.joins import with_membership_flag, lookup
from rollbook.policy import DEFAULT_POLICY
from rollbook.queries._sql import TRANSFER_LOG_IDS, integer, year_expr
from rollbook.schema import ENROLLMENT_REQUESTS, OFFERING_KEY
from rollbook.sources.snapshots import open_snapshot
from rollbook.sources.tables import read_feed

_IN_CANCELLED_OFFERING = """EXISTS (
    SELECT 1 FROM catalog_requests r
    WHERE op = 'CANCEL' AND rtrim(r.course_id, ' ') = e.course_id AND r.session = e.session AND r.semester = e.semester
)"""


def student_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's name, phone number and email."""
    return open_snapshot(spark, data_dir).student.select(
        "student_id",
        concat_ws(" ", "first_name", "last_name").alias("name"),
        ROW.contact_number.alias("phone"),
        ROW.email_id.alias("email"),
    )


STUDENT_DIRECTORY_SQL = """
SELECT student_id, first_name || coalesce(' ' || last_name, '') AS name, contact_number AS phone, email_id AS email
FROM student
"""


def students_with_former_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose ID does not match their current department code, e.g. after a department rename."""
    expected_prefix = concat(substring("student_id", 1, 4), "dept_id")
    students = open_snapshot(spark, data_dir).student
    return students.where(~ROW.student_id.startswith(expected_prefix)).select(
        "student_id", "dept_id"
    )


STUDENTS_WITH_FORMER_CODE_SQL = "SELECT student_id, dept_id FROM student WHERE NOT starts_with(student_id[5:], dept_id)"


def outdated_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose email is null or differs from the address derived from their ID."""
    expected_email = build_student_email(
        ROW.student_id, DEFAULT_POLICY.email_suffix
    ).alias("expected_email")
    emails = open_snapshot(spark, data_dir).student.select(
        "student_id", "email_id", expected_email
    )
    return emails.where(~ROW.email_id.eqNullSafe(ROW.expected_email))


OUTDATED_EMAILS_SQL = """
SELECT student_id, email_id, student_id || '@' || student_id[5:7] || '.example.edu' AS expected_email
FROM student WHERE email_id IS DISTINCT FROM expected_email
"""


def applicant_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registration requests per email domain. The domain is null if the email is null or has no ``@``."""
    at_position = instr("email_id", "@")
    domain = when(at_position > 0, substr("email_id", at_position + 1)).alias("domain")
    return (
        REGISTER.read(spark, data_dir)
        .groupBy(domain)
        .agg(count("*").alias("registrations"))
    )


APPLICANT_DOMAINS_SQL = """
SELECT substr(email_id, nullif(position('@' IN email_id), 0) + 1) AS domain, count(*) AS registrations
FROM student_requests WHERE op = 'REGISTER' GROUP BY ALL
"""


def padded_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollment requests per student ID submitted with trailing spaces, and flag whether the student exists."""
    raw_student_id = ROW.new_row.student_id
    padded_requests = read_feed(spark, data_dir, ENROLLMENT_REQUESTS).where(
        raw_student_id.endswith(" ")
    )
    counts = padded_requests.groupBy(rtrim(raw_student_id).alias("student_id")).agg(
        count_distinct("seq").alias("requests")
    )
    return with_membership_flag(
        counts,
        "known",
        ROW.student_id,
        open_snapshot(spark, data_dir).student.select("student_id"),
    )


PADDED_STUDENT_IDS_SQL = """
SELECT *, student_id IN (SELECT student_id FROM student) AS known FROM (
    SELECT rtrim(new_row.student_id, ' ') AS student_id, count(DISTINCT seq) AS requests
    FROM enrollment_requests WHERE new_row.student_id LIKE '% ' GROUP BY ALL
)
"""


def credit_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's remaining credits under the cap, and whether they allow a full term's load."""
    remaining_credits = DEFAULT_POLICY.max_total_credits - ROW.tot_credits.cast(
        "bigint"
    )
    standing = first_match(
        (remaining_credits < 0, "over_cap"),
        (remaining_credits == 0, "at_cap"),
        (remaining_credits < DEFAULT_POLICY.max_term_credits, "near_cap"),
    )
    students = open_snapshot(spark, data_dir).student
    return students.select(
        "student_id",
        remaining_credits.alias("room"),
        standing.otherwise("clear").alias("standing"),
    )


CREDIT_HEADROOM_SQL = """
SELECT student_id, 60 - tot_credits::BIGINT AS room,
       CASE WHEN room >= 26 THEN 'clear' WHEN room > 0 THEN 'near_cap' WHEN room = 0 THEN 'at_cap' ELSE 'over_cap' END
           AS standing
FROM student
"""


def serial_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum student serial number per department and entry year."""
    serial = parse_serial(ROW.student_id)
    by_cohort = open_snapshot(spark, data_dir).student.groupBy(
        "dept_id", parse_year(ROW.student_id).alias("entry_year")
    )
    return by_cohort.agg(
        F.min(serial).alias("first_serial"), F.max(serial).alias("last_serial")
    )


SERIAL_RANGES_SQL = f"""
SELECT dept_id, {year_expr("student_id")} AS entry_year, min(serial) AS first_serial, max(serial) AS last_serial
FROM (SELECT *, {integer("right(student_id, 3)")} AS serial FROM student) GROUP BY ALL
"""


def transferred_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who have already made their one permitted department transfer."""
    records = open_snapshot(spark, data_dir)
    students = records.student.select("student_id", "dept_id")
    return students.join(logged_ids(records).distinct(), "student_id", "left_semi")


TRANSFERRED_STUDENTS_SQL = (
    f"SELECT student_id, dept_id FROM student WHERE student_id IN {TRANSFER_LOG_IDS}"
)


def idle_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with no enrollments, along with their stored ``tot_credits``."""
    records = open_snapshot(spark, data_dir)
    enrolled_ids = records.student_courses.select("student_id").distinct()
    return records.student.join(enrolled_ids, "student_id", "left_anti").select(
        "student_id", "dept_id", "tot_credits"
    )


IDLE_STUDENTS_SQL = """
SELECT student_id, dept_id, tot_credits FROM student s
WHERE NOT EXISTS (SELECT 1 FROM student_courses e WHERE e.student_id = s.student_id)
"""


def students_facing_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students to notify because they are enrolled in an offering with a cancellation request."""
    affected_ids = (
        _get_enrollments_pending_cancellation(spark, data_dir)
        .select("student_id")
        .distinct()
    )
    return (
        open_snapshot(spark, data_dir)
        .student.where(ROW.student_id.isin(affected_ids))
        .select("student_id", "email_id")
    )


STUDENTS_FACING_CANCELLATION_SQL = f"""
SELECT student_id, email_id FROM student
WHERE student_id IN (SELECT student_id FROM student_courses e WHERE {_IN_CANCELLED_OFFERING})
"""


def credits_at_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's unrounded credit total in offerings with a cancellation request, or null if none."""
    records = open_snapshot(spark, data_dir)
    affected_enrollments = with_credits(
        _get_enrollments_pending_cancellation(spark, data_dir), records.courses
    )
    credit_totals = affected_enrollments.groupBy("student_id").agg(
        F.sum("credits").cast(CREDIT_SUM_TYPE).alias("at_stake")
    )
    return records.student.select("student_id", "tot_credits").join(
        credit_totals, "student_id", "left"
    )


CREDITS_AT_STAKE_SQL = f"""
SELECT student_id, tot_credits, (
    SELECT sum(credits)::DECIMAL(16, 2) FROM student_courses e JOIN courses USING (course_id)
    WHERE e.student_id = s.student_id AND {_IN_CANCELLED_OFFERING}
) AS at_stake
FROM student s
"""


def cohort_mean_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean grade per department and entry year, or null for a cohort with no grades."""
    records = open_snapshot(spark, data_dir)
    grade_totals = records.student_courses.groupBy("student_id").agg(
        F.sum("grade").alias("points"), count("*").alias("n")
    )
    return (
        records.student.join(grade_totals, "student_id", "left")
        .groupBy("dept_id", parse_year(ROW.student_id).alias("entry_year"))
        .agg(safe_divide(F.sum("points"), F.sum("n")).alias("mean_grade"))
    )


COHORT_MEAN_GRADES_SQL = f"""
SELECT dept_id, {year_expr("student_id")} AS entry_year, sum(grade)::DOUBLE / count(grade) AS mean_grade
FROM student LEFT JOIN student_courses USING (student_id) GROUP BY ALL
"""


def grade_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum grade for each enrolled student."""
    by_student = open_snapshot(spark, data_dir).student_courses.groupBy("student_id")
    return by_student.agg(
        F.min("grade").alias("worst_grade"), F.max("grade").alias("best_grade")
    )


GRADE_RANGES_SQL = """
SELECT student_id, min(grade) AS worst_grade, max(grade) AS best_grade FROM student_courses GROUP BY ALL
"""


def overall_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's credit-weighted mean grade (CGPA) over all passed courses."""
    records = open_snapshot(spark, data_dir)
    passed_courses = with_credits_by_student(
        records.student_courses.where(is_pass(DEFAULT_POLICY)), records.courses
    )
    return passed_courses.groupBy("student_id").agg(
        safe_divide(F.sum(ROW.grade * ROW.credits), F.sum("credits")).alias("cgpa")
    )


OVERALL_AVERAGES_SQL = """
SELECT student_id, sum(grade * credits)::DOUBLE / sum(credits)::DOUBLE AS cgpa
FROM student_courses JOIN courses USING (course_id) WHERE grade >= 5 GROUP BY ALL
"""


def _get_enrollments_pending_cancellation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    offerings = CANCEL.read(spark, data_dir).select(*OFFERING_KEY).distinct()
    return lookup(
        open_snapshot(spark, data_dir).student_courses,
        offerings,
        OFFERING_KEY,
        "left_semi",
    )
