"""Reports on grades, credits and teaching."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.views import run_sql
from rollbook.operators import estimates, grade_models, reports
from rollbook.sources.snapshots import open_snapshot

# Start year of the session to forecast.
FORECAST_YEAR = 2025


def course_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count and mean, maximum and minimum grade per course and term."""
    return reports.course_eval(open_snapshot(spark, data_dir).student_courses)


COURSE_EVAL_SQL = """
SELECT course_id, session, semester, count(DISTINCT student_id) AS number_of_students,
       sum(grade)::DOUBLE / count(*) AS average_grade, max(grade) AS max_grade, min(grade) AS min_grade
FROM student_courses GROUP BY ALL
"""


def student_semester_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPA and earned credits per student and term, counting only passed courses."""
    snapshot = open_snapshot(spark, data_dir)
    return reports.semester_summary(snapshot.student_courses, snapshot.courses)


STUDENT_SEMESTER_SUMMARY_SQL = """
SELECT student_id, session, semester, sum(grade * credits)::DOUBLE / sum(credits)::DOUBLE AS sgpa,
       sum(credits)::DECIMAL(16, 2) AS credits
FROM student_courses JOIN courses USING (course_id)
WHERE grade >= 5
GROUP BY ALL
"""


def student_total_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrolled student's total credits from their enrollments."""
    snapshot = open_snapshot(spark, data_dir)
    return reports.total_credits(snapshot.student_courses, snapshot.courses)


STUDENT_TOTAL_CREDITS_SQL = """
SELECT student_id, round(sum(credits))::INTEGER AS tot_credits
FROM student_courses JOIN courses USING (course_id) GROUP BY ALL
"""


def student_mean_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's unweighted mean grade, which is used for transfer eligibility."""
    return reports.mean_grades(open_snapshot(spark, data_dir))


STUDENT_MEAN_GRADE_SQL = """
SELECT student_id, count(grade) AS graded_courses, sum(grade)::DOUBLE / count(grade) AS avg_grade
FROM student LEFT JOIN student_courses USING (student_id) GROUP BY ALL
"""


def student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's results per term, with semester and cumulative GPA."""
    return reports.transcripts(open_snapshot(spark, data_dir))


STUDENT_TRANSCRIPT_SQL = """
WITH terms AS (
    SELECT student_id, session, semester,
           list({course_id: course_id, credits: credits, grade: grade} ORDER BY course_id) AS results,
           sum(credits) FILTER (grade >= 5) AS earned, sum(credits * grade) FILTER (grade >= 5) AS points
    FROM student_courses LEFT JOIN courses USING (course_id) GROUP BY ALL
)
SELECT student_id, session, semester, results, coalesce(earned, 0)::DECIMAL(16, 2) AS earned_credits,
       points::DOUBLE / earned::DOUBLE AS sgpa,
       coalesce(sum(earned) OVER so_far, 0)::DECIMAL(16, 2) AS cumulative_credits,
       (sum(points) OVER so_far)::DOUBLE / (sum(earned) OVER so_far)::DOUBLE AS cgpa
FROM terms WINDOW so_far AS (PARTITION BY student_id ORDER BY session, semester)
"""


def offering_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students in each offering with their class rank."""
    return reports.rosters(open_snapshot(spark, data_dir))


OFFERING_ROSTER_SQL = """
SELECT course_id, session, semester, student_id, professor_id, email_id, grade,
       count(*) OVER class AS class_size, rank() OVER (class ORDER BY grade DESC) AS class_rank
FROM student_courses JOIN course_offers USING (course_id, session, semester) LEFT JOIN student USING (student_id)
WINDOW class AS (PARTITION BY course_id, session, semester)
"""


def professor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize teaching load and student results per professor and session."""
    return reports.workloads(open_snapshot(spark, data_dir))


PROFESSOR_WORKLOAD_SQL = """
WITH taught AS (
    SELECT professor_id, session, count(*) AS offerings, sum(credits)::DECIMAL(16, 2) AS credits_taught
    FROM course_offers LEFT JOIN courses USING (course_id) GROUP BY ALL
), results AS (
    SELECT professor_id, session, count(grade) AS enrollments, count(DISTINCT student_id) AS students,
           count(*) FILTER (grade >= 5) AS passed, sum(grade)::DOUBLE / count(grade) AS average_grade
    FROM course_offers LEFT JOIN student_courses USING (course_id, session, semester) GROUP BY professor_id, session
)
SELECT professor_id, session, dept_id, offerings, credits_taught, enrollments, students, passed, average_grade
FROM taught JOIN results USING (professor_id, session) LEFT JOIN professor USING (professor_id)
"""

DEPARTMENT_OVERVIEW = """
WITH by_student AS (
    SELECT dept_id, session, semester, count(*) AS students, avg(sgpa) AS mean_sgpa
    FROM student_semester_summary JOIN student USING (student_id)
    WHERE dept_id IS NOT NULL
    GROUP BY dept_id, session, semester
), by_course AS (
    SELECT dept_id, session, semester, count(*) AS courses_graded, max(average_grade) AS best_average
    FROM course_eval JOIN courses USING (course_id)
    WHERE dept_id IS NOT NULL
    GROUP BY dept_id, session, semester
), terms AS (
    SELECT * FROM by_student FULL JOIN by_course USING (dept_id, session, semester)
)
SELECT dept_id, session, semester, dept_name, coalesce(students, 0) AS students, mean_sgpa,
       coalesce(courses_graded, 0) AS courses_graded, best_average
FROM terms LEFT JOIN department USING (dept_id)
"""


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize results per department and term by running Spark SQL against the two report views."""
    return run_sql(spark, data_dir, DEPARTMENT_OVERVIEW)


SQL_VIEWS_SQL = f"""
WITH course_eval AS ({COURSE_EVAL_SQL}), student_semester_summary AS ({STUDENT_SEMESTER_SUMMARY_SQL})
SELECT * FROM ({DEPARTMENT_OVERVIEW})
"""


def dept_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of students each department teaches, per session and overall."""
    return estimates.approx_distinct_students(
        open_snapshot(spark, data_dir).student_courses
    )


def grade_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate grade quartiles per course."""
    return estimates.grade_quartiles(open_snapshot(spark, data_dir).student_courses)


def course_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's mean grade, both raw and adjusted for student ability."""
    return grade_models.fit_course_difficulty(
        open_snapshot(spark, data_dir).student_courses
    )


def grade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest session's grades from earlier sessions and flag likely failures."""
    return grade_models.forecast_grades(
        open_snapshot(spark, data_dir).student_courses, FORECAST_YEAR
    )
