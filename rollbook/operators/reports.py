"""Grade reports over the record tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from rollbook.functions.numbers import (
    CREDIT_SUM_TYPE,
    mean,
    coalesce_zero,
    safe_divide,
    whole,
)
from rollbook.functions.rules import ROW
from rollbook.plans.joins import lookup
from rollbook.plans.sizing import with_hash_join_hint, repartition_by_keys
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Records
from rollbook.schema import OFFERING_KEY, STUDENT_TERM_KEY, TERM_KEY


def with_credits(df: DataFrame, courses: DataFrame, how: str = "inner") -> DataFrame:
    """Add the unrounded ``credits`` of each row's ``course_id``."""
    return lookup(
        df,
        with_hash_join_hint(courses.select("course_id", "credits")),
        "course_id",
        how,
    )


def with_credits_by_student(
    enrollments: DataFrame, courses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``credits`` and repartition by student for aggregation. Each student has at most one row per course."""
    return repartition_by_keys(with_credits(enrollments, courses, how), "student_id")


def is_pass(policy: Policy) -> Column:
    """Return whether ``grade`` is a passing grade, which earns credits."""
    return ROW.grade >= lit(policy.pass_grade)


def course_eval(enrollments: DataFrame) -> DataFrame:
    """Compute the student count and mean, max and min grade per course and term, including failing grades.

    Enrollments are unique per student and course, so the row count equals the distinct student
    count and the report needs only one shuffle with partial aggregation.
    """
    return enrollments.groupBy(*OFFERING_KEY).agg(
        count("*").alias("number_of_students"),
        mean("grade").alias("average_grade"),
        F.max("grade").alias("max_grade"),
        F.min("grade").alias("min_grade"),
    )


def semester_summary(
    enrollments: DataFrame,
    courses: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    **extra_aggregates: Column
) -> DataFrame:
    """Compute the credit-weighted mean grade and earned credits per student and term, over passing grades only.

    ``extra_aggregates`` maps output column names to additional aggregates over the same rows.
    """
    return (
        with_credits_by_student(enrollments.where(is_pass(policy)), courses)
        .groupBy(*STUDENT_TERM_KEY)
        .agg(
            safe_divide(F.sum(ROW.grade * ROW.credits), F.sum("credits")).alias("sgpa"),
            F.sum("credits").cast(CREDIT_SUM_TYPE).alias("credits"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
    )


def term_loads(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute ``term_courses`` and unrounded ``term_credits`` per student and term, including failed courses."""
    return (
        with_credits_by_student(enrollments, courses, "left")
        .groupBy(*STUDENT_TERM_KEY)
        .agg(count("*").alias("term_courses"), F.sum("credits").alias("term_credits"))
    )


def exact_credits(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute the unrounded ``exact_credits`` of each student with enrollments, including failed courses."""
    return (
        with_credits_by_student(enrollments, courses)
        .groupBy("student_id")
        .agg(F.sum("credits").alias("exact_credits"))
    )


def total_credits(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute each student's expected credit counter: the exact sum, rounded once."""
    return exact_credits(enrollments, courses).select(
        "student_id", whole(ROW.exact_credits).cast("int").alias("tot_credits")
    )


def class_sizes(enrollments: DataFrame) -> DataFrame:
    """Count enrollments per course and term as ``class_size``. Offerings without enrollments are omitted."""
    return enrollments.groupBy(*OFFERING_KEY).agg(count("*").alias("class_size"))


def mean_grades(records: Records) -> DataFrame:
    """Compute each student's unweighted mean grade over all terms; null if they have no enrollments."""
    grades = records.student_courses.groupBy("student_id").agg(
        count("*").alias("graded_courses"), mean("grade").alias("avg_grade")
    )
    return (
        records.student.select("student_id")
        .join(grades, "student_id", "left")
        .fillna(0, "graded_courses")
    )


def transcripts(records: Records, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return course results, term GPA and cumulative GPA per student and term."""
    earned_credits = when(is_pass(policy), ROW.credits)
    terms = (
        with_credits(records.student_courses, records.courses, "left")
        .groupBy(*STUDENT_TERM_KEY)
        .agg(
            sort_array(collect_list(struct("course_id", "credits", "grade"))).alias(
                "results"
            ),
            coalesce_zero(F.sum(earned_credits)).alias("earned"),
            F.sum(earned_credits * ROW.grade).alias("points"),
        )
    )
    cumulative_window = (
        Window.partitionBy("student_id")
        .orderBy(*TERM_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_credits = F.sum("earned").over(cumulative_window)
    return terms.select(
        *STUDENT_TERM_KEY,
        "results",
        ROW.earned.cast(CREDIT_SUM_TYPE).alias("earned_credits"),
        safe_divide(ROW.points, ROW.earned).alias("sgpa"),
        cumulative_credits.cast(CREDIT_SUM_TYPE).alias("cumulative_credits"),
        safe_divide(F.sum("points").over(cumulative_window), cumulative_credits).alias(
            "cgpa"
        ),
    )


def rosters(records: Records) -> DataFrame:
    """List the students of each offering with the class size and their rank by grade.

    Ranks come from each offering's grade histogram, which has at most 1,001 rows, so a large
    compulsory course is never sorted in a single task.
    """
    offering_window = Window.partitionBy(*OFFERING_KEY)
    higher_grades_window = offering_window.orderBy(desc("grade")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    grade_ranks = (
        records.student_courses.groupBy(*OFFERING_KEY, "grade")
        .count()
        .select(
            *OFFERING_KEY,
            "grade",
            F.sum("count").over(offering_window).alias("class_size"),
            (coalesce_zero(F.sum("count").over(higher_grades_window)) + 1).alias(
                "class_rank"
            ),
        )
        .join(records.course_offers.select(*OFFERING_KEY, "professor_id"), OFFERING_KEY)
    )
    ranked = lookup(
        records.student_courses, grade_ranks, [*OFFERING_KEY, "grade"], "inner"
    )
    return lookup(
        ranked, records.student.select("student_id", "email_id"), "student_id"
    ).select(
        *OFFERING_KEY,
        "student_id",
        "professor_id",
        "email_id",
        "grade",
        "class_size",
        "class_rank",
    )


def workloads(records: Records, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarize teaching load and student results per professor and session."""
    group_key = ["professor_id", "session"]
    offerings = records.course_offers.select(*OFFERING_KEY, "professor_id")
    teaching_stats = (
        with_credits(offerings, records.courses, "left")
        .groupBy(*group_key)
        .agg(
            count("*").alias("offerings"),
            F.sum("credits").cast(CREDIT_SUM_TYPE).alias("credits_taught"),
        )
    )
    enrollment_stats = (
        lookup(records.student_courses, offerings, OFFERING_KEY, "inner")
        .groupBy(*group_key)
        .agg(
            count("*").alias("enrollments"),
            count_distinct("student_id").alias("students"),
            count_if(is_pass(policy)).alias("passed"),
            mean("grade").alias("average_grade"),
        )
    )
    count_columns = ["enrollments", "students", "passed"]
    return (
        teaching_stats.join(enrollment_stats, group_key, "left")
        .join(
            records.professor.select("professor_id", "dept_id"), "professor_id", "left"
        )
        .select(
            *group_key,
            "dept_id",
            "offerings",
            "credits_taught",
            *count_columns,
            "average_grade",
        )
        .fillna(0, count_columns)
    )
