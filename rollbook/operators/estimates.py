"""Approximate reports built on mergeable sketches, whose size does not grow with the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from rollbook.functions.identifiers import extract_course_prefix
from rollbook.functions.rules import ROW

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def approx_distinct_students(enrollments: DataFrame) -> DataFrame:
    """Estimate the number of distinct students each department teaches, per session and across all sessions.

    The all-sessions estimate merges the per-session sketches, so the enrollments are scanned only once.
    """
    session_sketches = enrollments.groupBy(
        extract_course_prefix(ROW.course_id).alias("dept_id"), "session"
    ).agg(
        count("*").alias("enrollments"),
        hll_sketch_agg("student_id", SKETCH_BITS).alias("sketch"),
    )
    return (
        session_sketches.withColumn("all_sessions", explode(lit([False, True])))
        .groupBy(
            "dept_id",
            "all_sessions",
            when(ROW.all_sessions, "all").otherwise(ROW.session).alias("session"),
        )
        .agg(
            F.sum("enrollments").alias("enrollments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_students"),
        )
    )


def grade_quartiles(enrollments: DataFrame) -> DataFrame:
    """Compute approximate grade quartiles per course; each is an observed grade, not an interpolated one."""
    quartiles = percentile_approx("grade", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        enrollments.groupBy("course_id")
        .agg(count("*").alias("grade_count"), quartiles.alias("quartiles"))
        .select(
            "course_id",
            "grade_count",
            *(ROW.quartiles[i].alias(name) for i, name in enumerate(QUARTILES))
        )
    )
