"""Validate sketches against exact values, the model fit against a direct solve, and forecasts on held-out grades."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rollbook.operators.classmates import echoes
from rollbook.operators.estimates import approx_distinct_students
from rollbook.operators.grade_models import fit_course_difficulty, forecast_grades
from rollbook.plans.sizing import TASK_BYTES_SETTING
from rollbook.queries import reports
from rollbook.sources.snapshots import open_snapshot
from tests.support import (
    Dataset,
    assert_same_rows,
    make_enrollment,
    create_df,
    collect_rows,
    run_query_with_schema_check,
)


def get_grades_pdf(dataset):
    return pd.DataFrame(dataset.rows["student_courses"]).astype({"grade": float})


def test_student_estimates_are_within_five_percent(spark, data):
    students_by_group = defaultdict(list)
    for row in data.rows["student_courses"]:
        students_by_group[row["course_id"][:3], False, row["session"]].append(
            row["student_id"]
        )
        students_by_group[row["course_id"][:3], True, "all"].append(row["student_id"])

    estimates = collect_rows(
        run_query_with_schema_check(spark, "dept_students_approx", data)
    )

    assert len(estimates) == len(students_by_group)
    for row in estimates:
        students = students_by_group[
            row["dept_id"], row["all_sessions"], row["session"]
        ]
        assert row["enrollments"] == len(students)
        assert row["approx_students"] == pytest.approx(
            len(set(students)), rel=0.05, abs=2
        )


def test_student_estimates_stay_accurate_at_high_cardinality(spark):
    columns = (
        "string(id % 400000) AS student_id",
        "'AAA101' AS course_id",
        "'2022-2023' AS session",
    )
    enrollments_df = spark.range(900_000).selectExpr(*columns)

    for row in collect_rows(approx_distinct_students(enrollments_df)):
        assert row["approx_students"] == pytest.approx(400_000, rel=0.05)


def test_approx_quartiles_are_observed_grades_within_rank_tolerance(spark, data):
    grades_by_course = dict(iter(get_grades_pdf(data).groupby("course_id").grade))

    estimates = collect_rows(
        run_query_with_schema_check(spark, "grade_quantiles_approx", data)
    )

    assert len(estimates) == len(grades_by_course)
    for row in estimates:
        course_grades = grades_by_course[row["course_id"]]
        assert row["grade_count"] == len(course_grades)
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), map(float, (row["p25"], row["p50"], row["p75"]))
        ):
            assert (course_grades == estimate).any()
            assert (course_grades < estimate).sum() <= (quantile + 0.01) * len(
                course_grades
            ) + 1
            assert (course_grades <= estimate).sum() >= (quantile - 0.01) * len(
                course_grades
            ) - 1


def test_adjusted_grades_match_closed_form_solution(spark, data):
    grades = get_grades_pdf(data)
    global_mean = grades.grade.mean()
    incidence = pd.crosstab(grades.student_id, grades.course_id)
    weights = incidence.div(incidence.sum(axis=1) + 5, axis=0).T
    centered = grades.grade - global_mean
    system_matrix = np.diag(incidence.sum() + 5) - weights @ incidence
    rhs = (
        centered.groupby(grades.course_id).sum()
        - weights @ centered.groupby(grades.student_id).sum()
    )
    expected = dict(
        zip(incidence.columns, global_mean + np.linalg.solve(system_matrix, rhs))
    )

    fitted = collect_rows(
        run_query_with_schema_check(spark, "course_difficulty_fit", data)
    )

    assert {row["course_id"]: row["adjusted_grade"] for row in fitted} == pytest.approx(
        expected, rel=0, abs=1e-6
    )
    course_means = grades.groupby("course_id").grade.mean().to_dict()
    assert {row["course_id"]: row["average_grade"] for row in fitted} == pytest.approx(
        course_means
    )


def test_echoes_aggregates_across_blocks_without_rejoining_enrollments(
    spark, configure
):
    configure({TASK_BYTES_SETTING: 500})
    signals = {f"c{n}": float(n) for n in range(12)} | {"c0": None}
    courses_by_student = {
        f"s{n}": [f"c{(n + offset) % 11}" for offset in range(1 + n % 4)]
        + [None] * (n % 9 == 0)
        for n in range(40)
    }
    pairs = [
        (student, course)
        for student in courses_by_student
        for course in courses_by_student[student]
    ] + [(None, "c11")]
    enrollments_df = create_df(
        spark,
        [{"student_id": student, "course_id": course} for student, course in pairs],
    )
    courses_df = create_df(
        spark,
        [{"course_id": course, "signal": signal} for course, signal in signals.items()],
    )
    smoothed_means = {
        s: sum(signals.get(c) or 0 for c in courses_by_student[s])
        / (len(courses_by_student[s]) + 5)
        for s in courses_by_student
    }
    expected = [
        {
            "course_id": c,
            "echo": sum(
                smoothed_means[s]
                for s in courses_by_student
                if c in courses_by_student[s]
            ),
        }
        for c in signals
    ]
    with echoes(enrollments_df, courses_df, 5.0) as propagate:
        assert (
            "Join"
            not in propagate(courses_df)._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(propagate(courses_df), expected)


def test_identical_grades_are_not_adjusted(spark, tmp_path):
    dataset = Dataset.write(
        tmp_path,
        {
            "student_courses": [
                make_enrollment("A", "AAA101"),
                make_enrollment("B", "AAA101"),
            ]
        },
    )

    fitted_df = fit_course_difficulty(
        open_snapshot(spark, dataset.folder).student_courses
    )

    assert_same_rows(
        fitted_df,
        [
            {
                "course_id": "AAA101",
                "enrollments": 2,
                "average_grade": 7.0,
                "adjusted_grade": 7.0,
            }
        ],
    )


def test_forecast_beats_mean_baseline_on_held_out_session(spark, sample):
    grades = get_grades_pdf(sample)
    is_holdout = grades.session.str[:4].astype(int) >= reports.FORECAST_YEAR
    train = grades[~is_holdout]
    holdout = grades[is_holdout]
    global_mean = train.grade.mean()
    means = [
        holdout[key].map(train.groupby(key).grade.mean()).fillna(global_mean)
        for key in ("student_id", "course_id")
    ]
    baseline_mse = (sum(means) - global_mean - holdout.grade).pow(2).mean()

    forecast = holdout.merge(
        pd.DataFrame(
            collect_rows(run_query_with_schema_check(spark, "grade_forecast", sample))
        ),
        how="outer",
    )

    assert len(forecast) == len(holdout) >= 1000
    assert forecast.predicted_grade.between(0, 10).all()
    assert (forecast.at_risk == (forecast.predicted_grade < 5)).all()
    assert (forecast.predicted_grade - forecast.grade).pow(2).mean() <= baseline_mse


def test_forecast_has_no_target_leakage(spark, campus):
    enrollments_df = open_snapshot(spark, campus.folder).student_courses
    masked_df = enrollments_df.withColumn(
        "grade", when(col("session") < "2023", col("grade"))
    )

    assert_same_rows(
        forecast_grades(masked_df, 2023),
        collect_rows(forecast_grades(enrollments_df, 2023)),
    )
    assert (
        forecast_grades(enrollments_df, 2000).where("predicted_grade IS NULL").isEmpty()
    )
