"""Test that the amount of data per task stays constant as tables grow."""

import re

import pytest

from rollbook.plans.scratch import materialize
from rollbook.plans.sizing import TASK_BYTES_SETTING, repartition_by_keys
from rollbook.queries import all_queries


@pytest.fixture
def plans(spark, configure, campus, monkeypatch):
    """Capture the physical plans of every DataFrame a query writes or returns, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    captured_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )

    def collect_plans(name):
        captured_dfs.append(all_queries()[name](spark, campus.folder))
        return "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )

    return collect_plans


def test_partition_count_scales_linearly_with_input_size(spark, configure):
    configure({TASK_BYTES_SETTING: 1000})
    tables = (
        materialize(spark.range(size).selectExpr("xxhash64(id) AS key"))
        for size in (50_000, 500_000)
    )
    small_count, large_count = (
        repartition_by_keys(df, "key").rdd.getNumPartitions() for df in tables
    )
    assert 9 * small_count < large_count < 11 * small_count


@pytest.mark.parametrize(
    "name",
    [
        "enroll_term_credit_cap",
        "student_total_credits",
        "overall_averages",
        "stored_rule_breaches",
        "grade_forecast",
        "enroll_total_credit_cap",
        "update_where",
        "student_semester_summary",
    ],
)
def test_query_hash_joins_courses_and_repartitions_by_student(plans, name):
    plan = plans(name)
    assert (
        "ShuffledHashJoin [course_id" in plan and "SortMergeJoin [course_id" not in plan
    )
    assert re.search(
        r"hashpartitioning\(student_id#\d+, \d+\), REPARTITION_BY_NUM", plan
    )
