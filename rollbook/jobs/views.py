"""Spark SQL views over the record tables and both grade reports."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import reports
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Records
from rollbook.schema import TABLES
from rollbook.sources.snapshots import open_snapshot


def register_views(records: Records, policy: Policy = DEFAULT_POLICY) -> None:
    """Register the eight tables, ``course_eval`` and ``student_semester_summary`` as temporary views.

    The reports are computed on read, and all ten views are replaced together, so the reports
    are always consistent with the registered tables.
    """
    views = {name: records[name] for name in TABLES}
    views["course_eval"] = reports.course_eval(records.student_courses)
    views["student_semester_summary"] = reports.semester_summary(
        records.student_courses, records.courses, policy
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    snapshot_dir: str,
    sql: str,
    policy: Policy = DEFAULT_POLICY,
    version: int | None = None,
) -> DataFrame:
    """Run a SQL query against a snapshot's views, using the latest version by default."""
    register_views(open_snapshot(spark, snapshot_dir, version), policy)
    return spark.sql(sql)
