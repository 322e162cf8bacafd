"""Queries for registration and transfer verdicts and the resulting student and cohort updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rollbook.functions.rules import VERDICT_COLUMNS
from rollbook.jobs.requests import REGISTER, REGISTER_AND_TRANSFER, TRANSFER
from rollbook.jobs.workflows import run_intake
from rollbook.operators import registration, transfers
from rollbook.plans.scratch import new_scratch_path
from rollbook.queries._inputs import run_trial_job
from rollbook.schema import COHORT_KEY, STUDENT_DEPT_CHANGE
from rollbook.sources.snapshots import open_snapshot
from rollbook.sources.tables import filter_by_op


def register_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each registration request."""
    return run_trial_job(REGISTER, spark, data_dir).student_verdicts.select(
        *VERDICT_COLUMNS
    )


def transfer_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each transfer request."""
    return run_trial_job(TRANSFER, spark, data_dir).student_verdicts.select(
        *VERDICT_COLUMNS
    )


def student_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay registrations and transfers as a single ordered sequence and return each request's verdict."""
    result = run_trial_job(REGISTER_AND_TRANSFER, spark, data_dir)
    return result.student_verdicts.select("seq", "op", "accepted", "reason", "message")


def transfer_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's ID, department, email and enrollment count after applying transfers."""
    result = run_trial_job(TRANSFER, spark, data_dir)
    enrollment_counts = result.student_courses.groupBy("student_id").agg(
        count("*").alias("enrollments")
    )
    return (
        transfers.moved_students(
            open_snapshot(spark, data_dir).student, result.student_verdicts
        )
        .join(enrollment_counts, "student_id", "left")
        .select("stored_student_id", "student_id", "dept_id", "email_id", "enrollments")
        .fillna(0, "enrollments")
    )


def transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated transfer log, with the ``seq`` of the request that added each new row."""
    result = run_trial_job(TRANSFER, spark, data_dir)
    new_entries = transfers.department_changes(result.student_verdicts)
    return result.student_dept_change.join(
        new_entries, STUDENT_DEPT_CHANGE.columns, "left"
    )


def cohort_counter_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's next serial number after the yearly intake, with its transfer and admission counts."""
    result = run_intake(spark, data_dir, data_dir, output_dir=new_scratch_path(spark))
    accepted_registrations = filter_by_op(result.student_verdicts, *REGISTER.ops).where(
        "accepted"
    )
    return (
        result.valid_entry.join(
            registration.count_cohort_intake(
                transfers.arrivals(result.student_verdicts), "transferred_in"
            ),
            COHORT_KEY,
            "left",
        )
        .join(
            registration.count_cohort_intake(accepted_registrations, "admitted"),
            COHORT_KEY,
            "left",
        )
        .select(*COHORT_KEY, "transferred_in", "admitted", "seq_number")
        .fillna(0, ["transferred_in", "admitted"])
    )
