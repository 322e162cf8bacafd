"""Queries for the verdicts and effects of timetable and department changes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.rules import VERDICT_COLUMNS
from rollbook.jobs.requests import CANCEL, CLOSE, RENAME, REVISE_TIMETABLE, SCHEDULE
from rollbook.operators import closures, renames, timetable
from rollbook.queries._inputs import run_trial_job
from rollbook.sources.snapshots import open_snapshot


def offer_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each proposed offering."""
    return run_trial_job(SCHEDULE, spark, data_dir).catalog_verdicts.select(
        *VERDICT_COLUMNS
    )


def offer_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each cancellation, with the enrollments removed and credits refunded."""
    verdicts = run_trial_job(CANCEL, spark, data_dir).catalog_verdicts
    return verdicts.select(
        "seq", "accepted", "reason", "enrollments_removed", "credits_refunded"
    )


def offer_cancel_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students that the cancellations would refund, with their removed courses and new totals."""
    snapshot = open_snapshot(spark, data_dir)
    return timetable.refund_notices(
        snapshot, timetable.cancel(snapshot, CANCEL.read(spark, data_dir)).verdicts
    )


def offer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts for new offerings and cancellations, processed as one ordered sequence."""
    return run_trial_job(REVISE_TIMETABLE, spark, data_dir).catalog_verdicts.select(
        "seq", "op", "accepted", "reason"
    )


def dept_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each department code change, with the counts of updated rows."""
    return run_trial_job(RENAME, spark, data_dir).catalog_verdicts.select(
        "seq", "accepted", "reason", "rows_renamed.*"
    )


def dept_course_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every course, offering and enrollment whose course ID is changed by the department renames."""
    verdicts = run_trial_job(RENAME, spark, data_dir).catalog_verdicts
    return renames.rekeyed_rows(open_snapshot(spark, data_dir), verdicts)


def dept_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each department closure, with the number of enrollments removed."""
    return run_trial_job(CLOSE, spark, data_dir).catalog_verdicts.select(
        *VERDICT_COLUMNS, "enrollments_removed"
    )


def dept_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored row that the department closures would delete or update."""
    snapshot = open_snapshot(spark, data_dir)
    return closures.closure_effects(
        snapshot, closures.close(snapshot, CLOSE.read(spark, data_dir)).verdicts
    )
