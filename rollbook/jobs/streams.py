"""Streaming jobs that read Parquet request files from a landing directory (``inbox``).

Without an ``interval``, a job processes all available data and stops, which suits scheduled runs.
With one, such as ``"1 minute"``, it keeps running. Both modes resume from ``checkpoint_dir``.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.jobs.requests import JOBS
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.schema import ENROLLMENT_REQUESTS
from rollbook.sources.snapshots import open_store
from rollbook.streaming.admission import decide_stream
from rollbook.streaming.credit_totals import maintain_credit_totals
from rollbook.streaming.feeds import read_stream
from rollbook.streaming.reports import COURSE_EVAL, SEMESTER_SUMMARY, maintain_reports


def follow_requests(
    spark: SparkSession,
    job: str,
    snapshot_dir: str,
    inbox: str,
    checkpoint_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the named request job on each micro-batch."""
    requests = read_stream(spark, inbox, JOBS[job].feed)
    store = open_store(spark, snapshot_dir, output_dir)
    return decide_stream(JOBS[job], store, requests, checkpoint_dir, policy, interval)


def follow_reports(
    spark: SparkSession,
    snapshot_dir: str,
    inbox: str,
    checkpoint_dir: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain both grade reports in a separate directory from a stream of approved enrollment changes."""
    changes = read_stream(spark, inbox, ENROLLMENT_REQUESTS)
    store = open_store(spark, snapshot_dir, output_dir)
    return maintain_reports(
        [COURSE_EVAL, SEMESTER_SUMMARY],
        store,
        changes,
        checkpoint_dir,
        policy,
        interval,
    )


def follow_credit_totals(
    spark: SparkSession,
    snapshot_dir: str,
    inbox: str,
    checkpoint_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running credit totals in a separate directory from a stream of approved enrollment changes."""
    changes = read_stream(spark, inbox, ENROLLMENT_REQUESTS)
    return maintain_credit_totals(
        open_store(spark, snapshot_dir, output_dir), changes, checkpoint_dir, interval
    )
