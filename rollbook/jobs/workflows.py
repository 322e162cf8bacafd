"""Multi-stage jobs in which each stage publishes its own version and verdicts.

A completed stage has no pending requests, so a restart skips it and resumes from the first
incomplete stage.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.jobs.requests import (
    CANCEL,
    CLOSE,
    ENROLL,
    REGISTER,
    RENAME,
    SCHEDULE,
    TRANSFER,
    RequestJob,
)
from rollbook.operators.integrity import find_violations
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Change
from rollbook.sources.snapshots import Snapshot, SnapshotStore, open_store

logger = logging.getLogger(__name__)

VIOLATIONS_TABLE = "broken_rules"
_INTEGRITY_CHECK_STAGE = "check"


def open_term(
    spark: SparkSession,
    snapshot_dir: str,
    request_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> Snapshot:
    """Schedule offerings, register students, process enrollments, and validate the resulting tables."""
    store = open_store(spark, snapshot_dir, output_dir)
    return _run_integrity_check(
        store, run_stages([SCHEDULE, REGISTER, ENROLL], store, request_dir, policy)
    )


def restructure(
    spark: SparkSession,
    snapshot_dir: str,
    request_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> Snapshot:
    """Cancel offerings, close and then rename departments, and validate the resulting tables.

    The order matters: a cancellation can unblock a closure, and a closure frees a department code.
    """
    store = open_store(spark, snapshot_dir, output_dir)
    return _run_integrity_check(
        store, run_stages([CANCEL, CLOSE, RENAME], store, request_dir, policy)
    )


def run_intake(
    spark: SparkSession,
    snapshot_dir: str,
    request_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> Snapshot:
    """Apply transfers and then registrations, both of which allocate cohort serial numbers."""
    return run_stages(
        [TRANSFER, REGISTER],
        open_store(spark, snapshot_dir, output_dir),
        request_dir,
        policy,
    )


def run_stages(
    stages: Sequence[RequestJob],
    store: SnapshotStore,
    request_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> Snapshot:
    """Run the stages in order, applying each one's full batch to the output of the previous stage."""
    for job in stages:
        job.apply(store, job.read(store.spark, request_dir), policy)
    return store.open()


def _run_integrity_check(store: SnapshotStore, snapshot: Snapshot) -> Snapshot:
    """Publish the tables' constraint violations as a final stage.

    The stages preserve validity, so any violation is pre-existing and does not trigger a rollback.
    """
    if snapshot.job != _INTEGRITY_CHECK_STAGE:
        snapshot = store.publish(
            snapshot,
            Change({VIOLATIONS_TABLE: find_violations(snapshot)}),
            _INTEGRITY_CHECK_STAGE,
        )
    if not snapshot[VIOLATIONS_TABLE].isEmpty():
        logger.warning(
            "version %d breaks declared rules; see its table %s",
            snapshot.version,
            VIOLATIONS_TABLE,
        )
    return snapshot
