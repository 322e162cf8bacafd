"""Bulk validation and maintenance jobs that bypass admission rules. All are safe to rerun."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.rules import ROW
from rollbook.jobs.requests import exclude_processed_requests
from rollbook.operators import changes, integrity, maintenance
from rollbook.operators.loading import QUARANTINE
from rollbook.plans.scratch import materialize, scratch_scope
from rollbook.records import Change
from rollbook.schema import ENROLLMENT_REQUESTS, INSERT
from rollbook.sources.snapshots import Snapshot, open_store
from rollbook.sources.tables import read_feed, read_requests, strip_padding

# The ``seq`` of the source request for each enrollment upserted by the last merge.
PROVENANCE_TABLE = "enrollment_provenance"
# Every request processed by any backload, with its verdict.
BACKLOAD_VERDICTS_TABLE = "backload_verdicts"
# The old and new value of each counter changed by the last repair.
COUNTER_CORRECTIONS_TABLE = "counter_corrections"


def check_snapshot(
    spark: SparkSession, snapshot_dir: str, version: int | None = None
) -> DataFrame:
    """List the constraint violations in a snapshot. The result is empty if all tables are valid."""
    return integrity.find_violations(open_store(spark, snapshot_dir).open(version))


def rewrite_snapshot(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> Snapshot:
    """Rewrite every table into a self-contained version that references no earlier files.

    This also compacts each table's layers and partitions large tables into buckets. Run it before
    streaming onto plain input tables, so that each micro-batch reads only the buckets it needs.
    """
    store = open_store(spark, snapshot_dir, output_dir)
    base = store.open()
    return store.publish(
        base, Change({name: base[name] for name in base.stored}), "rewrite"
    )


def list_unused_folders(
    spark: SparkSession, snapshot_dir: str, keep: int = 1
) -> DataFrame:
    """List the data directories not referenced by the latest ``keep`` versions. Nothing is deleted."""
    return spark.createDataFrame(
        zip(open_store(spark, snapshot_dir).unused_folders(keep)), "path string"
    )


def backload_enrollments(
    spark: SparkSession,
    snapshot_dir: str,
    request_dir: str,
    output_dir: str | None = None,
) -> Snapshot:
    """Append the proposed enrollments that satisfy the table's constraints and quarantine the rest.

    Requests stored or quarantined by an earlier backload are skipped. If none remain, nothing is published.
    """
    store = open_store(spark, snapshot_dir, output_dir)
    base = store.open()
    with scratch_scope(spark):
        requests = read_requests(spark, request_dir, ENROLLMENT_REQUESTS, INSERT)
        if BACKLOAD_VERDICTS_TABLE in base:
            requests = exclude_processed_requests(
                base[BACKLOAD_VERDICTS_TABLE], requests
            )
            if requests.isEmpty():
                return base
        decision = maintenance.append_enrollments(base, requests)
        rejected = decision.verdicts.where(~ROW.accepted).drop("accepted")
        audit_change = Change(
            {QUARANTINE: rejected},
            appended={BACKLOAD_VERDICTS_TABLE: decision.verdicts},
        )
        return store.publish(base, decision.change | audit_change, "backload")


def merge_enrollments(
    spark: SparkSession,
    snapshot_dir: str,
    request_dir: str,
    output_dir: str | None = None,
) -> Snapshot:
    """Merge a feed of approved changes into the enrollments table, quarantining invalid changes."""
    store = open_store(spark, snapshot_dir, output_dir)
    base = store.open()
    feed = strip_padding(
        read_feed(spark, request_dir, ENROLLMENT_REQUESTS), ENROLLMENT_REQUESTS
    )
    feed = feed.withColumn("reason", changes.change_error_reason())
    with scratch_scope(spark):
        latest = materialize(changes.latest_by_key(feed.where(ROW.reason.isNull())))
        tables = {
            PROVENANCE_TABLE: latest.dropna(subset="grade").select(
                "student_id", "course_id", ROW.last_seq.alias("seq")
            ),
            QUARANTINE: feed.dropna(subset="reason").dropDuplicates(["seq"]),
        }
        return store.publish(
            base,
            Change(tables, patched={"student_courses": changes.as_patch(latest)}),
            "merge",
        )


def repair_credit_totals(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> Snapshot:
    """Recompute drifted credit totals from each student's enrollments."""
    store = open_store(spark, snapshot_dir, output_dir)
    base = store.open()
    return store.publish(
        base, Change({"student": maintenance.recount_credits(base)}), "repair-credits"
    )


def repair_counters(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> Snapshot:
    """Recompute drifted seat counters and advance lagging cohort counters, recording every correction."""
    store = open_store(spark, snapshot_dir, output_dir)
    base = store.open()
    with scratch_scope(spark):
        corrections, change = maintenance.repaired_counters(base)
        return store.publish(
            base,
            change | Change({COUNTER_CORRECTIONS_TABLE: corrections}),
            "repair-counters",
        )


def prune_offerings(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> Snapshot:
    """Delete offerings that have no enrollments."""
    store = open_store(spark, snapshot_dir, output_dir)
    base = store.open()
    return store.publish(
        base,
        Change({"course_offers": maintenance.drop_unused_offerings(base)}),
        "prune-offerings",
    )
