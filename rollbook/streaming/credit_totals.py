"""Maintain a running credit total per student from a stream of decided enrollment changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.numbers import coalesce_zero, whole
from rollbook.functions.rules import ROW
from rollbook.jobs.requests import exclude_processed_requests
from rollbook.operators.changes import adds_row, affected_student_id, removes_row
from rollbook.plans.joins import lookup_by
from rollbook.plans.scratch import materialize
from rollbook.records import Change, Patch
from rollbook.sources.snapshots import Snapshot, SnapshotStore
from rollbook.streaming.feeds import for_each_batch

TOTALS_TABLE = "credit_totals"
ADJUSTMENTS_TABLE = "credit_adjustments"


def maintain_credit_totals(
    store: SnapshotStore,
    changes_df: DataFrame,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each student's credit total and change count after every micro-batch.

    Adjustments are committed to a journal table in the same version as the totals, so redelivered
    rows are deduplicated however late they arrive, without keeping any state in memory.
    """
    adjustments_df = compute_adjustments(changes_df, store.open().courses)
    return for_each_batch(
        adjustments_df,
        checkpoint_dir,
        lambda batch_df: apply_adjustments(store, batch_df),
        interval,
    )


def compute_adjustments(changes_df: DataFrame, courses_df: DataFrame) -> DataFrame:
    """Return the affected student and the delta in whole credits for each change. Supports streaming DataFrames.

    Changes whose delta depends on an unknown course are dropped.
    """
    for side in ("new", "old"):
        credits_df = courses_df.select(
            "course_id", whole(ROW.credits).alias(f"{side}_credits")
        )
        changes_df = lookup_by(
            changes_df, ROW[f"{side}_row.course_id"], credits_df, "course_id"
        )
    credits_added = when(adds_row(), ROW.new_credits).otherwise(0)
    credits_removed = when(removes_row(), ROW.old_credits).otherwise(0)
    return changes_df.select(
        "seq",
        affected_student_id().alias("student_id"),
        (credits_added - credits_removed).alias("adjustment"),
    ).dropna()


def apply_adjustments(store: SnapshotStore, batch_df: DataFrame) -> Snapshot:
    """Apply the adjustments not yet in the journal. Adjustments for unknown students do not affect any total."""
    base = store.open()
    has_totals = TOTALS_TABLE in base
    batch_df = batch_df.dropDuplicates(["seq"])
    unprocessed_df = (
        exclude_processed_requests(base[ADJUSTMENTS_TABLE], batch_df)
        if has_totals
        else materialize(batch_df)
    )
    if has_totals and unprocessed_df.isEmpty():
        return base

    deltas_df = unprocessed_df.groupBy("student_id").agg(
        count("*").alias("applied"), F.sum("adjustment").alias("adjustment")
    )
    if has_totals:
        joined_df = base.near(TOTALS_TABLE, unprocessed_df.select("student_id")).join(
            deltas_df, "student_id"
        )
    else:
        joined_df = base.student.withColumn("changes", lit(0)).join(
            deltas_df, "student_id", "left"
        )
    totals_df = joined_df.select(
        "student_id",
        (ROW.changes + coalesce_zero("applied")).alias("changes"),
        (ROW.tot_credits + coalesce_zero("adjustment")).alias("tot_credits"),
    )
    change = Change(
        appended={ADJUSTMENTS_TABLE: unprocessed_df},
        patched={TOTALS_TABLE: Patch.of(["student_id"], totals_df)},
    )
    return store.publish(base, change, "maintain-credit-totals")
