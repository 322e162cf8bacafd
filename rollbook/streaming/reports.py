"""Incrementally maintain enrollments and grade reports from a stream of inserts, updates and deletes.

Changes can arrive out of order and arbitrarily late, and can retract a maximum or minimum grade,
which rules out watermarks and streaming aggregations. Instead, the snapshot stores the ``seq`` of the
latest change per key. Each batch prunes its reads to the students and courses it references, and
publishes the enrollment and report patches atomically as one version.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.numbers import safe_divide
from rollbook.functions.rules import ROW
from rollbook.operators import reports
from rollbook.operators.changes import (
    as_patch,
    change_error_reason,
    latest_by_key,
    select_referenced_values,
)
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import lookup
from rollbook.plans.scratch import materialize
from rollbook.plans.sieve import Sieve
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import REMOVED_COLUMN, Change, Patch
from rollbook.schema import ENROLLMENT_KEY, OFFERING_KEY, STUDENT_TERM_KEY
from rollbook.sources.snapshots import Snapshot, SnapshotStore
from rollbook.streaming.feeds import for_each_batch

LATEST_CHANGES = "latest_enrollment_changes"
# Student count per offering and grade: at most 1,001 rows per offering, regardless of class size.
GRADE_COUNTS = "grade_counts"


@dataclass(frozen=True)
class EnrollmentBatch:
    """The inputs for refreshing a report on ``base`` with one micro-batch.

    ``moves`` holds the enrollments added (``sign`` 1) and retracted (``sign`` -1). ``enrollments``
    holds at least all enrollments of the affected students and terms after the batch is applied.
    """

    base: Snapshot
    moves: DataFrame
    enrollments: DataFrame
    policy: Policy


@dataclass(frozen=True)
class IncrementalReport:
    """A report stored as table ``name``. ``refresh`` returns a batch's patches to it and any supporting tables."""

    name: str
    refresh: Callable[[EnrollmentBatch], dict[str, Patch]]


def _refresh_course_eval(batch: EnrollmentBatch) -> dict[str, Patch]:
    counts_df = batch.moves.selectExpr(
        *OFFERING_KEY, "grade", "sign AS students", "true AS moved"
    )
    if GRADE_COUNTS in batch.base:
        stored_counts_df = batch.base.around(GRADE_COUNTS, batch.moves, OFFERING_KEY)
        stored_counts_df = lookup(
            stored_counts_df,
            batch.moves.select(*OFFERING_KEY).distinct(),
            OFFERING_KEY,
            "left_semi",
        )
        counts_df = counts_df.unionByName(
            stored_counts_df.withColumn("moved", lit(False))
        )
    counts_df = counts_df.groupBy(*OFFERING_KEY, "grade").agg(
        F.sum("students").alias("students"), F.max("moved").alias("moved")
    )
    counts_df = materialize(counts_df)
    active_grade = when(ROW.students > 0, ROW.grade)
    report_df = counts_df.groupBy(*OFFERING_KEY).agg(
        F.sum("students").alias("number_of_students"),
        safe_divide(F.sum(ROW.grade * ROW.students), F.sum("students")).alias(
            "average_grade"
        ),
        F.max(active_grade).alias("max_grade"),
        F.min(active_grade).alias("min_grade"),
        (F.sum("students") == 0).alias(REMOVED_COLUMN),
    )
    changed_counts_df = (
        counts_df.where("moved")
        .drop("moved")
        .withColumn(REMOVED_COLUMN, ROW.students == 0)
    )
    return {
        COURSE_EVAL.name: Patch(OFFERING_KEY, report_df),
        GRADE_COUNTS: Patch([*OFFERING_KEY, "grade"], changed_counts_df),
    }


def _refresh_semester_summary(batch: EnrollmentBatch) -> dict[str, Patch]:
    if SEMESTER_SUMMARY.name not in batch.base:
        initial_df = reports.semester_summary(
            batch.enrollments, batch.base.courses, batch.policy
        )
        return {
            SEMESTER_SUMMARY.name: Patch.of(
                STUDENT_TERM_KEY, put=initial_df.dropna(subset=STUDENT_TERM_KEY)
            )
        }
    affected_keys_df = batch.moves.select(*STUDENT_TERM_KEY).distinct()
    enrollments_df = lookup(
        batch.enrollments, affected_keys_df, STUDENT_TERM_KEY, "left_semi"
    )
    recomputed_df = reports.semester_summary(
        enrollments_df, batch.base.courses, batch.policy
    )
    return {
        SEMESTER_SUMMARY.name: Patch.of(
            STUDENT_TERM_KEY, put=recomputed_df, remove=affected_keys_df
        )
    }


COURSE_EVAL = IncrementalReport("course_eval", _refresh_course_eval)
SEMESTER_SUMMARY = IncrementalReport(
    "student_semester_summary", _refresh_semester_summary
)


def maintain_reports(
    incremental_reports: Sequence[IncrementalReport],
    store: SnapshotStore,
    changes_df: DataFrame,
    checkpoint_dir: str,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish ``incremental_reports`` after every micro-batch of decided changes.

    No other job may modify the enrollments in ``store``, because the reports would miss those changes.
    """
    valid_changes_df = changes_df.where(change_error_reason().isNull())
    return for_each_batch(
        valid_changes_df,
        checkpoint_dir,
        lambda batch: apply_changes(incremental_reports, store, batch, policy),
        interval,
    )


def apply_changes(
    incremental_reports: Sequence[IncrementalReport],
    store: SnapshotStore,
    changes_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> Snapshot:
    """Merge one micro-batch, ignoring changes that are not newer than the last one applied to their key."""
    base, student_ids_df, latest_df = (
        store.open(),
        select_referenced_values(changes_df, "student_id"),
        latest_by_key(changes_df),
    )
    if LATEST_CHANGES in base:
        applied_df = base.near(LATEST_CHANGES, student_ids_df).toDF(
            "seen_student", "seen_course", "seen"
        )
        stale_condition = (
            "student_id = seen_student AND course_id = seen_course AND last_seq <= seen"
        )
        latest_df = latest_df.join(applied_df, expr(stale_condition), "left_anti")
    latest_df = materialize(latest_df)
    if (
        all(report.name in base for report in incremental_reports)
        and latest_df.isEmpty()
    ):
        return base

    patch = as_patch(latest_df)
    existing_df = base.around("student_courses", latest_df, ENROLLMENT_KEY)
    retractions_df = existing_df.join(
        latest_df, ENROLLMENT_KEY, "left_semi"
    ).withColumn("sign", lit(-1))
    deltas_df = retractions_df.unionByName(
        latest_df.dropna(subset="grade").drop("last_seq").withColumn("sign", lit(1))
    )
    if any(report.name in base for report in incremental_reports):
        deltas_df = materialize(deltas_df)

    def apply_patch(enrollments_df: DataFrame) -> DataFrame:
        key = struct(*ENROLLMENT_KEY)
        candidates_df, unchanged_df = Sieve.of(latest_df, key).split(
            enrollments_df, key
        )
        return unchanged_df.unionByName(patch.applied_to(candidates_df))

    def make_refresh_task(report: IncrementalReport) -> Callable[[], dict[str, Patch]]:
        if report.name in base:
            term_enrollments_df = patch.applied_to(
                base.around("student_courses", deltas_df, STUDENT_TERM_KEY)
            )
            return lambda: report.refresh(
                EnrollmentBatch(base, deltas_df, term_enrollments_df, policy)
            )
        # Backfill a report that is not stored yet by treating every enrollment as an insert.
        all_enrollments_df = apply_patch(base.student_courses)
        return lambda: report.refresh(
            EnrollmentBatch(
                base,
                all_enrollments_df.withColumn("sign", lit(1)),
                all_enrollments_df,
                policy,
            )
        )

    patches = {
        "student_courses": patch,
        LATEST_CHANGES: Patch.of(
            ENROLLMENT_KEY, latest_df.select(*ENROLLMENT_KEY, "last_seq")
        ),
    }
    for report_patches in run_concurrently(
        store.spark, *map(make_refresh_task, incremental_reports)
    ):
        patches |= report_patches
    return store.publish(base, Change(patched=patches), "maintain-reports")
