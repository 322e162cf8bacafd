"""Bulk operations that bypass the admission rules: backfills, repairs and cleanup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from rollbook.functions.numbers import coalesce_zero
from rollbook.functions.rules import ROW, first_match, is_true, with_reason
from rollbook.operators.changes import row_fault
from rollbook.operators.reconciliation import reconcile_cohort_counters
from rollbook.operators.reports import class_sizes, total_credits
from rollbook.plans.joins import with_membership_flag, lookup, union_all
from rollbook.plans.scratch import materialize
from rollbook.records import Change, Decision, Patch, Records
from rollbook.schema import (
    COURSE_OFFERS,
    ENROLLMENT_KEY,
    INSERT,
    OFFERING_KEY,
    VALID_ENTRY,
)
from rollbook.sources.extracts import row_key
from rollbook.sources.tables import filter_by_op


def append_enrollments(records: Records, requests: DataFrame) -> Decision:
    """Append INSERT requests, enforcing only table constraints and leaving all counters unchanged.

    Existing enrollments are never overwritten. Valid requests are deduplicated by key, keeping the first.
    """
    requests = filter_by_op(requests, INSERT)
    candidates = requests.select("*", "new_row.student_id", "new_row.course_id")
    candidates = with_membership_flag(
        candidates, "course_known", ROW.course_id, records.courses.select("course_id")
    )
    candidates = with_membership_flag(
        candidates,
        "student_known",
        ROW.student_id,
        records.student.select("student_id"),
    )
    foreign_key_error = when(~(ROW.student_known & ROW.course_known), "foreign_key")
    candidates = materialize(
        candidates.withColumn(
            "fault", coalesce(row_fault(ROW.new_row), foreign_key_error)
        )
    )

    first_inserts = (
        candidates.where(ROW.fault.isNull())
        .groupBy(*ENROLLMENT_KEY)
        .agg(F.min("seq").alias("winner"))
        .join(records.student_courses, ENROLLMENT_KEY, "left_anti")
    )
    reason = first_match(
        (ROW.fault.isNotNull(), ROW.fault),
        (~ROW.seq.eqNullSafe(ROW.winner), "duplicate_key"),
    )
    verdicts = with_reason(lookup(candidates, first_inserts, ENROLLMENT_KEY), reason)
    verdicts = materialize(verdicts.select(*requests.columns, "accepted", "reason"))
    return Decision(
        verdicts,
        Change(
            appended={"student_courses": verdicts.where("accepted").select("new_row.*")}
        ),
    )


def recount_credits(records: Records) -> DataFrame:
    """Return the students with ``tot_credits`` recomputed from their enrollments to correct any drift.

    A student without enrollments keeps their existing total.
    """
    recomputed_totals = total_credits(
        records.student_courses, records.courses
    ).withColumnRenamed("tot_credits", "recount")
    return (
        records.student.join(recomputed_totals, "student_id", "left")
        .withColumn("tot_credits", coalesce("recount", "tot_credits"))
        .drop("recount")
    )


def repaired_counters(records: Records) -> tuple[DataFrame, Change]:
    """Return the corrections needed for the seat and cohort counters, and the change that applies them.

    A seat counter is set to its offering's enrollment count. A cohort counter that would reissue a
    serial is raised past the highest one in use; cohort counters are never lowered or created.
    """
    offerings_with_sizes = records.course_offers.join(
        class_sizes(records.student_courses), OFFERING_KEY, "left"
    )
    lagging_cohorts = reconcile_cohort_counters(records).where(ROW.status == "behind")
    corrections, patches = [], {}
    for table, counter_column, df, expected_value in (
        (
            COURSE_OFFERS,
            "enrollments",
            offerings_with_sizes,
            coalesce_zero("class_size"),
        ),
        (VALID_ENTRY, "seq_number", lagging_cohorts, coalesce_zero("max_serial") + 1),
    ):
        repaired = df.withColumns(
            {
                "old_value": ROW[counter_column],
                counter_column: expected_value.cast("int"),
            }
        )
        repaired = materialize(
            repaired.where(~ROW.old_value.eqNullSafe(ROW[counter_column]))
        )
        patches[table.name] = Patch.of(table.key, repaired.select(*table.columns))
        correction = repaired.select(
            lit(table.name), row_key(table), "old_value", counter_column
        )
        corrections.append(
            correction.toDF("table_name", "row_key", "old_value", "new_value")
        )
    return union_all(corrections), Change(patched=patches)


def drop_unused_offerings(records: Records) -> DataFrame:
    """Filter out offerings that have a seat counter of 0 and no enrollments."""
    is_unused = (ROW.enrollments == 0) & ROW.class_size.isNull()
    offerings_with_sizes = records.course_offers.join(
        class_sizes(records.student_courses), OFFERING_KEY, "left"
    )
    return offerings_with_sizes.where(~is_true(is_unused)).drop("class_size")
