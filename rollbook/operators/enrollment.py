"""Process enroll, amend and drop requests with sequential semantics and compute the resulting table changes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, max_by

from rollbook.functions.numbers import coalesce_zero
from rollbook.functions.rules import ROW, VERDICT_COLUMNS, with_verdict
from rollbook.operators.admission import ALL_KINDS, AdmissionRules
from rollbook.operators.changes import (
    as_patch,
    affected_student_id,
    latest_by_key,
    select_referenced_values,
)
from rollbook.operators.proposals import build_admission_cases
from rollbook.operators.reports import class_sizes
from rollbook.plans.scratch import materialize
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Change, Decision, Records, patches
from rollbook.schema import DELETE, INSERT, OFFERING_KEY, UPDATE
from rollbook.sources.tables import filter_by_op


def enroll(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Decision:
    """Process INSERT requests, enforcing all admission rules.

    An accepted request is stored, increments the seat counter and recomputes the student's credit total.
    """
    return _process_requests(records, filter_by_op(requests, INSERT), policy, (INSERT,))


def amend(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Decision:
    """Process UPDATE requests, enforcing table constraints but no admission rules.

    The credit difference is applied only to the new row's student, and seat counters are unchanged.
    """
    return _process_requests(records, filter_by_op(requests, UPDATE), policy, (UPDATE,))


def drop(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Decision:
    """Process DELETE requests. A drop reduces the credit total, floored at zero, and does not free a seat."""
    return _process_requests(records, filter_by_op(requests, DELETE), policy, (DELETE,))


def add_and_drop(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Decision:
    """Process interleaved inserts, updates and deletes; any other operation is rejected as ``unknown_op``."""
    return _process_requests(records, requests, policy, ALL_KINDS)


def decide(
    records: Records, requests: DataFrame, policy: Policy, op_types: tuple[str, ...]
) -> DataFrame:
    """Return the requests with their verdicts. ``op_types`` lists the operations present, to skip unneeded work."""
    cases = AdmissionRules(policy, op_types).decide(
        build_admission_cases(records, requests, op_types)
    )
    verdicts = with_verdict(
        requests.join(cases.select("seq", "reason", "tot_credits"), "seq"),
        ROW.reason,
        policy,
    )
    return materialize(
        verdicts.select(
            *dict.fromkeys(["seq", *requests.columns, *VERDICT_COLUMNS, "tot_credits"])
        )
    )


def count_admissions(verdicts: DataFrame) -> DataFrame:
    """Count the accepted inserts per course and term as ``admitted``."""
    admitted = filter_by_op(verdicts, INSERT).where("accepted").select("new_row.*")
    return class_sizes(admitted).withColumnRenamed("class_size", "admitted")


def take_seats(offerings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each offering's admissions to its seat counter; a null counter stays null."""
    return (
        offerings.join(count_admissions(verdicts), OFFERING_KEY, "left")
        .withColumn(
            "enrollments", (ROW.enrollments + coalesce_zero("admitted")).cast("int")
        )
        .drop("admitted")
    )


def with_totals(students: DataFrame, accepted: DataFrame) -> DataFrame:
    """Update ``tot_credits`` from the latest accepted request for each ``student_id``."""
    latest_totals = accepted.groupBy("student_id").agg(
        max_by("tot_credits", "seq").alias("last_total")
    )
    return (
        students.join(latest_totals, "student_id", "left")
        .withColumn("tot_credits", coalesce("last_total", "tot_credits"))
        .drop("last_total")
    )


def _process_requests(
    records: Records, requests: DataFrame, policy: Policy, op_types: tuple[str, ...]
) -> Decision:
    student_ids = select_referenced_values(requests, "student_id")
    course_ids = select_referenced_values(requests, "course_id")
    pruned_records = records.narrowed(
        student=student_ids,
        student_courses=student_ids,
        courses=course_ids,
        course_offers=course_ids,
    )
    verdicts = decide(pruned_records, requests, policy, op_types)
    accepted = verdicts.where("accepted")
    credit_updates = accepted.withColumn("student_id", affected_student_id())
    counter_updaters = {"student": partial(with_totals, accepted=credit_updates)}
    affected_rows = {
        "student": records.around("student", credit_updates, ["student_id"])
    }
    if INSERT in op_types:
        counter_updaters["course_offers"] = partial(take_seats, verdicts=verdicts)
        affected_rows["course_offers"] = records.around(
            "course_offers", accepted.select("new_row.*"), OFFERING_KEY
        )
    if op_types == (INSERT,):
        enrollment_change = Change(
            appended={"student_courses": accepted.select("new_row.*")}
        )
    else:
        enrollment_change = Change(
            patched={"student_courses": as_patch(latest_by_key(accepted))}
        )
    return Decision(
        verdicts,
        enrollment_change | patches(Records.of(**affected_rows), counter_updaters),
    )
