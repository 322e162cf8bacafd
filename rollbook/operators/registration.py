"""Register students with the same result as processing requests sequentially in ``seq`` order.

Requests in a cohort share its serial counter, and requests from any cohort may claim the same phone
number. Ids and emails cannot conflict within a batch: a counter issues each serial once, and a valid
email starts with its id. They are therefore checked for duplicates against stored students only.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, struct, when

from rollbook.functions.identifiers import (
    extract_dept_code,
    email_error_reason,
    is_malformed_id,
    parse_serial,
    parse_year,
)
from rollbook.functions.numbers import MAX_INTEGER, coalesce_zero
from rollbook.functions.rules import (
    ROW,
    VERDICT_COLUMNS,
    RowLike,
    first_match,
    with_verdict,
)
from rollbook.plans.iteration import Step, compose_steps, iterate_to_fixpoint
from rollbook.plans.joins import semi_join, with_membership_flag, lookup
from rollbook.plans.ledger import Ledger, Posting
from rollbook.plans.ordering import Queues
from rollbook.plans.scratch import materialize
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Change, Decision, Patch, Records
from rollbook.schema import COHORT_KEY, REGISTER, STUDENT
from rollbook.sources.tables import filter_by_op


def register(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Decision:
    """Evaluate REGISTER requests; each accepted one appends a student and increments the cohort's counter."""
    requests = filter_by_op(requests, REGISTER)
    cases = lookup(
        build_applications(requests, policy), records.valid_entry, COHORT_KEY
    )
    for column in ("student_id", "contact_number", "email_id"):
        existing_values = semi_join(
            records.student.select(column), requests.select(column)
        )
        cases = with_membership_flag(
            cases, f"{column}_stored", ROW[column], existing_values
        )
    has_stored_duplicate = (
        ROW.student_id_stored | ROW.contact_number_stored | ROW.email_id_stored
    )

    serial_ledger = _counter_ledger()
    cases = serial_ledger.open(
        materialize(
            cases.withColumn("stored_clash", has_stored_duplicate).drop(
                "student_id", "email_id"
            )
        )
    )
    phone_claim_step = build_phone_claim_step(
        cases, reason(ROW, ROW.stored_clash).isNull()
    )
    cases = iterate_to_fixpoint(
        cases,
        compose_steps(serial_ledger.replayer(cases), phone_claim_step),
        ROW.phone_claimed,
    )

    outcomes = with_verdict(
        cases, reason(ROW, ROW.stored_clash | ROW.phone_claimed), policy
    )
    verdicts = requests.join(outcomes.select(*VERDICT_COLUMNS), "seq")
    new_students = verdicts.where("accepted").select(*STUDENT.columns)
    counter_patch = Patch.rewriting(
        COHORT_KEY,
        records.valid_entry,
        lambda cohorts: advance_counters(cohorts, new_students),
    )
    return Decision(
        verdicts,
        Change(
            appended={"student": new_students}, patched={"valid_entry": counter_patch}
        ),
    )


def build_applications(requests: DataFrame, policy: Policy) -> DataFrame:
    """Project registrations to their unique keys, parsed id parts and row-level validation results."""
    row_fault = first_match(
        (
            email_error_reason(
                ROW.email_id, ROW.student_id, policy.email_suffix
            ).isNotNull(),
            "bad_email",
        ),
        (STUDENT.lacks_value(ROW), "not_null"),
        (STUDENT.fails_check(ROW), "check"),
    )
    derived_columns = {
        "entry_year": parse_year(ROW.student_id),
        "serial": parse_serial(ROW.student_id),
        "malformed": STUDENT.too_wide(ROW) | is_malformed_id(ROW.student_id),
        "other_code": extract_dept_code(ROW.student_id) != ROW.dept_id,
        "row_fault": row_fault,
        "phone_claimed": lit(False),
    }
    unique_columns = ["student_id", "contact_number", "email_id"]
    return requests.withColumns(derived_columns).select(
        "seq", "op", "dept_id", *unique_columns, *derived_columns
    )


def reason(case: RowLike, is_duplicate: Column) -> Column:
    """Return the first rule an application violates, given its cohort's counter just before it."""
    return first_match(
        (case.malformed, "malformed"),
        (case.seq_number.isNull(), "unknown_cohort"),
        (case.other_code, "dept_mismatch"),
        (case.serial != case.expected_serial, "wrong_serial"),
        (case.row_fault.isNotNull(), case.row_fault),
        (is_duplicate, "duplicate_key"),
    )


def counter_posting() -> Posting:
    """Build the posting that computes ``expected_serial`` from a request's cohort and stored ``seq_number``."""
    return Posting(
        "expected_serial",
        account=when(ROW.seq_number.isNotNull(), struct(*COHORT_KEY)),
        read=lambda issued_count, case: _saturating_add(case.seq_number, issued_count),
        post=lambda issued_count, case: issued_count + 1,
    )


def build_phone_claim_step(cases: DataFrame, passes_other_rules: Column) -> Step:
    """Build a step that sets ``phone_claimed`` if an earlier request with the same number passed the other rules."""
    phone_queues = Queues.measure(cases, ROW.contact_number)

    def flag_claimed_phones(df: DataFrame) -> DataFrame:
        with_claim_counts = phone_queues.count_earlier(df, "claims", passes_other_rules)
        return with_claim_counts.withColumn("phone_claimed", ROW.claims > 0).drop(
            "claims"
        )

    return flag_claimed_phones


def count_cohort_intake(students: DataFrame, count_column: str) -> DataFrame:
    """Count students per cohort, grouping by ``dept_id`` and the entry year in their id."""
    return students.groupBy(
        "dept_id", parse_year(ROW.student_id).alias("entry_year")
    ).agg(count("*").alias(count_column))


def advance_counters(cohorts: DataFrame, students: DataFrame) -> DataFrame:
    """Increment each cohort's counter once per new student, capped at ``MAX_INTEGER``. No cohorts are created."""
    return (
        cohorts.join(count_cohort_intake(students, "joined"), COHORT_KEY, "left")
        .withColumn(
            "seq_number", _saturating_add(ROW.seq_number, coalesce_zero("joined"))
        )
        .drop("joined")
    )


def _saturating_add(counter: Column, increment: Column) -> Column:
    total = counter.cast("bigint") + increment
    return when(total > MAX_INTEGER, MAX_INTEGER).otherwise(total).cast("int")


@cache
def _counter_ledger() -> Ledger:
    def is_accepted(case: RowLike) -> Column:
        return reason(case, case.stored_clash | case.phone_claimed).isNull()

    return Ledger(lit(0), is_accepted, counter_posting())
