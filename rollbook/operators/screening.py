"""Standalone admission checks, each of which evaluates a single rule in isolation.

They report a rule's effect on a batch without modifying any records. Chaining them does not reproduce
the verdicts of a full run, where a request that fails one rule does not count toward another rule's limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    collect_list,
    count,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
)

from rollbook.functions.identifiers import (
    extract_dept_code,
    email_error_reason,
    has_invalid_year,
    is_malformed_id,
    parse_serial,
    parse_year,
)
from rollbook.functions.numbers import CREDIT_SUM_TYPE, coalesce_zero, whole
from rollbook.functions.rules import (
    ROW,
    RowLike,
    first_match,
    is_true,
    composite_key,
    with_reason,
    with_verdict,
)
from rollbook.operators import admission, timetable
from rollbook.operators.proposals import free_seats, first_year_checks
from rollbook.operators.registration import counter_posting
from rollbook.operators.reports import exact_credits, term_loads, with_credits
from rollbook.plans.joins import lookup
from rollbook.plans.ledger import Ledger, Posting
from rollbook.plans.ordering import Queues
from rollbook.plans.scratch import materialize
from rollbook.plans.sieve import Sieve
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Records
from rollbook.schema import (
    CLOSE,
    COHORT_KEY,
    INSERT,
    OFFERING_KEY,
    REGISTER,
    SCHEDULE,
    STUDENT_TERM_KEY,
    TEACHING_LOAD_KEY,
)
from rollbook.sources.tables import filter_by_op


def check_cohort(records: Records, requests: DataFrame) -> DataFrame:
    """Check that each registration's ``dept_id`` and the year in its id match an open cohort."""
    df = filter_by_op(requests, REGISTER).withColumn(
        "entry_year", parse_year(ROW.student_id)
    )
    reason = first_match(
        (has_invalid_year(ROW.student_id), "malformed"),
        (ROW.seq_number.isNull(), "unknown_cohort"),
    )
    verdicts = with_reason(lookup(df, records.valid_entry, COHORT_KEY), reason)
    return verdicts.select("seq", "entry_year", "accepted", "reason")


def check_serial(records: Records, requests: DataFrame) -> DataFrame:
    """Check that each registration uses the next serial of the cohort in its id, if that cohort exists."""
    df = filter_by_op(requests, REGISTER).select(
        "seq",
        is_malformed_id(ROW.student_id).alias("malformed"),
        when(~is_malformed_id(ROW.student_id), extract_dept_code(ROW.student_id)).alias(
            "dept_id"
        ),
        parse_year(ROW.student_id).alias("entry_year"),
        parse_serial(ROW.student_id).alias("serial"),
    )
    serial_ledger = Ledger(
        lit(0), lambda case: case.serial == case.expected_serial, counter_posting()
    )
    reason = first_match(
        (ROW.malformed, "malformed"),
        (ROW.serial != ROW.expected_serial, "wrong_serial"),
    )
    cases = serial_ledger.replay(lookup(df, records.valid_entry, COHORT_KEY))
    return with_reason(cases, reason).select(
        "seq", "expected_serial", "accepted", "reason"
    )


def check_email(requests: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Check that each registration's email, if provided, is derived from its student id."""
    error_reason = email_error_reason(ROW.email_id, ROW.student_id, policy.email_suffix)
    return filter_by_op(requests, REGISTER).select(
        "seq", error_reason.isNull().alias("accepted"), error_reason.alias("fault")
    )


def check_capacity(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate each offering's free seats in ``seq`` order. A null capacity or counter never causes a rejection."""
    seats = records.course_offers.select(
        *OFFERING_KEY, free_seats().alias("free_seats")
    )
    df = _select_proposed_enrollments(requests).select("seq", *OFFERING_KEY)
    df = lookup(
        Queues.measure(df, composite_key(OFFERING_KEY)).count_earlier(df, "ahead"),
        seats,
        OFFERING_KEY,
    )
    df = df.withColumn(
        "seats_left",
        when(ROW.ahead > ROW.free_seats, 0).otherwise(ROW.free_seats - ROW.ahead),
    )
    verdicts = with_verdict(df, when(ROW.seats_left == 0, "course_full"), policy)
    return verdicts.select("seq", "seats_left", "accepted", "message")


def check_term_courses(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check the limit on distinct courses per student and term.

    Only the first request for a course counts toward the limit, and at most ``max_term_courses`` of those
    can, so each student and term is reduced to that many ``seq`` values before joining back to the requests.
    """
    limit = policy.max_term_courses
    df = _select_proposed_enrollments(requests).select(
        "seq", "course_id", *STUDENT_TERM_KEY
    )
    stored_counts = records.student_courses.groupBy(*STUDENT_TERM_KEY).agg(
        count("*").alias("stored")
    )
    first_requests = (
        df.dropna()
        .groupBy("course_id", *STUDENT_TERM_KEY)
        .agg(F.min("seq").alias("seq"))
        .join(records.student_courses, ["course_id", *STUDENT_TERM_KEY], "left_anti")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*STUDENT_TERM_KEY).orderBy("seq")),
        )
        .where(ROW.place <= limit)
        .groupBy(*STUDENT_TERM_KEY)
        .agg(collect_list("seq").alias("first_asked"))
    )
    earlier_count = array_size(F.filter("first_asked", lambda seq: seq < ROW.seq))
    course_count = greatest(
        coalesce_zero("stored"),
        least(coalesce_zero("stored") + coalesce_zero(earlier_count), lit(limit)),
    )
    return lookup(
        df,
        stored_counts.join(first_requests, STUDENT_TERM_KEY, "full"),
        STUDENT_TERM_KEY,
    ).select(
        "seq",
        course_count.alias("courses_held"),
        (course_count < limit).alias("accepted"),
    )


def check_total_credits(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check each course against the total credit cap, recomputing the student's total after each acceptance."""
    exact_totals = exact_credits(records.student_courses, records.courses)
    students = records.student.select("student_id", "tot_credits").join(
        exact_totals, "student_id", "left"
    )
    df = lookup(
        with_credits(_select_proposed_enrollments(requests), records.courses, "left"),
        students,
        "student_id",
    )

    def is_within_cap(case: RowLike) -> Column:
        return ~is_true(
            admission.exceeds_total_cap(case.total_before, case.credits, policy)
        )

    def read_total(added_credits: Column, case: RowLike) -> Column:
        current_total = coalesce(
            whole(coalesce_zero(case.exact_credits) + added_credits), case.tot_credits
        )
        return when(case.counts, current_total).cast("int")

    credit_ledger = Ledger(
        lit(None).cast(CREDIT_SUM_TYPE),
        is_within_cap,
        Posting(
            "total_before",
            when(ROW.counts, ROW.student_id),
            read=read_total,
            post=lambda added_credits, case: (
                coalesce_zero(added_credits) + case.credits
            ).cast(CREDIT_SUM_TYPE),
        ),
    )
    counts_toward_total = (ROW.tot_credits.isNotNull() & ROW.credits.isNotNull()).alias(
        "counts"
    )
    cases = materialize(
        df.select(
            "seq",
            "student_id",
            "credits",
            "tot_credits",
            "exact_credits",
            counts_toward_total,
        )
    )
    return credit_ledger.replay(cases).select(
        "seq", "total_before", is_within_cap(ROW).alias("accepted")
    )


def check_first_year(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check that first-year courses are taken only in the session that starts in the student's entry year."""
    df = with_credits(_select_proposed_enrollments(requests), records.courses, "left")
    reason = first_match(*admission.first_year_rule(ROW, policy))
    return with_reason(df.withColumns(first_year_checks(ROW)), reason).select(
        "seq", "accepted", "reason"
    )


def check_term_credits(
    records: Records, requests: DataFrame, **policies: Policy
) -> DataFrame:
    """Check each course against the credit cap for its term.

    Each named policy is evaluated independently and produces its own verdict column; all share one shuffle.
    """
    proposals = _select_proposed_enrollments(requests)
    term_key = struct(*STUDENT_TERM_KEY)
    stored_loads = term_loads(
        Sieve.of(proposals, term_key).keep(records.student_courses, term_key),
        records.courses,
    )
    df = lookup(
        with_credits(proposals, records.courses, "left"), stored_loads, STUDENT_TERM_KEY
    ).select(
        "seq",
        when(ROW.credits.isNotNull(), composite_key(STUDENT_TERM_KEY)).alias("term"),
        "credits",
        coalesce_zero("term_credits").alias("stored"),
    )

    def evaluate_policies(added_credits: Column, case: RowLike) -> Column:
        def is_within_cap(name: str, policy: Policy) -> Column:
            return case.term.isNull() | ~admission.exceeds_term_cap(
                case.stored + added_credits[name], case.credits, policy
            )

        return struct(
            *(
                is_within_cap(name, policy).alias(name)
                for name, policy in policies.items()
            )
        )

    def accumulate_credits(added_credits: Column, case: RowLike) -> Column:
        totals = {
            name: added_credits[name]
            + when(case.verdicts[name], case.credits).otherwise(0)
            for name in policies
        }
        return struct(
            *(total.cast(CREDIT_SUM_TYPE).alias(name) for name, total in totals.items())
        )

    initial_state = struct(
        *(lit(0).cast(CREDIT_SUM_TYPE).alias(name) for name in policies)
    )
    term_ledger = Ledger(
        initial_state,
        lambda case: case.term.isNotNull(),
        Posting("verdicts", ROW.term, evaluate_policies, accumulate_credits),
    )
    return term_ledger.replay(materialize(df)).select("seq", "verdicts.*")


def check_references(records: Records, requests: DataFrame) -> DataFrame:
    """Check that each proposed offering references an existing course and professor."""
    df = timetable.with_references(records, filter_by_op(requests, SCHEDULE))
    return with_reason(df, timetable.reference_fault()).select(
        "seq", "accepted", "reason"
    )


def check_teaching_load(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check the limit on offerings per professor and session."""
    limit = policy.max_session_offerings
    df = filter_by_op(requests, SCHEDULE).select("seq", *TEACHING_LOAD_KEY)
    df = Queues.measure(df, composite_key(TEACHING_LOAD_KEY)).count_earlier(df, "ahead")
    stored_load = coalesce_zero("stored_load")
    prior_load = greatest(stored_load, least(stored_load + ROW.ahead, lit(limit)))
    return lookup(
        df, timetable.teaching_loads(records.course_offers), TEACHING_LOAD_KEY
    ).select(
        "seq", prior_load.alias("prior_load"), (prior_load < limit).alias("accepted")
    )


def check_resignation(records: Records, requests: DataFrame) -> DataFrame:
    """Check that each proposed offering's session starts before its professor resigns."""
    df = lookup(
        filter_by_op(requests, SCHEDULE),
        records.professor.select("professor_id", "resign_year"),
        "professor_id",
    )
    return with_reason(df, timetable.resignation_fault()).select(
        "seq",
        parse_year(ROW.session).alias("session_year"),
        "resign_year",
        "accepted",
        "reason",
    )


def check_no_students(
    records: Records, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check that each department to be closed has no students."""
    student_counts = records.student.groupBy("dept_id").agg(
        count("*").alias("students")
    )
    df = lookup(filter_by_op(requests, CLOSE), student_counts, "dept_id").fillna(
        0, "students"
    )
    verdicts = with_verdict(df, when(ROW.students > 0, "has_students"), policy)
    return verdicts.select("seq", "dept_id", "students", "accepted", "message")


def _select_proposed_enrollments(requests: DataFrame) -> DataFrame:
    return filter_by_op(requests, INSERT).select("seq", "new_row.*")
