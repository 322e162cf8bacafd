"""Edge cases for each rule, with hand-computed results. All people and phone numbers are fictional."""

from dataclasses import replace
from decimal import Decimal

import pytest

from rollbook.jobs import requests as jobs
from rollbook.operators import screening
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.sources.snapshots import open_snapshot
from tests.support import Dataset, change, collect_column, make_enrollment, collect_rows

ANN = "2022CSE001"
BEN = "2022CSE002"
CAL = "2023CSE001"
SESSION = "2022-2023"


def student(student_id, tot_credits=0):
    return (
        student_id,
        "Name",
        None,
        None,
        student_id,
        None,
        tot_credits,
        student_id[4:7],
    )


def courses(**credits):
    return [
        (course_id, course_id, None, Decimal(str(value)), course_id[:3])
        for course_id, value in credits.items()
    ]


def professor(dept_id, resign_year=2030):
    return f"P{dept_id}", "First", "Last", None, "0", 2010, resign_year, dept_id


def offering(course_id, dept_id="CSE", capacity=None, session=SESSION):
    columns = (
        "course_id",
        "session",
        "semester",
        "professor_id",
        "capacity",
        "enrollments",
    )
    return dict(zip(columns, (course_id, session, 1, f"P{dept_id}", capacity, 0)))


def make_insert_requests(*pairs):
    return [change(None, "INSERT", new_row=make_enrollment(*pair)) for pair in pairs]


def make_registration(student_id, phone=None, email=None):
    fields = {
        "student_id": student_id,
        "contact_number": phone or student_id,
        "email_id": email,
    }
    return fields | {
        "op": "REGISTER",
        "first_name": "Name",
        "tot_credits": 0,
        "dept_id": "CSE",
    }


def transfer(old_id, new_id):
    return {
        "op": "TRANSFER",
        "old_student_id": old_id,
        "new_student_id": new_id,
        "new_dept_id": new_id[4:7],
    }


def values(df, key, value):
    return {row[key]: row[value] for row in collect_rows(df)}


@pytest.fixture
def given(spark, tmp_path):
    """Return a helper that writes tables and sequentially numbered requests, then reads both back."""

    def write_and_load(job, requests, **tables):
        departments = [(code, code) for code in ("CSE", "EEE", "MTH")]
        numbered_requests = [
            request | {"seq": seq} for seq, request in enumerate(requests)
        ]
        dataset = Dataset.write(
            tmp_path,
            {"department": departments, job.feed.name: numbered_requests} | tables,
        )
        return open_snapshot(spark, dataset.folder), job.read(spark, dataset.folder)

    return write_and_load


@pytest.fixture
def decide(given):
    """Return a helper that runs a job and returns its rejection reasons, in order, and the updated tables."""

    def run_job(job, requests, policy=DEFAULT_POLICY, **tables):
        records, requests_df = given(job, requests, **tables)
        decision = job.decide(records, requests_df, policy)
        return collect_column(decision.verdicts, "reason"), records.after(
            decision.change
        )

    return run_job


def test_smaller_course_is_accepted_after_larger_one_exceeds_credit_cap(decide):
    reasons, after = decide(
        jobs.ENROLL,
        make_insert_requests((ANN, "CSE104"), (ANN, "CSE105"), (ANN, "CSE101")),
        student=[student(ANN, 55)],
        courses=courses(CSE100=55, CSE104=4, CSE105=5, CSE101=1),
        student_courses=[make_enrollment(ANN, "CSE100", semester=2)],
    )

    assert reasons == [None, "total_credits", None]
    assert values(after.student, "student_id", "tot_credits") == {ANN: 60}


def test_rejected_enrollment_does_not_count_toward_capacity_or_course_limit(decide):
    reasons, after = decide(
        jobs.ENROLL,
        make_insert_requests(
            (CAL, "CSE500"),
            (ANN, "CSE500"),
            (BEN, "CSE500"),
            (BEN, "CSE101"),
            (CAL, "CSE101"),
            (CAL, "CSE102"),
        ),
        Policy(max_term_courses=1),
        student=[student(ANN), student(BEN), student(CAL, 20)],
        courses=courses(CSE500=4.5, CSE101=2, CSE102=3),
        course_offers=[offering("CSE500", capacity=1), offering("CSE101", capacity=1)],
    )

    assert reasons == [
        "first_year_only",
        None,
        "course_full",
        None,
        "course_full",
        None,
    ]
    assert values(after.course_offers, "course_id", "enrollments") == {
        "CSE500": 1,
        "CSE101": 1,
    }
    assert values(after.student, "student_id", "tot_credits") == {
        ANN: 5,
        BEN: 2,
        CAL: 3,
    }


def test_term_cap_counts_new_course_twice_unless_disabled(given):
    records, requests_df = given(
        jobs.ENROLL,
        make_insert_requests((ANN, "CSE004"), (BEN, "CSE004"), (CAL, "CSE004")),
        courses=courses(CSE018=18, CSE019=19, CSE023=23, CSE004=4),
        student_courses=[
            make_enrollment(ANN, "CSE018"),
            make_enrollment(BEN, "CSE019"),
            make_enrollment(CAL, "CSE023"),
        ],
    )
    count_once_policy = replace(DEFAULT_POLICY, term_cap_counts_new_twice=False)

    verdicts_df = screening.check_term_credits(
        records, requests_df, twice=DEFAULT_POLICY, once=count_once_policy
    )

    assert collect_column(verdicts_df, "twice") == [True, False, False]
    assert collect_column(verdicts_df, "once") == [True, True, False]


def test_drop_allows_reenrollment_but_does_not_release_seat(decide):
    drop_first, drop_second = (
        change(None, "DELETE", make_enrollment(ANN, course))
        for course in ("CSE101", "CSE102")
    )
    inserts = make_insert_requests((ANN, "CSE101"), (ANN, "CSE102"))
    reasons, after = decide(
        jobs.ADD_AND_DROP,
        [*inserts, drop_first, drop_second, drop_second, *inserts],
        student=[student(ANN)],
        courses=courses(CSE101=2, CSE102=3),
        course_offers=[offering("CSE101", capacity=1)],
    )

    assert reasons == [None, None, None, None, "not_found", "course_full", None]
    assert values(after.student, "student_id", "tot_credits") == {ANN: 3}


def test_reassigned_enrollment_applies_only_credit_delta_to_new_student(decide):
    first = make_enrollment(ANN, "CSE101")
    second = make_enrollment(BEN, "CSE102")
    third = make_enrollment(CAL, "CSE101")
    reasons, after = decide(
        jobs.AMEND,
        [
            change(None, "UPDATE", old, new)
            for old, new in [(second, third), (first, second), (second, third)]
        ],
        student=[student(ANN, 2), student(BEN), student(CAL)],
        courses=courses(CSE101=2, CSE102=3),
        student_courses=[first],
    )

    assert reasons == ["not_found", None, "negative_total"]
    assert values(after.student, "student_id", "tot_credits") == {
        ANN: 2,
        BEN: 1,
        CAL: 0,
    }


def test_duplicate_phone_across_cohorts_blocks_later_serial_numbers(decide):
    requests = [
        make_registration("2022CSE004"),
        make_registration(CAL, "shared"),
        make_registration("2022CSE003", "shared"),
    ]
    requests += [
        make_registration("2022CSE004"),
        make_registration("2022CSE003"),
        make_registration("2022CSE004"),
    ]

    reasons, after = decide(
        jobs.REGISTER, requests, valid_entry=[("CSE", 2022, 3), ("CSE", 2023, 1)]
    )

    assert reasons == [
        "wrong_serial",
        None,
        "duplicate_key",
        "wrong_serial",
        None,
        None,
    ]
    assert values(after.valid_entry, "entry_year", "seq_number") == {2022: 5, 2023: 2}


def test_email_check_validates_first_ten_characters_and_domain_after_first_at_sign(
    given,
):
    emails = [
        None,
        f"{ANN}+x@CSE.test",
        f"{ANN}@cse.test",
        f"{ANN}@x@CSE.test",
        f"{BEN}@CSE.test",
        ANN,
    ]
    _, requests_df = given(
        jobs.REGISTER, [make_registration(f"{ANN} ", email=email) for email in emails]
    )

    errors = collect_column(
        screening.check_email(requests_df, Policy(email_suffix=".test")), "fault"
    )

    assert errors == [None, None, "wrong_domain", "wrong_domain", "wrong_id", "no_at"]


def test_transferred_id_can_be_reused_but_stays_logged_as_transferred(decide):
    reasons, after = decide(
        jobs.TRANSFER,
        [
            transfer(BEN, ANN),
            transfer(ANN, "2022EEE001"),
            transfer("2022EEE001", "2022MTH001"),
            transfer(BEN, ANN),
            transfer(ANN, "2022EEE002"),
        ],
        student=[student(ANN), student(BEN)],
        student_courses=[
            make_enrollment(ANN, "CSE101", grade="9"),
            make_enrollment(BEN, "CSE102", grade="9"),
        ],
        valid_entry=[("EEE", 2022, 1)],
    )

    assert reasons == [
        "duplicate_key",
        None,
        "already_transferred",
        None,
        "already_transferred",
    ]
    assert values(after.student, "student_id", "email_id") == {
        "2022EEE001": "2022EEE001@EEE.example.edu",
        ANN: None,
    }
    assert values(after.student_courses, "course_id", "student_id") == {
        "CSE101": "2022EEE001",
        "CSE102": ANN,
    }
    assert values(after.valid_entry, "dept_id", "seq_number") == {"EEE": 2}


def test_cancellation_releases_offering_key_and_assigned_professor_load(decide):
    proposals = [
        offering("CSE102"),
        offering("CSE101", "MTH"),
        offering("CSE103", "MTH", session="2023-2024"),
    ]
    proposals = [row | {"op": "SCHEDULE"} for row in proposals]
    reasons, after = decide(
        jobs.REVISE_TIMETABLE,
        [*proposals, offering("CSE101", "MTH") | {"op": "CANCEL"}, *proposals],
        Policy(max_session_offerings=1),
        courses=courses(CSE101=1, CSE102=1, CSE103=1),
        professor=[professor("CSE"), professor("MTH", resign_year=2023)],
        course_offers=[offering("CSE101")],
    )

    assert reasons == [
        "teaching_load",
        "duplicate_key",
        "resigned",
        None,
        None,
        None,
        "resigned",
    ]
    assert values(after.course_offers, "course_id", "professor_id") == {
        "CSE101": "PMTH",
        "CSE102": "PCSE",
    }


def test_cancellation_refunds_no_credits_if_any_total_would_go_negative(decide):
    enrollment_keys = [
        (ANN, "CSE101"),
        (BEN, "CSE101"),
        (BEN, "CSE102"),
        (CAL, "CSE102"),
        (CAL, "CSE103"),
    ]
    offerings = [offering(course) for course in ("CSE101", "CSE102", "CSE103")]
    reasons, after = decide(
        jobs.CANCEL,
        [row | {"op": "CANCEL"} for row in offerings],
        student=[student(ANN, 2), student(BEN, 3), student(CAL, 5)],
        courses=courses(CSE101=2.5, CSE102=3, CSE103=3),
        student_courses=[make_enrollment(*pair) for pair in enrollment_keys],
        course_offers=offerings,
    )

    assert reasons == ["negative_total", None, "negative_total"]
    assert values(after.student, "student_id", "tot_credits") == {
        ANN: 2,
        BEN: 0,
        CAL: 2,
    }


def test_departments_swap_codes_via_temporary_code(decide):
    renames = [
        ("CSE", "EEE"),
        ("CSE", "TMP"),
        ("EEE", "CSE"),
        ("TMP", "EEE "),
        ("TMP", "XYZ"),
        ("MTH", "MT"),
    ]
    reasons, after = decide(
        jobs.RENAME,
        [{"op": "RENAME", "dept_id": old, "new_dept_id": new} for old, new in renames],
        student=[student(ANN)],
        courses=courses(CSE101=1, EEE202=1),
    )

    assert reasons == ["duplicate_key", None, None, None, "not_found", "malformed"]
    assert values(after.courses, "course_name", "course_id") == {
        "CSE101": "EEE101",
        "EEE202": "CSE202",
    }
    assert values(after.student, "student_id", "dept_id") == {ANN: "EEE"}


def test_department_can_close_once_foreign_key_to_its_professor_is_removed(decide):
    reasons, after = decide(
        jobs.CLOSE,
        [
            {"op": "CLOSE", "dept_id": code}
            for code in ("CSE", "MTH", "EEE", "MTH", "MTH")
        ],
        student=[student(ANN, 10)],
        courses=courses(EEE101=2, MTH101=3),
        student_courses=[
            make_enrollment(ANN, "EEE101"),
            make_enrollment(ANN, "MTH101"),
        ],
        professor=[professor("MTH")],
        course_offers=[offering("EEE101", "MTH")],
    )

    assert reasons == ["has_students", "foreign_key", None, None, "not_found"]
    assert values(after.student, "student_id", "tot_credits") == {ANN: 5}
    assert all(
        after[name].isEmpty()
        for name in ("professor", "courses", "course_offers", "student_courses")
    )


def test_counter_overflow_rejects_request_without_failing_batch(decide):
    int_max = 2**31 - 1
    swap = change(
        None, "UPDATE", make_enrollment(CAL, "CSE101"), make_enrollment(CAL, "CSE102")
    )
    reasons, after = decide(
        jobs.ADD_AND_DROP,
        [*make_insert_requests((ANN, "CSE101"), (BEN, "CSE101")), swap],
        student=[student(ANN), student(BEN), student(CAL, int_max)],
        courses=courses(CSE101=3, CSE102=4),
        student_courses=[swap["old_row"]],
        course_offers=[offering("CSE101") | {"enrollments": int_max - 1}],
    )

    assert reasons == [None, "course_full", "overflow"]
    assert values(after.course_offers, "course_id", "enrollments") == {
        "CSE101": int_max
    }


def test_transfer_does_not_increment_cohort_counter_at_int_max(decide):
    tables = {
        "student": [student(ANN)],
        "student_courses": [make_enrollment(ANN, "CSE101", grade="9")],
    }
    cohorts = [("EEE", 2022, 2**31 - 1)]
    reasons, after = decide(
        jobs.TRANSFER, [transfer(ANN, "2022EEE001")], valid_entry=cohorts, **tables
    )

    assert reasons == [None]
    assert list(map(tuple, after.valid_entry.collect())) == cohorts
