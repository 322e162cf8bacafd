"""Stress tests with long dependency chains and keys that become skewed only while the batch is processed."""

from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, size

from rollbook.jobs import requests as jobs
from rollbook.plans import iteration
from rollbook.plans.ledger import Ledger
from tests.model import Registrar
from tests.support import (
    Dataset,
    assert_same_rows,
    assert_same_tables,
    change,
    make_enrollment,
)
from tests.test_rules import ANN, courses, offering, professor, student, transfer

CHAIN_LENGTH = 1000


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that numbers requests, checks a job against the reference model and counts accepted requests."""

    def run_and_compare(job, requests, **tables):
        numbered_requests = [
            request | {"seq": seq} for seq, request in enumerate(requests)
        ]
        tables = {
            "department": [("CSE", "CSE"), ("EEE", "EEE")],
            job.feed.name: numbered_requests,
        } | tables
        dataset = Dataset.write(tmp_path, tables)
        registrar = Registrar(dataset.rows)
        expected = registrar.run(dataset.rows[job.feed.name], *job.ops)
        snapshot = job.run(spark, dataset.folder, dataset.folder)
        assert_same_rows(snapshot[job.feed.verdicts].select("seq", "reason"), expected)
        assert_same_tables(snapshot, registrar)
        return sum(verdict["accepted"] for verdict in expected)

    return run_and_compare


@pytest.fixture
def allow_passes(monkeypatch):
    """Fail as soon as iterations materialize more tables than the limit, including pointer-doubling steps."""

    def set_limit(limit):
        call_counter = count(1)
        original_materialize = iteration.materialize

        def counting_materialize(df):
            assert next(call_counter) <= limit
            return original_materialize(df)

        monkeypatch.setattr(iteration, "materialize", counting_materialize)

    return set_limit


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the size of the largest group in each ledger fold."""
    sizes, original_fresh = [], Ledger._fresh

    def spy_fresh(ledger, pages_df, columns):
        sizes.append(pages_df.agg(F.max(size("entries"))).first()[0] or 0)
        return original_fresh(ledger, pages_df, columns)

    monkeypatch.setattr(Ledger, "_fresh", spy_fresh)
    return sizes


@pytest.fixture
def balance_sizes(monkeypatch):
    """Record the maximum number of courses and terms tracked in any student's balance after each ledger fold."""
    sizes, original_fresh = [], Ledger._fresh

    def spy_fresh(ledger, pages_df, columns):
        final_balances = pages_df.select(
            inline(array(ledger._folded.balance))
        ).collect()
        sizes.append(
            max(
                (
                    len(balance.touched) + len(balance.loads)
                    for balance in final_balances
                ),
                default=0,
            )
        )
        return original_fresh(ledger, pages_df, columns)

    monkeypatch.setattr(Ledger, "_fresh", spy_fresh)
    return sizes


PARAMETRIZE_NAME_COUNTS = pytest.mark.parametrize(
    "names",
    [
        pytest.param(CHAIN_LENGTH + 1, id="onward"),
        pytest.param(2, id="to and fro", marks=pytest.mark.slow),
    ],
)


@PARAMETRIZE_NAME_COUNTS
def test_long_rename_chain_converges_in_few_iterations(run, allow_passes, names):
    allow_passes(22)
    codes = [f"{n % names:03x}" for n in range(CHAIN_LENGTH + 1)]
    chain = [
        {"op": "RENAME", "dept_id": old, "new_dept_id": new}
        for old, new in pairwise(codes)
    ]
    assert run(jobs.RENAME, chain, department=[(codes[0], "Name")]) == CHAIN_LENGTH


@PARAMETRIZE_NAME_COUNTS
def test_long_transfer_chain_converges_in_few_iterations(run, allow_passes, names):
    allow_passes(22)
    ids = [
        f"2022{'CSE' if n < 400 else 'EEE'}{n % names:04}"
        for n in range(CHAIN_LENGTH + 1)
    ]
    tables = {
        "student": [student(ids[0])],
        "student_courses": [make_enrollment(ids[0], "CSE101", grade="9")],
    }
    assert (
        run(jobs.TRANSFER, [transfer(*pair) for pair in pairwise(ids)], **tables)
        == CHAIN_LENGTH
    )


@PARAMETRIZE_NAME_COUNTS
def test_long_amendment_chain_converges_in_few_iterations(run, allow_passes, names):
    allow_passes(22)
    enrollments = [
        make_enrollment(f"2022CSE{n % names:04}", "CSE101")
        for n in range(CHAIN_LENGTH + 1)
    ]
    students = [student(row["student_id"]) for row in enrollments[:names]]
    chain = [change(None, "UPDATE", *pair) for pair in pairwise(enrollments)]
    assert (
        run(
            jobs.AMEND,
            chain,
            student=students,
            courses=courses(CSE101=3),
            student_courses=enrollments[:1],
        )
        == CHAIN_LENGTH
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("names", "accepted"),
    [(200, 198), (2, 199)],
    ids=["one code is taken", "to and fro"],
)
def test_rejections_in_chain_add_one_round_of_pointer_doubling(
    run, allow_passes, names, accepted
):
    allow_passes(34)
    codes = [f"{n % names:03x}" for n in range(200)]
    chain = [
        {"op": "RENAME", "dept_id": old, "new_dept_id": new}
        for old, new in pairwise(codes)
    ]
    with_duplicates = [
        request for i, request in enumerate(chain) for _ in range(1 + (i % 7 == 0))
    ]
    assert (
        run(
            jobs.RENAME,
            with_duplicates,
            department=[("000", "Moving"), ("064", "In the way")],
        )
        == accepted
    )


def test_ledger_state_stays_bounded_under_repeated_course_swaps(run, balance_sizes):
    enrollments = [
        make_enrollment(ANN, f"CSE{n:03}") | {"session": f"2022-{n}"}
        for n in range(300)
    ]
    catalog = courses(**{row["course_id"]: 3 for row in enrollments})
    swaps = [
        *pairwise([*enrollments, *enrollments]),
        (enrollments[0], enrollments[1]),
        (enrollments[150], enrollments[151]),
    ]
    requests = [change(None, "UPDATE", *swap) for swap in swaps]
    assert (
        run(
            jobs.AMEND,
            requests,
            student=[student(ANN)],
            courses=catalog,
            student_courses=enrollments[:1],
        )
        == 599
    )
    assert max(balance_sizes) == 4


def test_email_key_is_split_when_it_becomes_skewed(run, group_limit, group_sizes):
    group_limit(100)
    email_owner = (ANN, "Name", None, None, "0", "ann@example.edu", 0, "CSE")
    rejected = [transfer("2022CSE900", f"2022EEE{n:03}") for n in range(400)]
    assert (
        run(
            jobs.TRANSFER,
            [transfer(ANN, "2022CSE900"), *rejected],
            student=[email_owner],
        )
        == 1
    )
    assert max(group_sizes) == 100


def test_teaching_load_key_is_split_when_it_becomes_skewed(
    run, group_limit, group_sizes
):
    group_limit(100)
    catalog = dict.fromkeys(["CSE101", "CSE102", "CSE103", "CSE104"], 3)
    requests = [
        offering(course_id) | {"op": op}
        for op in ["SCHEDULE"] + ["CANCEL"] * 90
        for course_id in catalog
    ]
    tables = {
        "student": [student(ANN)],
        "student_courses": [make_enrollment(ANN, course_id) for course_id in catalog],
    }
    assert (
        run(
            jobs.REVISE_TIMETABLE,
            requests,
            courses=courses(**catalog),
            professor=[professor("CSE")],
            **tables,
        )
        == 4
    )
    assert max(group_sizes) == 100


def test_requests_for_already_full_offering_skip_ledger_fold(run, group_sizes):
    requests = [
        change(None, "INSERT", new_row=make_enrollment(ANN, course))
        for course in ["CSE101"] * 300 + ["CSE102"]
    ]
    tables = {
        "student": [student(ANN)],
        "courses": courses(CSE101=1, CSE102=1),
        "professor": [professor("CSE")],
    }
    assert (
        run(
            jobs.ENROLL,
            requests,
            course_offers=[offering("CSE101", capacity=0)],
            **tables,
        )
        == 1
    )
    assert max(group_sizes) == 1
