"""Tests for large batches, where each iteration reprocesses only the requests affected by a change."""

from itertools import pairwise

import pytest

from rollbook.jobs.requests import JOBS
from rollbook.plans import iteration
from rollbook.plans.sizing import TASK_BYTES_SETTING
from tests.campus import generate_campus
from tests.support import Dataset, change, make_enrollment
from tests.test_request_jobs import check_against_registrar
from tests.test_rules import courses, offering, professor, student, transfer


@pytest.fixture
def check(spark, configure, tmp_path):
    """Return a function that checks a job against the reference model. A missing ``seq`` defaults to the row index."""
    configure({TASK_BYTES_SETTING: 8000})

    def assert_matches_reference(job_name, tables):
        feed_name = JOBS[job_name].feed.name
        requests = [
            row if row.get("seq") is not None else row | {"seq": n}
            for n, row in enumerate(tables[feed_name])
        ]
        dataset = Dataset.write(
            tmp_path / "in",
            {"department": [("CSE", "CSE")]} | tables | {feed_name: requests},
        )
        check_against_registrar(spark, JOBS[job_name], dataset, tmp_path / "out")

    return assert_matches_reference


@pytest.fixture
def written(monkeypatch):
    """Record the row count of every DataFrame materialized during iteration."""
    row_counts = []
    original_materialize = iteration.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(iteration, "materialize", materialize_and_count)
    return row_counts


def test_later_iterations_skip_students_with_uncontended_seats(check, written):
    ids = [f"2022CSE{n:03}" for n in range(100)]
    new_rows = [make_enrollment(student_id, "CSE101") for student_id in ids] + [
        make_enrollment(student_id, "CSE102") for student_id in ids[:3]
    ]
    tables = {
        "student": list(map(student, ids)),
        "courses": courses(CSE101=1, CSE102=1),
        "professor": [professor("CSE")],
        "course_offers": [
            offering("CSE101", capacity=100),
            offering("CSE102", capacity=1),
        ],
        "enrollment_requests": [
            change(None, "INSERT", new_row=row) for row in new_rows
        ],
    }
    check("enroll", tables)
    assert sum(written) == 4


@pytest.mark.parametrize("limit", [8, 1000], ids=["crowded", "plain"])
def test_large_add_and_drop_batch_matches_reference(check, group_limit, written, limit):
    group_limit(limit)
    check("add-and-drop", generate_campus(seed=2, requests=240))
    assert max(written) < 240 / 4


def test_large_register_and_transfer_batch_matches_reference(check, written):
    check("register-and-transfer", generate_campus(seed=2, requests=240))
    assert written[-1] < written[0]


def test_transfer_chain_resolves_without_reprocessing_unrelated_requests(
    check, written
):
    ids = [f"2022CSE{n:03}" for n in range(100)]
    id_changes = [
        (student_id, student_id.replace("CSE0", "CSE1")) for student_id in ids[1:]
    ]
    id_changes += [
        *pairwise([ids[0], "2022CSE900", "2022CSE901"]),
        (ids[0], "2022CSE902"),
    ]
    requests = [transfer(*id_change) | {"seq": None} for id_change in id_changes]
    check(
        "register-and-transfer",
        {"student": list(map(student, ids)), "student_requests": requests},
    )
    assert max(written) <= 3
