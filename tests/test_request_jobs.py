"""Compare each request job's verdicts and output tables with the brute-force ``Registrar`` reference model."""

from decimal import Decimal

import pytest

from rollbook.jobs import requests
from rollbook.jobs.requests import JOBS
from rollbook.policy import DEFAULT_POLICY, Policy
from tests.campus import generate_campus
from tests.model import Registrar
from tests.support import Dataset, assert_same_rows, assert_same_tables

STRICT_POLICY = Policy(
    transfer_min_year=2021,
    transfer_grade_above=Decimal("7.25"),
    max_term_courses=3,
    max_total_credits=30,
    first_year_credits=3,
    max_term_credits=14,
    term_cap_counts_new_twice=False,
    max_session_offerings=2,
)
MEASURES = {
    "enroll": ("tot_credits",),
    "amend": ("tot_credits",),
    "drop": ("tot_credits",),
    "add-and-drop": ("tot_credits",),
    "transfer": ("old_dept_id",),
}
COUNTS = {
    "cancel": ("enrollments_removed", "credits_refunded"),
    "revise-timetable": ("enrollments_removed", "credits_refunded"),
    "close": ("enrollments_removed", "credits_refunded"),
    "rename": ("rows_renamed.*",),
}
QUERIES = {
    "register": "register_students",
    "transfer": "transfer_students",
    "register-and-transfer": "student_request_replay",
    "schedule": "offer_schedule",
    "cancel": "offer_cancel",
    "revise-timetable": "offer_replay",
    "rename": "dept_rename",
    "close": "dept_close",
}


def check_against_registrar(spark, job, dataset, output_dir, policy=DEFAULT_POLICY):
    registrar = Registrar(dataset.rows, policy)
    expected = registrar.run(dataset.rows[job.feed.name], *job.ops)
    assert {verdict["accepted"] for verdict in expected} == {True, False}

    snapshot = job.run(spark, dataset.folder, dataset.folder, policy, output_dir)

    measure_cols = (MEASURES | COUNTS).get(job.name, ())
    verdicts_df = snapshot[job.feed.verdicts].select(
        "seq", "op", "accepted", "reason", "message", *measure_cols
    )
    assert_same_rows(verdicts_df, expected, missing=0 if job.name in COUNTS else None)
    assert_same_tables(snapshot, registrar)
    return snapshot, expected


@pytest.mark.parametrize(
    "job",
    [requests.ENROLL, requests.TRANSFER, requests.SCHEDULE],
    ids=lambda job: job.name,
)
def test_job_applies_custom_policy(spark, campus, job, tmp_path):
    check_against_registrar(spark, job, campus, tmp_path, STRICT_POLICY)


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("add-and-drop", 8),
        ("register", 2),
        ("revise-timetable", 3),
        ("transfer", 2),
        ("rename", 1),
    ],
)
def test_job_matches_reference_when_skewed_keys_are_split(
    spark, group_limit, name, limit, tmp_path
):
    dataset = Dataset.write(tmp_path / "in", generate_campus(seed=2, requests=240))
    group_limit(limit)
    check_against_registrar(spark, JOBS[name], dataset, tmp_path / "out")
