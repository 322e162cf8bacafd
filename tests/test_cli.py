"""Tests for the command-line interface."""

from decimal import Decimal

import pytest

from rollbook.cli import build_parser, main, parse_policy
from rollbook.policy import Policy
from rollbook.sources.snapshots import open_snapshot
from tests.model import Registrar
from tests.support import assert_same_rows


def test_parse_policy_casts_values_to_field_types():
    policy = parse_policy(
        "max_term_courses=3,pass_grade=4.5,term_cap_counts_new_twice=false"
    )

    assert policy == Policy(
        max_term_courses=3, pass_grade=Decimal("4.5"), term_cap_counts_new_twice=False
    )


@pytest.mark.parametrize(
    "policy",
    ["seats=3", "max_term_courses", "pass_grade=high", "term_cap_counts_new_twice=no"],
)
def test_invalid_policy_exits_with_usage_error(policy, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["enroll", "--snapshot-dir", "a", "--request-dir", "b", "--policy", policy]
        )
    assert "expected NAME=VALUE" in capsys.readouterr().err


def test_job_uses_given_directories_and_policy(spark, campus, tmp_path, capsys):
    dir_args = [
        "--snapshot-dir",
        campus.folder,
        "--request-dir",
        campus.folder,
        "--output-dir",
        str(tmp_path),
    ]
    expected = Registrar(campus.rows, Policy(email_suffix=".test")).run(
        campus.rows["student_requests"], "REGISTER"
    )

    main(["register", *dir_args, "--policy", "email_suffix=.test"])

    assert "version is 1" in capsys.readouterr().out
    assert_same_rows(
        open_snapshot(spark, tmp_path).student_verdicts.select("seq", "reason"),
        expected,
    )


def test_query_results_are_printed_or_saved(spark, campus, tmp_path, capsys):
    main(
        [
            "sql",
            "--snapshot-dir",
            campus.folder,
            "--sql",
            "SELECT dept_name FROM department WHERE dept_id = 'AAA'",
        ]
    )
    main(
        [
            "query",
            "--name",
            "student_directory",
            "--data-dir",
            campus.folder,
            "--save",
            str(tmp_path / "out"),
        ]
    )

    assert "Department AAA" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        campus.rows["student"]
    )
