"""Tests for which rows a batch of changes passes to incremental report refreshes."""

import pytest

from rollbook.schema import ENROLLMENT_REQUESTS
from rollbook.sources.snapshots import open_store
from rollbook.sources.tables import read_requests
from rollbook.streaming import reports
from tests.support import Dataset, change, make_enrollment
from tests.test_rules import courses


@pytest.mark.parametrize(
    ("report", "average"),
    [
        (reports.COURSE_EVAL, "average_grade"),
        (reports.SEMESTER_SUMMARY, "sgpa"),
    ],
)
def test_incremental_refresh_joins_only_affected_rows(
    spark, tmp_path, monkeypatch, report, average
):
    enrollments = [make_enrollment(f"2022CSE{n:03}", f"CSE{n:03}") for n in range(100)]
    grade_updates = [
        change(
            n,
            "UPDATE",
            enrollments[n],
            enrollments[n] | {"grade": enrollments[n]["grade"] + 2},
        )
        for n in range(2)
    ]
    catalog = courses(**{row["course_id"]: 3 for row in enrollments})
    dataset = Dataset.write(
        tmp_path,
        {
            "courses": catalog,
            "student_courses": enrollments,
            "enrollment_requests": grade_updates,
        },
    )
    store = open_store(spark, dataset.folder)
    changes_df = read_requests(spark, dataset.folder, ENROLLMENT_REQUESTS)
    reports.apply_changes([report], store, changes_df.where("seq = 0"))

    join_row_counts = []
    original_lookup = reports.lookup
    monkeypatch.setattr(
        reports,
        "lookup",
        lambda left, *args: join_row_counts.append(left.count())
        or original_lookup(left, *args),
    )
    snapshot = reports.apply_changes([report], store, changes_df.where("seq = 1"))
    assert (
        sorted(row[average] for row in snapshot[report.name].collect())
        == [7] * 98 + [9] * 2
    )
    assert join_row_counts == [1]
