"""Test audits and views against hand-computed results. The invalid input rows are synthetic."""

import pytest

from tests.support import Dataset, make_enrollment, run_query_with_schema_check
from tests.test_rules import ANN, BEN, SESSION, courses, student

EXTRACT = [
    (1, "department", ["CSE ", "Computing"]),
    (2, "department", ["CSE", "Informatics"]),
    (3, "department", ["MATH", "Computing"]),
    (4, "student", [ANN, None, "x" * 40, None, "5550000001", None, "-1", "EEE"]),
    (
        5,
        "student",
        [BEN, "x" * 41, None, None, "5550000001 ", None, "2147483648", None],
    ),
    (6, "courses", ["EEE10x", "Circuits", None, "0", "CSE"]),
    (7, "student_courses", [ANN, "CSE101", SESSION, "3", "7.125"]),
    (
        8,
        "professor",
        ["P1", "First", "Last", None, "5550000001", "2020", "2019", "CSE"],
    ),
    (9, "course_offers", ["EEE10x", SESSION, " +1", None, "1,5", None]),
    (10, "Student", [None]),
]


def test_department_overview_groups_students_and_courses_by_their_own_department(
    spark, tmp_path
):
    grades = [
        (ANN, "CSE101", "9"),
        (ANN, "MTH101", "5"),
        (BEN, "CSE101", "4"),
        (BEN, "MTH101", "6"),
    ]
    tables = {
        "department": [("CSE", "Computing"), ("MTH", "Mathematics"), ("EEE", "Idle")],
        "student": [student(ANN), student(BEN)],
        "courses": courses(CSE101=3, MTH101=1),
        "student_courses": [
            make_enrollment(student_id, course_id, grade=grade)
            for student_id, course_id, grade in grades
        ],
    }

    # Ann's credit-weighted average is (27 + 5) / 4 = 8. Ben's is 6 because failing grades are excluded.
    assert sorted(
        run_query_with_schema_check(
            spark, "sql_views", Dataset.write(tmp_path, tables)
        ).collect()
    ) == [
        ("CSE", SESSION, 1, "Computing", 2, 7.0, 1, 6.5),
        ("MTH", SESSION, 1, "Mathematics", 0, None, 1, 5.5),
    ]
