"""Tests for record edits, deletions and counter repair. All people and phone numbers are fictitious."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from rollbook.jobs.corrections import delete_records, edit_records
from rollbook.jobs.maintenance import repair_counters
from rollbook.operators import corrections, reconciliation
from rollbook.schema import TABLES
from rollbook.sources.snapshots import open_snapshot
from rollbook.sources.tables import read_extract
from tests.support import (
    Dataset,
    assert_same_rows,
    make_enrollment,
    collect_rows,
    count_shuffled_rows,
    run_query_with_schema_check,
)
from tests.test_rules import (
    ANN,
    BEN,
    CAL,
    courses,
    offering,
    professor,
    student,
    values,
)

EDITABLE_TABLES = ["department", "student", "courses", "professor", "course_offers"]
CHECKS = {
    "courses": lambda row: (
        row["credits"] > 0
        and re.fullmatch("[0-9]{3}", row["course_id"][3:])
        and row["dept_id"] in (None, row["course_id"][:3])
    ),
    "professor": lambda row: row["resign_year"] >= row["start_year"],
    "course_offers": lambda row: row["semester"] in (1, 2),
}
UNREADABLE = object()


def parse_cell(cell, field):
    if cell is None or field.kind == "text":
        return cell
    if field.kind == "integer":
        return (
            int(cell)
            if re.fullmatch(" *[+-]?[0-9]+ *", cell) and -(2**31) <= int(cell) < 2**31
            else UNREADABLE
        )
    if field.kind == "decimal":
        is_valid = re.fullmatch(r" *[+-]?[0-9]+(\.[0-9][0-9]?0*)? *", cell) and abs(
            Decimal(cell)
        ) < 10 ** (field.width - 2)
        return Decimal(cell) if is_valid else UNREADABLE
    if len(cell.rstrip(" ")) > field.width:
        return UNREADABLE
    return cell.rstrip(" ") if field.kind == "char" else cell[: field.width]


def apply_edits_sequentially(tables):
    rows_by_key = {
        name: {tuple(map(row.get, TABLES[name].key)): dict(row) for row in tables[name]}
        for name in EDITABLE_TABLES
    }
    value_counts = Counter(
        (name, *item)
        for name in EDITABLE_TABLES
        for row in tables[name]
        for item in row.items()
    )
    for line in sorted(tables["import_rows"], key=lambda line: line["line_id"]):
        name = line["table_name"]
        if name not in EDITABLE_TABLES or len(line["cells"] or ()) != len(
            TABLES[name].fields
        ):
            continue
        fields = TABLES[name].fields[: 6 if name == "student" else None]
        new_row = {
            field.name: parse_cell(cell, field)
            for field, cell in zip(fields, line["cells"])
        }
        row = rows_by_key[name].get(tuple(map(new_row.get, TABLES[name].key)))
        non_null_fields = [field for field in fields if new_row[field.name] is not None]
        changed_columns, reason = [], None
        if UNREADABLE in new_row.values():
            reason = "malformed"
        elif row is None:
            reason = "not_found"
        elif any(field.required and field not in non_null_fields for field in fields):
            reason = "not_null"
        elif name in CHECKS and not CHECKS[name](new_row):
            reason = "check"
        elif any(
            f.unique
            and value_counts[name, f.name, new_row[f.name]]
            > (row[f.name] == new_row[f.name])
            for f in non_null_fields
        ):
            reason = "duplicate_key"
        elif any(
            field.parent and (new_row[field.name],) not in rows_by_key[field.parent]
            for field in non_null_fields
        ):
            reason = "foreign_key"
        else:
            changed_columns = [
                column for column in new_row if new_row[column] != row[column]
            ]
            value_counts.subtract(
                (name, column, row[column]) for column in changed_columns
            )
            value_counts.update(
                (name, column, new_row[column]) for column in changed_columns
            )
            row |= new_row
        yield line | {
            "accepted": reason is None,
            "reason": reason,
            "changed_columns": changed_columns,
        }


def write_tables_and_extract(directory, lines, **tables):
    import_rows = [
        (line_id, table, cells) for line_id, (table, *cells) in enumerate(lines)
    ]
    dataset = Dataset.write(
        directory,
        {"department": [("CSE", "Computing")], "import_rows": import_rows} | tables,
    )
    return dataset.folder, f"{dataset.folder}/import_rows.parquet"


def collect_in_line_order(verdicts, *columns):
    return list(map(tuple, verdicts.orderBy("line_id").select(*columns).collect()))


def test_edits_match_sequential_reference(spark, data):
    expected = list(apply_edits_sequentially(data.rows))
    assert len({verdict["reason"] for verdict in expected}) > 3
    assert_same_rows(run_query_with_schema_check(spark, "record_edit", data), expected)


@pytest.mark.parametrize(
    "limit", [1000, pytest.param(2, marks=pytest.mark.slow)], ids=["whole", "split"]
)
def test_phone_number_is_reusable_only_after_accepted_edit_releases_it(
    spark, group_limit, limit, tmp_path
):
    def make_student_edit(student_id, contact_number, first_name="Name"):
        return (
            "student",
            student_id,
            first_name,
            None,
            None,
            contact_number,
            None,
            "never read",
            "nor this",
        )

    def make_offering_edit(capacity, professor_id="PCSE"):
        return "course_offers", "CSE101", "2022-2023", "01", professor_id, capacity, "0"

    cases = [
        (make_student_edit(BEN, ANN), "duplicate_key", []),
        (make_student_edit(CAL, BEN), "duplicate_key", []),
        (make_student_edit(ANN, "5550000000", first_name=None), "not_null", []),
        (
            make_student_edit(ANN, "5550000000", first_name="Ann"),
            None,
            ["first_name", "contact_number"],
        ),
        (make_student_edit(BEN, ANN), None, ["contact_number"]),
        (make_student_edit(BEN, ANN), None, []),
        (make_student_edit(ANN, ANN), "duplicate_key", []),
        (make_student_edit("2022CSE999", "1"), "not_found", []),
        (make_offering_edit("many"), "malformed", []),
        (make_offering_edit("40", professor_id="PXYZ"), "foreign_key", []),
        (make_offering_edit(" +40"), None, ["capacity"]),
        (("courses", "CSE101", "Name", None, "0", "CSE"), "check", []),
    ]
    group_limit(limit)
    tables = {
        "courses": courses(CSE101=3),
        "professor": [professor("CSE")],
        "course_offers": [offering("CSE101")],
    }
    students = [student(ANN, 7), student(BEN), student(CAL)]
    paths = write_tables_and_extract(
        tmp_path, [case[0] for case in cases], student=students, **tables
    )

    snapshot = edit_records(spark, *paths)

    assert collect_in_line_order(
        snapshot.edit_verdicts, "reason", "changed_columns"
    ) == [case[1:] for case in cases]
    assert collect_in_line_order(snapshot.edit_verdicts, "cells") == [
        (list(case[0][1:]),) for case in cases
    ]
    assert values(snapshot.student, "student_id", "contact_number") == {
        ANN: "5550000000",
        BEN: ANN,
        CAL: CAL,
    }
    assert values(snapshot.student, "student_id", "tot_credits") == {
        ANN: 7,
        BEN: 0,
        CAL: 0,
    }
    assert values(snapshot.course_offers, "course_id", "capacity") == {"CSE101": 40}
    assert edit_records(spark, *paths).version == snapshot.version


def test_delete_removes_only_unreferenced_records_and_is_idempotent(spark, tmp_path):
    cases = [
        (("student", ANN, *[None] * 7), "foreign_key", 1, 0),
        (("student", f"{BEN} ", *[None] * 7), None, 0, 0),
        (("student", BEN, *[None] * 7), "not_found", 0, 0),
        (("courses", "CSE101", *[None] * 4), "foreign_key", 1, 1),
        (("courses", "CSE102", *[None] * 4), None, 0, 0),
        (("professor", "PCSE", *[None] * 7), "foreign_key", 0, 1),
        (("professor", *[None] * 8), "not_found", 0, 0),
    ]
    paths = write_tables_and_extract(
        tmp_path,
        [case[0] for case in cases],
        student=[student(ANN), student(BEN)],
        courses=courses(CSE101=3, CSE102=3),
        professor=[professor("CSE")],
        course_offers=[offering("CSE101")],
        student_courses=[make_enrollment(ANN, "CSE101")],
    )

    snapshot = delete_records(spark, *paths)

    assert collect_in_line_order(
        snapshot.delete_verdicts, "reason", "enrollments", "offerings"
    ) == [case[1:] for case in cases]
    remaining_ids = [
        row[0]
        for name in ("student", "courses", "professor")
        for row in snapshot[name].collect()
    ]
    assert remaining_ids == [ANN, "CSE101", "PCSE"]
    assert delete_records(spark, *paths).version == snapshot.version


def test_delete_scopes_keys_by_table_and_handles_null_empty_and_duplicate_keys(
    spark, tmp_path
):
    cases = [
        (("student", "CSE101", *[None] * 7), None, 0, 0),
        (("student", ANN, *[None] * 7), "foreign_key", 2, 0),
        (("student", ANN, *[None] * 7), "foreign_key", 2, 0),
        (("student", None, *[None] * 7), "not_found", 0, 0),
        (("student", "", *[None] * 7), None, 0, 0),
        (("student", BEN, *[None] * 7), "not_found", 0, 0),
        (("courses", "CSE101", *[None] * 4), "foreign_key", 4, 0),
    ]
    paths = write_tables_and_extract(
        tmp_path,
        [case[0] for case in cases],
        student=list(map(student, [ANN, ANN, "CSE101", ""])),
        courses=courses(CSE101=3),
        student_courses=[
            make_enrollment(student_id, "CSE101")
            for student_id in (ANN, ANN, BEN, None)
        ],
    )

    verdicts = delete_records(spark, *paths).delete_verdicts

    assert collect_in_line_order(verdicts, "reason", "enrollments", "offerings") == [
        case[1:] for case in cases
    ]


def test_delete_does_not_shuffle_enrollments_or_untargeted_records(
    spark, configure, monkeypatch, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    student_ids = [f"2022CSE{n:03}" for n in range(200)]
    paths = write_tables_and_extract(
        tmp_path,
        [("courses", "CSE101", *[None] * 4)],
        student=list(map(student, student_ids)),
        courses=courses(CSE101=3),
        student_courses=[
            make_enrollment(student_id, "CSE101") for student_id in student_ids
        ],
    )
    captured_dfs = []
    original_materialize = corrections.materialize
    monkeypatch.setattr(
        corrections,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )

    verdicts = corrections.delete(
        open_snapshot(spark, paths[0]), read_extract(spark, paths[1])
    ).verdicts

    assert collect_in_line_order(verdicts, "reason", "enrollments") == [
        ("foreign_key", 200)
    ]
    assert count_shuffled_rows(captured_dfs[-1]) < 20


def test_repair_counters_removes_drift_and_is_idempotent(spark, campus, tmp_path):
    snapshot = repair_counters(spark, campus.folder, tmp_path)

    assert {
        row["table_name"] for row in collect_rows(snapshot.counter_corrections)
    } == {"course_offers", "valid_entry"}
    assert {
        row["drift"]
        for row in collect_rows(reconciliation.reconcile_seat_counters(snapshot))
    } == {0}
    assert (
        reconciliation.reconcile_cohort_counters(snapshot)
        .where("status = 'behind'")
        .isEmpty()
    )
    assert_same_rows(
        snapshot.course_offers.drop("enrollments"), campus.rows["course_offers"]
    )
    assert_same_rows(
        snapshot.valid_entry.drop("seq_number"), campus.rows["valid_entry"]
    )
    assert repair_counters(spark, campus.folder, tmp_path).counter_corrections.isEmpty()
