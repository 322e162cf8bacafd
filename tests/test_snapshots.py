"""Test snapshot publishing: atomic commits, immutable earlier versions and idempotent reruns."""

import json
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from rollbook.jobs import maintenance
from rollbook.jobs.requests import DROP, JOBS, RequestNumberConflictError
from rollbook.jobs.views import run_sql
from rollbook.operators.integrity import find_violations
from rollbook.records import REMOVED_COLUMN, Change, Patch
from rollbook.schema import ENROLLMENT_REQUESTS, TABLES
from rollbook.sources.snapshots import (
    ConcurrentWriteError,
    SnapshotStore,
    open_snapshot,
)
from rollbook.sources.tables import MissingColumnError, read_feed
from tests.model import Registrar
from tests.support import (
    Dataset,
    assert_same_rows,
    assert_same_tables,
    change,
    make_enrollment,
    create_df,
    collect_rows,
    write_rows,
)


@pytest.fixture
def store(spark, campus, tmp_path):
    return SnapshotStore(spark, tmp_path / "store", origin=campus.folder)


def test_earlier_versions_stay_readable_and_unchanged_tables_are_not_copied(
    store, campus
):
    first = store.open()
    new_dept_df = first.department.limit(1).withColumn("dept_id", lit("NEW"))
    second = store.publish(first, Change(appended={"department": new_dept_df}), "add")
    third = store.publish(second, Change({"department": new_dept_df}), "replace")

    initial_count = len(campus.rows["department"])
    assert store.versions() == [1, 2]
    assert [store.open(version).department.count() for version in (0, 1, 2)] == [
        initial_count,
        initial_count + 1,
        1,
    ]
    assert third.stored["student"] == first.stored["student"]


def test_manifest_with_plain_paths_can_be_read_and_patched(spark, tmp_path):
    ddl = "dept_id string, dept_name string"
    paths = ["data/00000001-a/department", "data/00000001-b/department"]
    for path, code in zip(paths, ["CSE", "EEE"]):
        spark.createDataFrame([(code, code)], ddl).write.parquet(str(tmp_path / path))
    (tmp_path / "versions").mkdir()
    manifest = {"job": "load", "tables": {"department": {"paths": paths, "ddl": ddl}}}
    (tmp_path / "versions" / "00000001.json").write_text(json.dumps(manifest))

    store = SnapshotStore(spark, tmp_path)
    renamed_df = spark.createDataFrame(
        [("EEE", "Electrical", False)], f"{ddl}, {REMOVED_COLUMN} boolean"
    )
    after = store.publish(
        store.open(),
        Change(patched={"department": Patch(rows=renamed_df, key=["dept_id"])}),
        "edit",
    )

    assert sorted(store.open(1).department.collect()) == [
        ("CSE", "CSE"),
        ("EEE", "EEE"),
    ]
    assert sorted(after.department.collect()) == [("CSE", "CSE"), ("EEE", "Electrical")]


def test_small_changes_are_compacted_by_size_without_rewriting_base_layer(spark, store):
    def to_df(values):
        return create_df(
            spark, [{"id": key, "value": value} for key, value in values.items()]
        ).coalesce(1)

    rng = random.Random(1)
    expected = {key: rng.random() for key in range(20_000)}
    first = latest = store.publish(
        store.open(),
        Change(patched={"notes": Patch.of(["id"], to_df(expected))}),
        "start",
    )
    for step in range(14):
        if step % 3:
            upserts, deletes = (
                {rng.randrange(-3, 6): float(step) for _ in range(2)} for _ in range(2)
            )
            change = Change(
                patched={"notes": Patch.of(["id"], to_df(upserts), to_df(deletes))}
            )
        else:
            upserts, deletes = {max(set(range(-20, 6)) - set(expected)): 0.5}, {}
            change = Change(appended={"notes": to_df(upserts)})
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        latest = store.publish(latest, change, "change")
        assert dict(latest.notes.where("id < 6").collect()) == {
            key: expected[key] for key in expected if key < 6
        }

    assert latest.notes.count() == len(expected)
    assert len(latest.stored["notes"].layers) <= 6
    assert latest.stored["notes"].layers[0] == first.stored["notes"].layers[0]
    unused_paths = {
        row.path
        for row in maintenance.list_unused_folders(spark, store.folder).collect()
    }
    assert unused_paths and not unused_paths & set(latest.stored["notes"].paths)
    assert set(store.unused_folders(keep=100)) < unused_paths


@pytest.mark.parametrize(
    ("job", "hopeless"),
    [
        ("add-and-drop", change(1, "DELETE")),
        ("transfer", {"seq": 1, "op": "TRANSFER"}),
        ("cancel", {"seq": 1, "op": "CANCEL"}),
        ("rename", {"seq": 1, "op": "RENAME"}),
    ],
)
def test_fully_rejected_batch_does_not_rewrite_record_tables(
    spark, store, job, hopeless, tmp_path
):
    write_rows(
        tmp_path / f"{JOBS[job].feed.name}.parquet", JOBS[job].feed.name, [hopeless]
    )
    before = store.open()
    after = JOBS[job].apply(store, JOBS[job].read(spark, tmp_path))

    assert after[JOBS[job].feed.verdicts].count() == 1
    assert all(after.stored[name].paths == before.stored[name].paths for name in TABLES)


def test_failed_write_is_rolled_back_and_rerun_succeeds(store, campus, tmp_path):
    base = store.open()
    failing_df = base.student.withColumn("first_name", raise_error("disk full"))
    with pytest.raises(PySparkException, match="disk full"):
        store.publish(
            base,
            Change({"department": base.department.limit(0), "student": failing_df}),
            "broken",
        )

    assert store.versions() == list((tmp_path / "store" / "data").iterdir()) == []
    assert_same_rows(store.open().department, campus.rows["department"])
    assert store.publish(
        store.open(), Change({"department": base.department.limit(0)}), "rerun"
    ).department.isEmpty()


def test_concurrent_write_to_same_version_raises(store):
    base = store.open()
    store.publish(base, Change({"department": base.department.limit(1)}), "first")

    with pytest.raises(ConcurrentWriteError):
        store.publish(base, Change({"department": base.department.limit(2)}), "second")
    assert store.open().department.count() == 1


def test_rewritten_snapshot_is_self_contained_and_relocatable(spark, campus, tmp_path):
    maintenance.rewrite_snapshot(spark, campus.folder, tmp_path / "here")
    shutil.copytree(tmp_path / "here", tmp_path / "over there")

    copied_snapshot = open_snapshot(spark, tmp_path / "over there")

    assert all(
        "over there" in path
        for table in copied_snapshot.stored.values()
        for path in table.paths
    )
    assert_same_tables(copied_snapshot, Registrar(campus.rows))


def test_missing_column_raises(spark, campus, tmp_path):
    students = pq.read_table(f"{campus.folder}/student.parquet").drop_columns(
        "email_id"
    )
    pq.write_table(students, tmp_path / "student.parquet")
    requests_df = read_feed(spark, campus.folder, ENROLLMENT_REQUESTS)
    requests_df = requests_df.withColumn("new_row", col("new_row").dropFields("grade"))
    requests_df.write.parquet(str(tmp_path / "enrollment_requests.parquet"))

    with pytest.raises(MissingColumnError, match="email_id"):
        open_snapshot(spark, tmp_path).student.count()
    with pytest.raises(MissingColumnError, match="new_row.grade"):
        read_feed(spark, tmp_path, ENROLLMENT_REQUESTS)


def test_rerun_processes_only_new_requests(spark, campus, tmp_path):
    requests = sorted(
        campus.rows["enrollment_requests"], key=lambda request: request["seq"]
    )
    folder = Dataset.write(
        tmp_path, campus.rows | {"enrollment_requests": requests[: len(requests) // 2]}
    ).folder
    registrar = Registrar(campus.rows)
    expected = registrar.run(requests, "DELETE")

    assert DROP.run(spark, folder, folder).version == 1
    assert DROP.run(spark, folder, folder).version == 1
    write_rows(
        tmp_path / "enrollment_requests.parquet", "enrollment_requests", requests
    )
    after = DROP.run(spark, folder, folder)

    assert after.version == 2
    assert_same_rows(
        after.enrollment_verdicts.select("seq", "reason", "tot_credits"), expected
    )
    assert_same_tables(after, registrar)


def test_new_request_with_reused_seq_raises_conflict(spark, store, tmp_path):
    def submit(job_name, **request):
        folder = Dataset.write(
            tmp_path / job_name,
            {"catalog_requests": [{"seq": 1, "dept_id": "AAA"} | request]},
        ).folder
        return JOBS[job_name].apply(store, JOBS[job_name].read(spark, folder))

    submit("rename", op="RENAME", new_dept_id="BBB")
    with pytest.raises(RequestNumberConflictError, match="seq 1 "):
        submit("close", op="CLOSE")
    assert store.versions() == [1]


def test_views_read_requested_snapshot_version(spark, store, campus):
    base = store.open()
    store.publish(base, Change({"student_courses": base.student_courses}), "same")
    store.publish(
        store.open(),
        Change({"student_courses": base.student_courses.limit(3)}),
        "fewer",
    )
    sql = "SELECT sum(number_of_students) FROM course_eval"

    assert run_sql(spark, store.folder, sql).first()[0] == 3
    assert run_sql(spark, store.folder, sql, version=1).first()[0] == len(
        campus.rows["student_courses"]
    )


@pytest.mark.parametrize(
    "job", [maintenance.backload_enrollments, maintenance.merge_enrollments]
)
def test_bulk_load_quarantines_invalid_rows_and_is_idempotent(
    spark, campus, job, tmp_path
):
    first_run = job(spark, campus.folder, campus.folder, tmp_path)
    second_run = job(spark, campus.folder, campus.folder, tmp_path)

    assert {"malformed", "not_null", "check"} <= {
        row["reason"] for row in collect_rows(first_run.quarantine)
    }
    assert_same_rows(
        second_run.student_courses, collect_rows(first_run.student_courses)
    )
    assert_same_rows(second_run.quarantine, collect_rows(first_run.quarantine))
    assert (second_run.version == first_run.version) == (
        job is maintenance.backload_enrollments
    )


def test_find_violations_detects_every_constraint_type(spark, tmp_path):
    tables = {
        "department": [("AAA", "Same"), ("BBBB", "Same"), ("CCC", None)],
        "student_courses": [
            make_enrollment("2022AAA001", "AAA101"),
            make_enrollment("2022AAA001", "AAA101", semester=3),
        ],
        "courses": [("AAA101", "Course", None, 3, "AAA")],
    }
    records = open_snapshot(spark, Dataset.write(tmp_path, tables).folder)

    assert sorted(map(tuple, find_violations(records).collect())) == [
        ("department", "not_null", "CCC", 1),
        ("department", "type", "BBBB", 1),
        ("department", "unique", "Same", 2),
        ("student_courses", "check", "2022AAA001|AAA101", 1),
        ("student_courses", "foreign_key", "2022AAA001", 2),
        ("student_courses", "primary_key", "2022AAA001|AAA101", 2),
    ]
