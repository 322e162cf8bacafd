"""Test that streaming jobs match batch results regardless of micro-batch boundaries, crashes and restarts."""

from functools import partial
from itertools import product

import pyarrow.dataset as ds
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.jobs.maintenance import rewrite_snapshot
from rollbook.jobs.requests import JOBS
from rollbook.jobs.streams import follow_credit_totals, follow_reports, follow_requests
from rollbook.jobs.views import run_sql
from rollbook.sources.layers import BUCKET_BYTES_SETTING, Layer
from rollbook.sources.snapshots import SnapshotStore, open_snapshot
from tests.model import Registrar
from tests.support import (
    Dataset,
    assert_same_rows,
    assert_same_tables,
    change,
    make_enrollment,
    collect_rows,
    write_rows,
)


class StreamHarness:
    """Manage the input, checkpoint and output directories of a file-source streaming job."""

    def __init__(self, base_dir, snapshot_dir):
        self.path = base_dir / "inbox"
        self.path.mkdir()
        self.output = base_dir / "output"
        self.options = {
            "snapshot_dir": snapshot_dir,
            "inbox": self.path,
            "checkpoint_dir": base_dir / "progress",
            "output_dir": self.output,
        }

    def deliver(self, rows, feed="enrollment_requests"):
        write_rows(self.path / f"{len(list(self.path.iterdir()))}.parquet", feed, rows)


def crash_after_publishing(monkeypatch, start_stream):
    """Crash a stream after it publishes a micro-batch but before Spark commits that batch to the checkpoint."""
    original_publish = SnapshotStore.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(SnapshotStore, "publish", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_stream().awaitTermination()


@pytest.mark.parametrize(
    "name",
    [
        "enroll",
        "transfer",
        pytest.param("register-and-transfer", marks=pytest.mark.slow),
    ],
)
def test_replayed_batch_and_redelivered_rows_are_applied_exactly_once(
    spark, campus, monkeypatch, name, tmp_path
):
    feed = JOBS[name].feed
    requests = sorted(campus.rows[feed.name], key=lambda request: request["seq"])
    registrar = Registrar(campus.rows)
    expected = registrar.run(requests, *JOBS[name].ops)
    harness = StreamHarness(tmp_path, campus.folder)

    harness.deliver(requests[: len(requests) // 2], feed.name)
    crash_after_publishing(
        monkeypatch, lambda: follow_requests(spark, name, **harness.options)
    )
    harness.deliver(requests[len(requests) // 3 :][::-1], feed.name)
    follow_requests(spark, name, **harness.options).awaitTermination()

    snapshot = open_snapshot(spark, harness.output)
    assert snapshot.version == 2
    assert_same_rows(
        snapshot[feed.verdicts].select("seq", "accepted", "reason", "message"), expected
    )
    assert_same_tables(snapshot, registrar)


def test_reports_retract_min_max_drop_empty_groups_and_ignore_stale_changes(
    spark, monkeypatch, tmp_path
):
    top_row = make_enrollment("A", "AAA101", grade="10")
    updated_row = make_enrollment("B", "AAA101")
    sole_row = make_enrollment("B", "AAA102")
    courses = [("AAA101", "One", None, 3, None), ("AAA102", "Two", None, 1, None)]
    dataset = Dataset.write(
        tmp_path / "tables",
        {"student_courses": [top_row, updated_row, sole_row], "courses": courses},
    )
    harness = StreamHarness(tmp_path, dataset.folder)

    harness.deliver([change(10, "UPDATE", updated_row, updated_row | {"grade": 6})])
    crash_after_publishing(
        monkeypatch, lambda: follow_reports(spark, **harness.options)
    )
    stale_update = change(5, "UPDATE", updated_row, updated_row | {"grade": 9})
    harness.deliver(
        [stale_update, change(11, "DELETE", top_row), change(12, "DELETE", sole_row)]
    )
    follow_reports(spark, **harness.options).awaitTermination()

    first, latest = (
        open_snapshot(spark, harness.output, version) for version in (1, None)
    )
    assert first.course_eval.count() == first.student_semester_summary.count() == 2
    assert [tuple(row.values()) for row in collect_rows(latest.course_eval)] == [
        ("AAA101", "2022-2023", 1, 1, 6.0, 6, 6)
    ]
    assert [
        tuple(row.values()) for row in collect_rows(latest.student_semester_summary)
    ] == [("B", "2022-2023", 1, 6.0, 3)]
    for snapshot, report in product(
        (first, latest), ("course_eval", "student_semester_summary")
    ):
        view_df = run_sql(
            spark, harness.output, f"SELECT * FROM {report}", version=snapshot.version
        )
        assert_same_rows(view_df, collect_rows(snapshot[report]))


@pytest.mark.parametrize(
    "follow",
    [partial(follow_requests, job="enroll"), follow_reports, follow_credit_totals],
    ids=["enroll", "reports", "totals"],
)
def test_single_row_batch_prunes_buckets_and_writes_only_changed_rows(
    spark, configure, monkeypatch, follow, tmp_path
):
    ids = [f"2022AAA{n:04}" for n in range(9000)]
    tables = {
        "student": [
            (student_id, "Name", None, None, student_id[1:], None, 3, None)
            for student_id in ids
        ],
        "student_courses": [
            make_enrollment(student_id, "AAA101") for student_id in ids[2:]
        ],
        "courses": [("AAA101", "One", None, 3, None)],
    }
    configure({BUCKET_BYTES_SETTING: 10_000})
    harness = StreamHarness(tmp_path, Dataset.write(tmp_path / "tables", tables).folder)
    rewrite_snapshot(spark, harness.options["snapshot_dir"])
    harness.deliver([change(1, "INSERT", new_row=make_enrollment(ids[0], "AAA101"))])
    follow(spark, **harness.options).awaitTermination()

    buckets_read, original_read = [], Layer.read

    def spy_read(layer, *args):
        df = original_read(layer, *args)
        buckets_read.append(
            (len({path.rpartition("/")[0] for path in df.inputFiles()}), layer.buckets)
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Layer, "read", spy_read)
        harness.deliver(
            [change(2, "INSERT", new_row=make_enrollment(ids[1], "AAA101", grade="9"))]
        )
        follow(spark, **harness.options).awaitTermination()

    assert (
        max(scanned for scanned, _ in buckets_read) <= 2
        and max(total for _, total in buckets_read) >= 8
    )
    rows_written = [
        ds.dataset(folder).count_rows()
        for folder in harness.output.glob("data/00000002-*/[a-z]*")
    ]
    assert max(rows_written) <= 2 <= sum(rows_written)
