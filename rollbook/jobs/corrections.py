"""Jobs that edit or delete the records listed in an extract, producing a verdict for each line.

Verdicts are stored with their extract path, so a rerun skips lines that were already processed
and line ids only need to be unique within an extract.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.functions.rules import ROW
from rollbook.jobs.requests import exclude_processed_requests
from rollbook.operators import corrections
from rollbook.plans.scratch import scratch_scope
from rollbook.records import Change, Decision, Records
from rollbook.schema import Table
from rollbook.sources.files import HadoopFileSystem
from rollbook.sources.snapshots import Snapshot, SnapshotStore, open_store
from rollbook.sources.tables import read_extract


def edit_records(
    spark: SparkSession,
    snapshot_dir: str,
    extract_path: str,
    output_dir: str | None = None,
) -> Snapshot:
    """Edit offerings, professors, courses, department names and students' personal details, line by line.

    Verdicts are appended to the ``edit_verdicts`` table.
    """
    store = open_store(spark, snapshot_dir, output_dir)
    return _run_corrections(
        "edit", corrections.edit, corrections.EDITABLE, store, extract_path
    )


def delete_records(
    spark: SparkSession,
    snapshot_dir: str,
    extract_path: str,
    output_dir: str | None = None,
) -> Snapshot:
    """Delete the listed students, courses and professors that no enrollment or offering references.

    Verdicts are appended to the ``delete_verdicts`` table.
    """
    store = open_store(spark, snapshot_dir, output_dir)
    return _run_corrections(
        "delete", corrections.delete, corrections.DELETABLE, store, extract_path
    )


def _run_corrections(
    operation: str,
    decide: Callable[[Records, DataFrame], Decision],
    tables: tuple[Table, ...],
    store: SnapshotStore,
    extract_path: str,
) -> Snapshot:
    base = store.open()
    verdict_table = f"{operation}_verdicts"
    source_path = HadoopFileSystem(store.spark).qualify(str(extract_path))
    with scratch_scope(store.spark):
        lines = corrections.select_valid_lines(
            read_extract(store.spark, source_path), tables
        )
        if verdict_table in base:
            lines = exclude_processed_requests(
                base[verdict_table].where(ROW.extract_path == source_path),
                lines,
                "line_id",
            )
            if lines.isEmpty():
                return base
        decision = decide(base, lines)
        verdict_change = Change(
            appended={
                verdict_table: decision.verdicts.withColumn(
                    "extract_path", lit(source_path)
                )
            }
        )
        return store.publish(
            base, decision.change | verdict_change, f"{operation}-records"
        )
