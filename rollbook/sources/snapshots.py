"""Versioned snapshots of the record tables, published atomically.

A snapshot folder starts as plain ``<table>.parquet`` inputs, which are version 0. A later
version is a small manifest that lists the Parquet folders of every table::

    versions/00000001.json
    data/00000001-<id>/<table>/

Data is written first and the manifest is renamed into place last, so readers never see a
partially written version. Writes are incremental: unchanged tables are referenced by their
existing paths, and appended, updated or deleted rows are stored as a new layer of their table.
"""

import json
import re
from collections.abc import Callable
from dataclasses import asdict, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.iteration import Step
from rollbook.records import REMOVED_COLUMN, Change, Records
from rollbook.schema import TABLES
from rollbook.sources.files import HadoopFileSystem
from rollbook.sources.layers import Layer, StoredTable, compute_bucket_id
from rollbook.sources.tables import read_with_schema, table_path

_MANIFEST_NAME_PATTERN = re.compile(r"([0-9]+)\.json")


class ConcurrentWriteError(RuntimeError):
    """Another writer published this version first. Rerun the job to start from that version."""


class Snapshot(Records):
    """A single version of the record tables, plus any verdicts and reports stored with them."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        stored_tables: dict[str, StoredTable],
        job: str | None = None,
    ):
        super().__init__(self._read)
        self.spark = spark
        self.version = version
        self.stored = stored_tables
        self.job = job

    def __contains__(self, name: str) -> bool:
        return name in self.stored

    def _read(self, name: str) -> DataFrame:
        table = self.stored[name]
        if table.ddl is None:
            return read_with_schema(self.spark, table.paths[0], TABLES[name].ddl)
        return table.read(self.spark)

    def near(
        self, name: str, keys_df: DataFrame, only: Step | None = None
    ) -> DataFrame:
        """Read a table, pruned to the buckets that ``keys_df`` maps to. Only bucket IDs are collected to the driver.

        ``only`` is an additional filter, applied before any shuffle.
        """
        table = self.stored[name]
        num_buckets = max(layer.buckets for layer in table.layers)
        if num_buckets <= 1 and only:
            return (
                only(self[name])
                if table.ddl is None
                else table.read(self.spark, only=only)
            )
        if num_buckets <= 1:
            return self[name]
        bucket_rows = (
            keys_df.toDF("value")
            .select(compute_bucket_id("value", num_buckets))
            .distinct()
            .collect()
        )
        return table.read(self.spark, [row[0] for row in bucket_rows], only)


class SnapshotStore:
    """Manages the snapshot versions in ``folder``. Supports a single writer and concurrent readers.

    If ``origin`` is set, a folder with no versions starts from the latest snapshot in ``origin``,
    which is never modified. Its files must stay in place for as long as any version references them.
    """

    def __init__(self, spark: SparkSession, folder: str, origin: str | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.folder = self._files.qualify(str(folder))
        self._origin = origin

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        file_names = self._files.names(f"{self.folder}/versions")
        return sorted(
            int(match[1])
            for match in map(_MANIFEST_NAME_PATTERN.fullmatch, file_names)
            if match
        )

    def open(self, version: int | None = None) -> Snapshot:
        """Open the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            version = max(self.versions(), default=0)
        if version == 0:
            return Snapshot(self.spark, 0, self._initial_tables())
        manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        stored_tables = {
            name: _map_layer_paths(_parse_manifest_entry(name, entry), self._absolute)
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, stored_tables, manifest["job"])

    def publish(self, base: Snapshot, change: Change, job: str) -> Snapshot:
        """Commit ``change`` as the version after ``base``, recording ``job`` in the manifest.

        If a write fails or another writer commits first, the files written by this call are deleted.
        """
        version = base.version + 1
        data_dir = f"{self.folder}/data/{version:08d}-{uuid4().hex}"
        table_names = [*change.replaced, *change.appended, *change.patched]
        write_tasks = (
            partial(self._write, base, change, name, f"{data_dir}/{name}")
            for name in table_names
        )
        try:
            stored_tables = base.stored | dict(
                zip(table_names, run_concurrently(self.spark, *write_tasks))
            )
            manifest_entries = {
                name: asdict(_map_layer_paths(table, self._relative))
                for name, table in stored_tables.items()
            }
            self._files.write_text(
                f"{data_dir}/manifest.json",
                json.dumps({"job": job, "tables": manifest_entries}, indent=1),
            )
        except Exception:
            self._files.delete(data_dir)
            raise
        try:
            self._files.rename(
                f"{data_dir}/manifest.json", self._manifest_path(version)
            )
        except FileExistsError:
            self._files.delete(data_dir)
            raise ConcurrentWriteError(
                f"{self.folder} already has a version {version}"
            ) from None
        return self.open(version)

    def unused_folders(self, keep: int) -> list[str]:
        """Return the published data folders that none of the latest ``keep`` versions references."""
        if keep < 1:
            raise ValueError("the newest version must be kept")
        retained_versions = self.versions()[-keep:]
        referenced_paths = {
            path
            for version in retained_versions
            for table in self.open(version).stored.values()
            for path in table.paths
        }
        published_names = (
            name
            for name in self._files.names(f"{self.folder}/data")
            if int(name[:8]) <= max(retained_versions, default=0)
        )
        data_dirs = (f"{self.folder}/data/{name}" for name in published_names)
        return sorted(
            {
                f"{data_dir}/{name}"
                for data_dir in data_dirs
                for name in self._files.names(data_dir)
            }
            - referenced_paths
        )

    def _write(
        self, base: Snapshot, change: Change, name: str, path: str
    ) -> StoredTable:
        """Write one table of the new version. Patching a missing table creates it with the patch's key."""
        patch = change.patched.get(name)
        base_table = base.stored.get(name, StoredTable([], []))
        df = _conform_to_schema(
            name, patch.rows if patch else (change.replaced | change.appended)[name]
        )
        key = patch.key if patch else base_table.key
        if name in base and name not in change.replaced:
            layer = Layer.write(df, path, key)
            return replace(
                base_table, key=key, ddl=base_table.ddl or _to_ddl(base[name])
            ).with_layer(self.spark, layer)
        df = df.where(f"NOT {REMOVED_COLUMN}").drop(REMOVED_COLUMN) if patch else df
        return StoredTable(
            [Layer.write(df, path, key, sum(base_table.sizes(self._files)))],
            key,
            _to_ddl(df),
        )

    def _initial_tables(self) -> dict[str, StoredTable]:
        if self._origin is not None:
            return SnapshotStore(self.spark, self._origin).open().stored
        return {
            name: StoredTable([Layer(table_path(self.folder, name))], table.key)
            for name, table in TABLES.items()
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:08d}.json"

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.folder}/")

    def _absolute(self, path: str) -> str:
        return path if ":/" in path else f"{self.folder}/{path}"


def _parse_manifest_entry(name: str, entry: dict) -> StoredTable:
    """Parse a table's manifest entry. Manifests from release 0.1 list plain ``paths`` instead of layers."""
    if "paths" in entry:
        return StoredTable(
            list(map(Layer, entry["paths"])),
            TABLES[name].key if name in TABLES else [],
            entry["ddl"],
        )
    return StoredTable(
        [Layer(**layer) for layer in entry["layers"]], entry["key"], entry["ddl"]
    )


def _map_layer_paths(table: StoredTable, path_fn: Callable[[str], str]) -> StoredTable:
    return replace(
        table,
        layers=[replace(layer, path=path_fn(layer.path)) for layer in table.layers],
    )


def _to_ddl(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Cast and reorder a record table's columns to its declared schema. Other tables are returned unchanged."""
    if name not in TABLES:
        return df
    column_types = TABLES[name].types
    if REMOVED_COLUMN in df.columns:
        column_types = {
            column: dtype
            for column, dtype in column_types.items()
            if column in df.columns
        } | {REMOVED_COLUMN: "boolean"}
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
    )


def open_snapshot(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Open the given version of the record tables in ``folder``, defaulting to the latest."""
    return SnapshotStore(spark, folder).open(version)


def open_store(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> SnapshotStore:
    """Open the store a job publishes to. If ``output_dir`` is set, write there and leave ``snapshot_dir`` unchanged."""
    if output_dir is None:
        return SnapshotStore(spark, snapshot_dir)
    return SnapshotStore(spark, output_dir, origin=snapshot_dir)
