"""Intermediate tables, stored in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it from executor loss, and gives the planner
accurate size statistics for choosing join strategies.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.files import HadoopFileSystem

_TRACKERS: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scratch_trackers", default=()
)


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/rollbook-{uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return context.getCheckpointDir()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    for tracked_paths in _TRACKERS.get():
        tracked_paths.append(path)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class ScratchTables:
    """Records the tables that ``materialize`` writes inside ``tracking()``, so they can be deleted later."""

    def __init__(self, spark: SparkSession):
        self._files = HadoopFileSystem(spark)
        self._paths: list[str] = []

    @contextmanager
    def tracking(self) -> Iterator[None]:
        token = _TRACKERS.set((*_TRACKERS.get(), self._paths))
        try:
            yield
        finally:
            _TRACKERS.reset(token)

    def discard(self) -> None:
        while self._paths:
            self._files.delete(self._paths.pop())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits."""
    tables = ScratchTables(spark)
    try:
        with tables.tracking():
            yield
    finally:
        tables.discard()
