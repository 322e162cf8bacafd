"""Helpers that the built-in queries use to locate inputs and run jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.requests import RequestJob
from rollbook.plans.scratch import new_scratch_path
from rollbook.sources.snapshots import Snapshot
from rollbook.sources.tables import read_extract, table_path


def extract_path(data_dir: str) -> str:
    return table_path(data_dir, "import_rows")


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, extract_path(data_dir))


def run_trial_job(job: RequestJob, spark: SparkSession, data_dir: str) -> Snapshot:
    """Dry-run ``job`` on the tables and requests in ``data_dir``, publishing to a new scratch directory."""
    return job.run(spark, data_dir, data_dir, output_dir=new_scratch_path(spark))
