"""Read Parquet inputs with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim
from pyspark.sql.types import StructType

from rollbook.functions.rules import ROW
from rollbook.plans.dealing import deduplicate_by_key
from rollbook.schema import EXTRACT_DDL, Feed


class MissingColumnError(ValueError):
    """An input is missing a column declared in its schema."""


def table_path(folder: str, name: str) -> str:
    """Return the path of an unversioned table, which may be a Parquet file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read Parquet with schema ``ddl``. Raise on missing columns, which Spark would otherwise fill with nulls."""
    df = spark.read.schema(ddl).parquet(path)
    missing_columns = _leaf_columns(df.schema) - _leaf_columns(
        spark.read.parquet(path).schema
    )
    if missing_columns:
        raise MissingColumnError(f"{path} lacks {', '.join(sorted(missing_columns))}")
    return df


def _leaf_columns(schema: StructType) -> set[str]:
    names = set()
    for field in schema:
        if isinstance(field.dataType, StructType):
            names |= {f"{field.name}.{name}" for name in _leaf_columns(field.dataType)}
        else:
            names.add(field.name)
    return names


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a text extract."""
    return read_with_schema(spark, path, EXTRACT_DDL)


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the raw rows of a feed."""
    return read_with_schema(spark, table_path(folder, feed.name), feed.ddl)


def read_requests(spark: SparkSession, folder: str, feed: Feed, *ops: str) -> DataFrame:
    """Read a feed's requests for ``ops`` (default: all), deduplicating redeliveries and stripping padding."""
    requests_df = filter_by_op(read_feed(spark, folder, feed), *ops)
    return strip_padding(
        deduplicate_by_key(requests_df, "seq") if feed.redelivers else requests_df, feed
    )


def filter_by_op(requests_df: DataFrame, *ops: str) -> DataFrame:
    """Return the requests whose ``op`` is in ``ops``, or all requests if ``ops`` is empty."""
    return requests_df.where(ROW.op.isin(*ops)) if ops else requests_df


def strip_padding(requests_df: DataFrame, feed: Feed) -> DataFrame:
    """Trim trailing spaces from fixed-width values. Supports streaming DataFrames."""
    trimmed_columns = {}
    for column_path in feed.padded:
        name, _, nested_field = column_path.partition(".")
        trimmed = rtrim(column_path)
        trimmed_columns[name] = (
            trimmed_columns.get(name, col(name)).withField(nested_field, trimmed)
            if nested_field
            else trimmed
        )
    return requests_df.withColumns(trimmed_columns)
