"""Join helpers that stay parallel when the join key is skewed."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``table``, which has one row per key.

    No broadcast hint is used: Spark broadcasts ``table`` when it is small, and otherwise adaptive
    query execution (AQE) splits the skewed partitions. AQE can only do so if the join has its own
    shuffle on both sides, which is not the case next to an aggregate or another join on the same
    key. Adding the key's hash as a redundant join column forces that shuffle.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = F.hash(*keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, table))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def lookup_by(
    rows: DataFrame, key_expr: Column, table: DataFrame, key: str
) -> DataFrame:
    """Left join ``table`` where its ``key`` equals ``key_expr``, adding only its non-key columns."""
    lookup_df = table.withColumnRenamed(key, "_key")
    return lookup(rows.withColumn("_key", key_expr), lookup_df, "_key").drop("_key")


def semi_join(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose first column is in the single-column ``keys_df``. A small key set avoids shuffling ``table``."""
    key = table.columns[0]
    return lookup(table, keys_df.toDF(key).distinct(), key, "left_semi")


def with_membership_flag(
    rows: DataFrame, output_col: str, value: Column, values_df: DataFrame
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether ``value`` occurs in the single-column ``values_df``."""
    members_df = values_df.toDF("value").distinct().withColumn(output_col, lit(True))
    return lookup_by(rows, value, members_df, "value").fillna(False, output_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
