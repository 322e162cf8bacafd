"""Co-partition and deduplicate rows by key with as few shuffles as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollbook.functions.rules import ROW
from rollbook.plans.joins import union_all
from rollbook.plans.ordering import get_group_limit
from rollbook.plans.sieve import Sieve
from rollbook.plans.sizing import is_large, repartition_by_keys

SALT_COLUMN = "_share"
IS_STORED_COLUMN = "_stored"


def copartition_with_salt(
    requests: DataFrame, stored_rows: DataFrame, key_counts: DataFrame
) -> DataFrame:
    """Union requests with ``stored_rows`` (flagged by ``_stored``) and repartition by key and salt (``_share``).

    ``key_counts`` holds each key and its request count. A skewed key is split into salt buckets, and its
    stored rows are replicated to every bucket. Each request with a null key gets its own salt value.
    """
    key = key_counts.columns[0]
    limit = get_group_limit(requests.sparkSession)
    # Small enough to broadcast: at most one row per ``limit`` requests.
    skewed_keys = broadcast(
        key_counts.where(ROW["count"] > limit).select(
            key, ceil(ROW["count"] / limit).alias(SALT_COLUMN)
        )
    )
    num_buckets = coalesce(SALT_COLUMN, lit(1))
    salt = when(ROW[key].isNull(), ROW.seq).otherwise(
        pmod(xxhash64("seq"), num_buckets)
    )
    requests = requests.join(skewed_keys, key, "left").withColumns(
        {SALT_COLUMN: salt, IS_STORED_COLUMN: lit(False)}
    )
    stored_rows = stored_rows.dropna(subset=key).join(skewed_keys, key, "left")
    replicated = stored_rows.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))
    ).withColumn(IS_STORED_COLUMN, lit(True))
    return repartition_by_keys(union_all([requests, replicated]), key, SALT_COLUMN)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per value of ``key``. For large tables, shuffle only the keys and the potential duplicate rows."""
    if not is_large(df):
        return df.dropDuplicates([key])
    # Wrap the key in an array so that null is matched like any other value.
    null_safe_key = array(key)
    key_counts = repartition_by_keys(df.select(key), key).groupBy(key).count()
    possible_duplicates, unique_rows = Sieve.of(
        key_counts.where(ROW["count"] > 1), null_safe_key
    ).split(df, null_safe_key)
    return unique_rows.unionByName(possible_duplicates.dropDuplicates([key]))
