"""Scale partition counts with table size, so that the data per task stays constant as tables grow."""

from pyspark.sql import Column, DataFrame

TASK_BYTES_SETTING = "spark.rollbook.taskBytes"
# Narrow rows take about 20 times their Parquet size in a hash table or a sort.
DEFAULT_TASK_BYTES = 8 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``, skipping those whose size Spark does not know."""
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


def is_large(rows: DataFrame) -> bool:
    """Return whether another full shuffle of ``rows`` costs more than the few small jobs needed to avoid it."""
    return 2 * estimate_size_bytes(rows) > _get_task_bytes(rows)


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count that suits the size of ``rows`` and uses all cores unless the data is tiny."""
    size = estimate_size_bytes(rows)
    task_bytes = _get_task_bytes(rows)
    if not size:
        return rows.sparkSession._jconf.numShufflePartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(size // task_bytes + 1, min(32 * size // task_bytes + 2, cores))


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` before grouping by them. The keys must not be skewed.

    When groups are small and scattered, a map-side partial aggregate would hold nearly every row
    of its task without reducing the shuffle.
    """
    return rows.repartition(estimate_partition_count(rows), *keys)


def with_hash_join_hint(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``table`` as the build side, to avoid sorting the much larger probe side.

    No hint is added if ``table`` can be broadcast, or if its partitions might not fit in memory.
    """
    conf = table.sparkSession._jconf
    size = estimate_size_bytes(table)
    use_hash_join = (
        conf.autoBroadcastJoinThreshold()
        < size
        <= conf.numShufflePartitions() * 2 * DEFAULT_TASK_BYTES
    )
    return table.hint("shuffle_hash") if use_hash_join else table


def _get_task_bytes(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
