"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)

from rollbook.llm.arrays import slice_by_budget, get_bytes_and_offsets
from rollbook.plans.scratch import ScratchTables, materialize
from rollbook.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a Parquet table from ``directory``, repartitioning it if it has too few partitions to use every core."""
    limit_arrow_batches(spark)
    df = spark.read.parquet(table_path(directory, name))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and clean up the upstream shuffle files."""
    limit_arrow_batches(rows.sparkSession)
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    scratch_tables = ScratchTables(spark)
    try:
        with scratch_tables.tracking():
            result = build()
        return store(result)
    finally:
        scratch_tables.discard()


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a scratch table that is deleted when the context exits."""
    scratch_tables = ScratchTables(rows.sparkSession)
    try:
        with scratch_tables.tracking():
            materialized_df = store(rows)
        yield materialized_df
    finally:
        scratch_tables.discard()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``columns``, since ids may be null or duplicated."""
    # Match the key's materialized type so that joins need no cast and can reuse a shuffle.
    return struct("doc_id", xxhash64(*columns)).cast(
        "struct<doc_id: long, content: long>"
    )


def take(docs: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Replicate each document according to ``counts``, a table of (``key``, count) rows. Drop unlisted documents."""
    key_col = unique_column_name(docs, "key")
    count_col = unique_column_name(docs, "copies")
    deduped_df = docs.withColumn(key_col, key).dropDuplicates([key_col])
    joined_df = deduped_df.join(counts.toDF(key_col, count_col), key_col)
    repeats = explode(array_repeat(lit(True), col(count_col).cast("int")))
    return joined_df.withColumn(count_col, repeats).drop(key_col, count_col)


def utf8_bytes(text: Column | str) -> Column:
    """Cast ``text`` to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for chunk in slice_by_budget(np.diff(get_bytes_and_offsets(texts)[1]), 1 << 20):
            data, offsets = get_bytes_and_offsets(texts[chunk])
            is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
            can_start_word = np.concatenate([[True], is_whitespace])
            can_start_word[offsets] = True
            counts[chunk] = np.diff(
                np.searchsorted(
                    np.flatnonzero(can_start_word[:-1] & ~is_whitespace), offsets
                )
            )
        return pa.array(counts)

    return count_words(utf8_bytes(text))
