"""Iterative message passing from courses to their students and back, shuffling the enrollments only once.

Students are partitioned into *blocks* and courses into *chunks*, each sized for one task. A block
stores its enrollments as an array of integer indices. Later iterations shuffle only the values, one
per course for each block in which that course has students.
"""

import sys
from collections.abc import Collection, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import inline, lit, pmod, spark_partition_id, xxhash64

from rollbook.plans.iteration import Step
from rollbook.plans.scratch import materialize
from rollbook.plans.sizing import estimate_partition_count

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_DDL = "block int, loads binary, held binary, chunks binary, names array<struct<chunk int, ids array<string>>>"
_MESSAGE_DDL = "chunk int, block int, numbers binary"
_MESSAGE_SCHEMA = pa.schema(
    {"chunk": pa.int32(), "block": pa.int32(), "numbers": pa.binary()}
)


@contextmanager
def echoes(
    enrollments: DataFrame, courses: DataFrame, penalty: float
) -> Iterator[Step]:
    """Yield a step that replaces ``signal`` with ``echo`` in a DataFrame with one row per course in ``courses``.

    A student's value is the sum of their courses' signals, divided by their course count plus
    ``penalty``. A course's ``echo`` is the sum of its students' values. A null signal counts as 0,
    and courses with a null id are dropped.
    """
    num_partitions = estimate_partition_count(enrollments)
    chunk_id = pmod(xxhash64("course_id"), num_partitions).cast("int")

    def group_by_chunk(df: DataFrame) -> GroupedData:
        return (
            df.dropna(subset="course_id")
            .withColumn("chunk", chunk_id)
            .repartition(num_partitions, "chunk")
            .groupBy("chunk")
        )

    def aggregate_signals(block: pa.Table, signals: pa.Table) -> pa.Table:
        return _aggregate_block(block, signals, penalty)

    edges = enrollments.dropna(subset="student_id").select(
        "student_id", "course_id", chunk_id.alias("chunk")
    )
    partitioned_edges = edges.repartitionByRange(
        num_partitions, "student_id"
    ).withColumn("block", spark_partition_id())
    packed_blocks = materialize(partitioned_edges.mapInArrow(_pack_blocks, _BLOCK_DDL))
    ids_by_chunk = (
        packed_blocks.select("block", inline("names"))
        .repartition(num_partitions, "chunk")
        .groupBy("chunk")
    )
    routes = materialize(
        group_by_chunk(courses.select("course_id"))
        .cogroup(ids_by_chunk)
        .applyInArrow(_build_routes, _MESSAGE_DDL)
    )
    routes = (
        routes.withColumn("is_route", lit(True))
        .repartition(num_partitions, "chunk")
        .persist()
    )
    blocks = packed_blocks.drop("names").repartition(num_partitions, "block").persist()

    def propagate_signals(df: DataFrame) -> DataFrame:
        signals = group_by_chunk(df.select("course_id", "signal"))
        scattered = (
            signals.cogroup(routes.groupBy("chunk"))
            .applyInArrow(_scatter_to_blocks, _MESSAGE_DDL)
            .repartition(num_partitions, "block")
        )
        partial_sums = (
            blocks.groupBy("block")
            .cogroup(scattered.groupBy("block"))
            .applyInArrow(aggregate_signals, _MESSAGE_DDL)
        )
        messages = (
            partial_sums.withColumn("is_route", lit(False))
            .union(routes)
            .repartition(num_partitions, "chunk")
        )
        df = df.drop("signal")
        schema = df.withColumn("echo", lit(None).cast("double")).schema.toNullable()
        return (
            group_by_chunk(df)
            .cogroup(messages.groupBy("chunk"))
            .applyInArrow(_gather_from_blocks, schema)
        )

    try:
        yield propagate_signals
    finally:
        routes.unpersist()
        blocks.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition of enrollments into a single block row.

    ``names`` holds the course ids per chunk, ``chunks`` each course's chunk, ``loads`` each student's
    course count, and ``held`` the course index of each enrollment, ordered by student.
    """
    if not (batches := list(filter(len, batches))):
        return
    edges = pa.Table.from_batches(batches)
    distinct_courses = (
        edges.group_by(["chunk", "course_id"], use_threads=False)
        .aggregate([])
        .drop_null()
        .sort_by("chunk")
    )
    course_ids = distinct_courses["course_id"].combine_chunks()
    course_chunks = distinct_courses["chunk"].to_numpy()
    student_indices = (
        edges["student_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    course_indices = (
        pc.index_in(edges["course_id"], course_ids)
        .fill_null(len(course_ids))
        .to_numpy()[np.argsort(student_indices, kind="stable")]
    )
    chunk_ids, offsets = np.unique(course_chunks, return_index=True)
    id_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(course_ids)).astype(np.int32), course_ids
    )
    ids_by_chunk = pa.StructArray.from_arrays(
        [pa.array(chunk_ids), id_lists], ["chunk", "ids"]
    )
    arrays = {
        "loads": np.bincount(student_indices),
        "held": course_indices,
        "chunks": course_chunks,
    }
    yield pa.record_batch(
        {"block": batches[0]["block"][:1]}
        | {name: [values.astype(np.int32).tobytes()] for name, values in arrays.items()}
        | {"names": pa.ListArray.from_arrays([0, len(ids_by_chunk)], ids_by_chunk)}
    )


def _build_routes(courses: pa.Table, names: pa.Table) -> pa.Table:
    """Build a chunk's routing table: for each block, the indices of its courses in the chunk's sorted course ids."""
    indices = pc.index_in(
        pc.list_flatten(names["ids"]), courses["course_id"].sort()
    ).to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(names["ids"]).to_numpy())
    return _encode_messages(
        names["chunk"], names["block"], np.split(indices, end_offsets)[:-1]
    )


def _scatter_to_blocks(courses: pa.Table, routes: pa.Table) -> pa.Table:
    signals = courses.sort_by("course_id")["signal"].fill_null(0.0).to_numpy()
    return _encode_messages(
        routes["chunk"],
        routes["block"],
        [signals[indices] for indices in _decode_messages(routes, np.int32)],
    )


def _aggregate_block(block: pa.Table, signals: pa.Table, penalty: float) -> pa.Table:
    """Compute per-course partial sums over one block's students, as one message per chunk."""
    course_counts, course_indices, course_chunks = (
        np.frombuffer(block[name][0].as_py(), np.int32)
        for name in ("loads", "held", "chunks")
    )
    course_signals = np.concatenate(
        [*_decode_messages(signals.sort_by("chunk"), np.float64), [0.0]]
    )
    student_values = np.add.reduceat(
        course_signals[course_indices], np.cumsum(course_counts) - course_counts
    ) / (course_counts + penalty)
    partial_sums = np.bincount(
        course_indices, np.repeat(student_values, course_counts)
    )[: len(course_chunks)]
    chunk_ids, offsets = np.unique(course_chunks, return_index=True)
    return _encode_messages(
        chunk_ids,
        block["block"].to_pylist() * len(chunk_ids),
        np.split(partial_sums, offsets)[1:],
    )


def _gather_from_blocks(courses: pa.Table, mail: pa.Table) -> pa.Table:
    mail = mail.sort_by("block")
    totals = np.zeros(len(courses))
    routes = mail.filter(pc.field("is_route"))
    sum_messages = mail.filter(~pc.field("is_route"))
    for indices, partial_sums in zip(
        _decode_messages(routes, np.int32),
        _decode_messages(sum_messages, np.float64),
        strict=True,
    ):
        totals[indices] += partial_sums
    return (
        courses.sort_by("course_id")
        .drop_columns("chunk")
        .append_column("echo", pa.array(totals))
    )


def _encode_messages(
    chunk_ids: Collection, block_ids: Collection, arrays: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        [chunk_ids, block_ids, [array.tobytes() for array in arrays]],
        schema=_MESSAGE_SCHEMA,
    )


def _decode_messages(messages: pa.Table, dtype: type) -> list[np.ndarray]:
    return [
        np.frombuffer(payload, dtype) for payload in messages["numbers"].to_pylist()
    ]
