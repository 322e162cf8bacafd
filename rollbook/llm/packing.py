"""Pack documents into training sequences with best-fit decreasing, under source and duplicate constraints.

Documents are split into chunks no longer than a sequence and hash-partitioned into shards, so that
every shard is a representative sample of the corpus regardless of skew. Each shard is packed in
order of decreasing length. Its open bins are sorted by remaining capacity, and each tracks its
sources and its duplicate clusters in two bitmaps. A chunk is assigned to the tightest bin that
has enough space and satisfies the constraints.
"""

import math
import re
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass
from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    nvl2,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from rollbook.llm.frames import document_key, store, word_count

_CHUNK_DDL = "doc_id long, content long, copy long, source string, cluster long, start long, length long"
_TIE_BREAKERS = ["cluster", "source", "doc_id", "content", "copy", "start"]
_PACKING_ORDER = [
    ("length", "descending"),
    *((name, "ascending") for name in _TIE_BREAKERS),
]


@dataclass(frozen=True)
class PackingConfig:
    """Bin constraints and shard sizing for sequence packing.

    A bin holds up to ``capacity`` tokens from at most ``max_sources`` sources. ``apart`` lists pairs
    of sources that must not share a bin. ``shard_chunks`` is the approximate number of chunks per task.
    """

    capacity: int = 2048
    max_sources: int | None = None
    apart: tuple[tuple[str | None, str | None], ...] = ()
    shard_chunks: int = 20_000

    def __post_init__(self):
        if (
            self.capacity < 1
            or self.shard_chunks < 1
            or (self.max_sources is not None and self.max_sources < 1)
        ):
            raise ValueError("capacity, max_sources and shard_chunks must be positive")


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    size: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Split documents into chunks and assign them to bins, returning one row per chunk.

    Each row places ``length`` tokens of ``doc_id``, beginning at ``start``, in ``bin_id`` at ``offset``.
    ``size`` defaults to the word count. No bin holds two chunks from the same ``cluster``, such as the
    ``component_id`` of near duplicates; if it is null or omitted, identical texts form a cluster.

    Duplicate rows are all packed and numbered from 0 in ``copy``. A null source counts as a separate
    source, and null ids are kept. A document whose size is 0 or null gets one row of length 0 and no bin.
    Ties go to the oldest bin, so the result is deterministic. Empty input returns an empty DataFrame.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    return _assign_chunks_to_bins(docs, config, size, cluster).drop("content")


def pack_texts(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents by word count as in ``pack_documents``, and add each chunk's ``text``.

    Concatenating a document's chunks in order reproduces its text exactly. ``text`` is null for a
    document without words.
    """
    chunk_pattern = re.compile(rf"\s*(?:\S+\s*){{1,{config.capacity}}}", re.ASCII)

    @arrow_udf("array<string>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            chunk_pattern.findall(text) if text and text.strip(whitespace) else []
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    exploded_chunks = posexplode(split_into_chunks(make_valid_utf8("text"))).alias(
        "number", "piece"
    )
    start = (col("number").cast("long") * config.capacity).alias("start")
    chunk_texts = docs.select(
        document_key("text").alias("key"), exploded_chunks
    ).select("key", start, col("piece").alias("text"))
    assignments = _assign_chunks_to_bins(
        docs, config, word_count("text"), cluster
    ).withColumn("key", struct("doc_id", "content"))
    joined = assignments.join(
        chunk_texts.dropDuplicates(["key", "start"]), ["key", "start"], "left"
    )
    return joined.select(*assignments.columns, "text").drop("key", "content")


def _assign_chunks_to_bins(
    docs: DataFrame, config: PackingConfig, size: Column, cluster: Column | None
) -> DataFrame:
    cluster = (
        xxhash64("text")
        if cluster is None
        else nvl2(cluster, xxhash64(cluster), xxhash64("text"))
    )
    metadata = docs.select(
        document_key("text"), col("source").cast("string"), cluster, size
    )
    metadata = metadata.toDF("key", "source", "cluster", "size").select(
        "key.*", "source", "cluster", "size"
    )
    doc_counts = store(metadata.groupBy(metadata.columns).count())
    chunks_per_doc = greatest(ceil(col("size") / config.capacity), lit(1))
    (total_chunks,) = doc_counts.agg(F.sum(col("count") * chunks_per_doc)).first()
    num_shards = math.ceil((total_chunks or 1) / config.shard_chunks)

    def explode_range(end_col: str, step: int) -> Column:
        return explode(
            sequence(lit(0).cast("long"), greatest(col(end_col) - 1, lit(0)), lit(step))
        )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(
            shard.drop_columns("shard").sort_by(_PACKING_ORDER),
            shard["shard"][0].as_py(),
            config,
        )

    chunks = (
        doc_counts.withColumn("copy", explode_range("count", 1))
        .withColumn("start", explode_range("size", config.capacity))
        .withColumn("length", least(col("size") - col("start"), lit(config.capacity)))
        .withColumn(
            "shard", pmod(xxhash64("doc_id", "cluster", "copy", "start"), num_shards)
        )
        .drop("size", "count")
    )
    return chunks.groupBy("shard").applyInArrow(
        pack, f"{_CHUNK_DDL}, bin_id long, offset long"
    )


def _pack_shard(chunks: pa.Table, shard_id: int, config: PackingConfig) -> pa.Table:
    lengths, sources, clusters = (
        chunks[name].to_pylist() for name in ("length", "source", "cluster")
    )
    source_bits = {
        source: 1 << index for index, source in enumerate(dict.fromkeys(sources))
    }
    conflict_masks = Counter()
    for source_a, source_b in config.apart:
        conflict_masks[source_a] |= source_bits.get(source_b, 0)
        conflict_masks[source_b] |= source_bits.get(source_a, 0)
    # Only clusters with multiple chunks in this shard can conflict, so only they need a bit.
    repeated_clusters = (
        cluster for cluster, count in Counter(clusters).items() if count > 1
    )
    cluster_bits = {
        cluster: 1 << index for index, cluster in enumerate(repeated_clusters)
    }

    packer = _BinPacker(config.capacity, config.max_sources or len(source_bits))
    placements = [
        (
            packer.place(
                length,
                source_bits[source],
                conflict_masks[source],
                cluster_bits.get(cluster, 0),
            )
            if length
            else None
        )
        for length, source, cluster in zip(lengths, sources, clusters)
    ]
    bin_ids = pa.array(
        [placement and shard_id << 32 | placement[0] for placement in placements],
        pa.int64(),
    )
    offsets = pa.array(
        [placement and placement[1] for placement in placements], pa.int64()
    )
    return chunks.append_column("bin_id", bin_ids).append_column("offset", offsets)


class _BinPacker:
    """Best-fit packer for one shard. ``_open`` is a sorted list of (free space, bin index) for non-full bins."""

    def __init__(self, capacity: int, max_sources: int):
        self._capacity = capacity
        self._max_sources = max_sources
        self._open: list[tuple[int, int]] = []
        self._sources: list[int] = []
        self._clusters: list[int] = []
        self._last_chunk = self._last_choice = None

    def place(
        self, length: int, source_bit: int, conflict_mask: int, cluster: int
    ) -> tuple[int, int]:
        """Place a chunk in the tightest eligible bin, or a new one, and return the bin index and offset."""
        # Bins that rejected a chunk also reject its duplicates, so consecutive duplicates resume the search.
        is_duplicate = cluster and self._last_chunk == (length, source_bit, cluster)
        search_start = bisect_left(
            self._open, self._last_choice if is_duplicate else (length, 0)
        )
        for index in range(search_start, len(self._open)):
            free_space, bin_index = self._open[index]
            conflict = (
                self._sources[bin_index] & conflict_mask
                or self._clusters[bin_index] & cluster
            )
            if (
                not conflict
                and (self._sources[bin_index] | source_bit).bit_count()
                <= self._max_sources
            ):
                del self._open[index]
                break
        else:
            free_space = self._capacity
            bin_index = len(self._sources)
            self._sources.append(0)
            self._clusters.append(0)
        self._sources[bin_index] |= source_bit
        self._clusters[bin_index] |= cluster
        if free_space > length:
            insort(self._open, (free_space - length, bin_index))
        self._last_chunk, self._last_choice = (length, source_bit, cluster), (
            free_space,
            bin_index,
        )
        return bin_index, self._capacity - free_space
