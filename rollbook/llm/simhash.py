"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints within Hamming distance r match on at least one of r + 1 bit bands. Each distinct
fingerprint is therefore assigned to one shard per band, keyed by its value in that band, and is only
compared within those shards. Each shard is indexed as BK-trees of bounded size, which are joined
with blocks of the shard's fingerprints. Each search emits a spanning forest of its matches rather
than all pairs, and connected components merges the forests.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rollbook.llm.bk_tree import BKTree
from rollbook.llm.frames import (
    document_key,
    unique_column_name,
    store,
    materialize_result,
    take,
    utf8_bytes,
)
from rollbook.plans.graphs import connected_components
from rollbook.plans.joins import lookup

_HASH_SEED = 42
# Long texts are hashed in chunks of about this many bytes.
_STRETCH = 1 << 20
_BLANK = re.compile(rb"\s|\Z")
# Serialized size of a tree node: its fingerprint plus its incoming edge.
_NODE_BYTES = 12


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``tree_size``
    is the approximate maximum number of fingerprints per tree. Trees are broadcast if their total size
    is at most ``broadcast_bytes``; otherwise each is shuffled only to the tasks for its shard.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = 4096
    broadcast_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.tree_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "shingle_words and tree_size must be positive, and max_distance from 0 to 63"
            )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text or one without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash_udf(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts are linked like any others. Duplicate rows are preserved, and ``component_id``
    is null only if every id in the group is null. Empty input returns an empty DataFrame.
    """
    fingerprints = store(
        docs.select(
            "doc_id", simhash("text", config.shingle_words).alias("fingerprint")
        )
    )
    return lookup(
        fingerprints,
        _min_per_component(fingerprints, col("doc_id"), config),
        "fingerprint",
    ).select("doc_id", "fingerprint", col("least").alias("component_id"))


def label_near_duplicates(
    docs: DataFrame, name: str, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add column ``name`` with the smallest fingerprint in each row's ``find_near_duplicate_groups`` group.

    Unlike ``component_id``, this label distinguishes groups even when ids are null or duplicated.
    """
    key_col = unique_column_name(docs, f"{name.lower()}_key")
    keyed_docs = docs.withColumn(key_col, document_key("text"))
    fingerprints = store(
        keyed_docs.select(
            key_col, simhash("text", config.shingle_words).alias("fingerprint")
        )
    )
    labels = lookup(
        fingerprints.distinct(),
        _min_per_component(fingerprints, col("fingerprint"), config),
        "fingerprint",
    )
    return lookup(
        keyed_docs, labels.select(key_col, col("least").alias(name)), key_col
    ).drop(key_col)


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the smallest id, nulls last."""
    key = document_key("text")
    fingerprints = store(
        docs.select(
            key.alias("key"), simhash("text", config.shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    representatives = _min_per_component(fingerprints, sort_key, config).where(
        "own = least"
    )
    return take(docs, key, representatives.select("own.key", lit(1)))


def _min_per_component(
    fingerprints: DataFrame, value: Column, config: SimHashConfig
) -> DataFrame:
    """For each fingerprint, return the minimum ``value`` over its rows (``own``) and its component (``least``)."""

    def build() -> DataFrame:
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
        )
        components = connected_components(
            store(_find_near_duplicate_edges(distinct_fingerprints, config))
        ).toDF("fingerprint", "component")
        members = store(distinct_fingerprints.join(components, "fingerprint"))
        component_mins = members.groupBy("component").agg(F.min("own").alias("least"))
        member_mins = lookup(members, component_mins, "component").select(
            "fingerprint", "least"
        )
        return distinct_fingerprints.join(
            member_mins, "fingerprint", "left"
        ).withColumn("least", coalesce("least", "own"))

    return materialize_result(fingerprints.sparkSession, build)


def _find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance``."""
    num_fingerprints = distinct_fingerprints.count()
    radius = config.max_distance

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, edges, probes in zip(*batch.columns):
                tree = BKTree(
                    np.frombuffer(nodes.as_py(), np.uint64),
                    np.frombuffer(edges.as_py(), np.int32),
                )
                yield _find_spanning_edges(
                    tree, np.frombuffer(probes.as_py(), np.uint64), radius
                )

    trees = store(_build_shard_trees(distinct_fingerprints, num_fingerprints, config))
    # Each tree's nodes form a probe block, which is searched against that tree and the shard's earlier trees.
    target_tree = explode(sequence(lit(0).cast("long"), "tree")).alias("tree")
    blocks = trees.select(
        "shard", target_tree, col("nodes").alias("probes")
    ).repartition("shard", "tree")
    can_broadcast = (
        num_fingerprints * (radius + 1) * _NODE_BYTES <= config.broadcast_bytes
    )
    block_tree_pairs = blocks.join(
        broadcast(trees) if can_broadcast else trees.hint("merge"), ["shard", "tree"]
    )
    return block_tree_pairs.select("nodes", "edges", "probes").mapInArrow(
        search_trees, "a long, b long"
    )


def _build_shard_trees(
    distinct_fingerprints: DataFrame, num_fingerprints: int, config: SimHashConfig
) -> DataFrame:
    """Build one BK-tree per shard, splitting skewed shards into as many trees as needed."""

    @arrow_udf("nodes binary, edges binary")
    def build_tree(blocks: pa.Array) -> pa.Array:
        trees = [
            BKTree.build(block.values.to_numpy().view(np.uint64)) for block in blocks
        ]
        return pa.array(
            [
                {"nodes": tree.nodes.tobytes(), "edges": tree.edges.tobytes()}
                for tree in trees
            ]
        )

    num_bands = config.max_distance + 1
    shards_per_band = max(1, math.ceil(2 * num_fingerprints / config.tree_size))
    masks = [
        int(np.packbits(np.arange(64) % num_bands == band).view(np.int64)[0])
        for band in range(num_bands)
    ]
    shard_ids = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), shards_per_band)
        + band * shards_per_band
        for band, mask in enumerate(masks)
    )
    sharded = distinct_fingerprints.select(
        "fingerprint", explode(array(*shard_ids)).alias("shard")
    )
    tree_counts = sharded.groupBy("shard").agg(
        ceil(count("*") / config.tree_size).alias("trees")
    )
    tree_id = pmod(xxhash64("fingerprint", "shard"), "trees").alias("tree")
    grouped = (
        lookup(sharded, tree_counts, "shard")
        .groupBy("shard", tree_id)
        .agg(collect_list("fingerprint").alias("block"))
    )
    return grouped.withColumn("block", build_tree("block")).select(
        "shard", "tree", "block.*"
    )


def _find_spanning_edges(
    tree: BKTree, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    vertices, vertex_indices = np.unique(
        np.concatenate([probes, tree.nodes]).view(np.int64), return_inverse=True
    )
    roots = np.arange(len(vertices))
    for probe, node in tree.search(probes, radius):
        _union_pairs(roots, vertex_indices[probe], vertex_indices[len(probes) + node])
    is_non_root = vertices != vertices[roots]
    return pa.record_batch(
        {"a": vertices[is_non_root], "b": vertices[roots[is_non_root]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in a union-find forest, in place and with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _compute_fingerprint(text: bytes, shingle_words: int) -> np.int64:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of the text."""
    start, words, has_full_shingle = 0, [], False
    while start < len(text):
        end = _BLANK.search(text, start + _STRETCH).start()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + text[start:end].split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
