"""Exact substring deduplication: remove passages that already appear in an earlier document.

1. Texts are packed into shards of bounded size (see ``text_shards`` for windows and anchors). Only the
   first text with each SHA-256 is included, since later copies are removed entirely and add no new windows.
2. Shards exchange their anchors, a few bytes per dozen windows, to find out which ones are shared. Anchors
   are compared in hash *buckets*, and responses are routed to each *team*, the shards searched by one task.
3. Each shard builds a suffix array and longest common prefixes for its windows, skipping those with a
   globally unique anchor. This resolves duplicates within the shard and leaves each window's first owner.
   Remaining windows with a shared anchor are shuffled as runs in suffix-array order.
4. Distinct runs with the same anchor are merged across all shards by binary search.

Anchors only determine partitioning; equality is always checked on the bytes. Shards are never compared
pairwise, so the work scales linearly with the corpus. For a hot anchor (flagged ``crowded``), which is too
frequent for one task, identical runs are deduplicated, their windows are partitioned by their bytes, and
partial aggregation finds the first owner.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    rand,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from rollbook.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    split_segments,
    enable_memory_reuse,
    concat_ranges,
    find_runs,
    splitmix64,
    rebatch_by_key,
)
from rollbook.llm.frames import (
    document_key,
    unique_column_name,
    store,
    materialize_result,
    stored_for_now,
    utf8_bytes,
)
from rollbook.llm.packets import packet_ddl, to_packets, unpack
from rollbook.llm.suffix_array import MAX_TEXT_BYTES, merge_sorted_runs, suffix_ranks
from rollbook.llm.text_shards import SHARD_DDL, Shard, pack_shards
from rollbook.plans.joins import lookup

_SPANS_DDL = "array<struct<start: long, end: long>>"
_REPEAT_DDL = "doc_id long, content long, start long, windows long"
_ANCHORS = pa.schema({"anchor": pa.int64(), "team": pa.int32(), "windows": pa.int32()})
_ANSWERS = pa.schema({"anchor": pa.int64(), "crowded": pa.bool_()})
_RUNS = pa.schema(
    dict.fromkeys(["doc_id", "content", "start", "windows", "anchor"], pa.int64())
    | dict.fromkeys(["text", "sorted"], pa.binary())
)
# Maximum windows per run, and approximate number of runs per merge batch.
_RUN_WINDOWS, _MERGE_RUNS = 32, 1024
# Shards searched per task, and shards' worth of anchors or runs compared per task.
_SHARDS_PER_TEAM, _SHARDS_PER_BUCKET = 8, 16


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``min_bytes`` is the minimum length of a duplicate passage. The other settings control task size.

    Building a suffix array takes about 80 times ``shard_bytes`` of memory. A merge takes about
    250 bytes per window, with at most ``merge_windows`` windows per anchor.
    """

    min_bytes: int = 50
    shard_bytes: int = 500_000
    merge_windows: int = 500_000

    def __post_init__(self):
        if not 8 <= self.min_bytes <= self.shard_bytes <= MAX_TEXT_BYTES:
            raise ValueError(f"need 8 <= min_bytes <= shard_bytes <= {MAX_TEXT_BYTES}")


def mark_duplicate_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to every row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also occurs
    in a document with a smaller ``doc_id``. Spans are the maximal removed ranges in ascending order,
    with ``end`` exclusive. Null text is treated as empty, and long texts are never truncated. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Empty input returns an empty DataFrame.
    """
    spans_col = unique_column_name(docs, "spans")
    kept_bytes = coalesce(_remove_spans(spans_col, "binary"), utf8_bytes("text"))
    removed_spans = coalesce(spans_col, array().cast(_SPANS_DDL))
    return (
        _with_duplicate_spans(docs, spans_col, config)
        .withColumns({"removed_spans": removed_spans, "kept_bytes": kept_bytes})
        .drop(spans_col)
    )


def remove_duplicate_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the spans found by ``mark_duplicate_spans`` from ``text``, keeping the same columns.

    Partially removed characters are dropped entirely, as are rows whose whole text is removed.
    Null and empty texts are left unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    first_span = col(spans_col)[0]
    is_fully_removed = (first_span["end"] - first_span["start"]).eqNullSafe(
        octet_length(utf8_bytes("text"))
    )
    remaining_docs = _with_duplicate_spans(docs, spans_col, config).where(
        ~is_fully_removed
    )
    return remaining_docs.withColumn(
        "text", coalesce(_remove_spans(spans_col, "string"), "text")
    ).drop(spans_col)


def _with_duplicate_spans(
    docs: DataFrame, name: str, config: SubstringDedupConfig
) -> DataFrame:
    """Add column ``name`` with each row's duplicate spans, or null if it has none."""
    key_col = unique_column_name(docs, "key")
    spans = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, config)
    ).toDF(key_col, name)
    return (
        docs.withColumn(key_col, document_key("text"))
        .join(spans, key_col, "left")
        .drop(key_col)
    )


def _find_duplicate_spans(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    length = config.min_bytes

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_shards(batch, length, config.shard_bytes)

    def merge(packets: pa.Table) -> pa.Table:
        return _merge_bucket(unpack(packets), length)

    texts = docs.where(isnotnull("doc_id")).select(
        document_key("text").alias("key"), utf8_bytes("text").alias("text")
    )
    exact_duplicates = materialize_result(
        docs.sparkSession,
        lambda: _find_exact_duplicates(texts.where(octet_length("text") >= length)),
    )
    packed = (
        texts.join(exact_duplicates, "key", "left_anti")
        .select("key.*", "text")
        .mapInArrow(pack, SHARD_DDL)
    )
    with stored_for_now(packed.withColumn("draw", rand(seed=0))) as shards:
        num_shards = max(shards.count(), 1)
        num_teams, num_buckets = (
            math.ceil(num_shards / size)
            for size in (_SHARDS_PER_TEAM, _SHARDS_PER_BUCKET)
        )
        search_results = materialize_result(
            docs.sparkSession,
            lambda: _search_shards(shards, num_teams, num_buckets, config),
        )

    local_duplicates = search_results.where("route IS NULL AND text IS NULL").select(
        "doc_id", "content", "start", "windows"
    )
    run_packets = search_results.select("route", "packet").where("route IS NOT NULL")
    cross_shard_duplicates = run_packets.groupBy("route").applyInArrow(
        merge, _REPEAT_DDL
    )
    duplicates = local_duplicates.union(cross_shard_duplicates).union(
        _find_hot_anchor_duplicates(search_results.dropna(subset="text"), length)
    )
    span = struct("start", (col("start") + col("windows") + length - 1).alias("end"))
    by_document = duplicates.repartition("doc_id", "content").groupBy(
        "doc_id", "content"
    )
    doc_spans = by_document.agg(collect_list(span).alias("spans"))
    merged_spans = arrow_udf(_merge_spans, _SPANS_DDL)("spans")
    return doc_spans.select(
        struct("doc_id", "content").alias("key"), merged_spans.alias("spans")
    ).union(exact_duplicates)


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the ``key`` of each text that also occurs under a smaller id, with one span covering the whole text."""
    spans = array(struct(lit(0), octet_length("text"))).cast(_SPANS_DDL)
    digests = store(
        texts.select(
            "key", spans.alias("spans"), unhex(sha2("text", 256)).alias("digest")
        )
    )
    owners = digests.groupBy("digest").agg(
        F.min("key.doc_id").alias("owner"), F.max("key.doc_id").alias("last")
    )
    duplicates = lookup(digests, owners.where("owner < last"), "digest", "inner").where(
        "owner < key.doc_id"
    )
    return duplicates.select("key", "spans").distinct()


def _search_shards(
    shards: DataFrame, num_teams: int, num_buckets: int, config: SubstringDedupConfig
) -> DataFrame:
    """Return three kinds of row: within-shard duplicates, hot-anchor runs with ``text``, and packets of other runs."""

    def unpack_shards(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[Shard, int]]:
        for index, team in enumerate(rows["team"].to_pylist()):
            yield Shard.unpack(rows, index, config.min_bytes), team

    def emit_anchor_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, batches):
            yield to_packets(
                pa.concat_tables(
                    _count_anchors(*shard, num_buckets) for shard in unpack_shards(rows)
                ),
                _ANCHORS,
            )

    def compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for responses in filter(
            len, _find_shared_anchors(map(unpack, batches), config.merge_windows)
        ):
            yield to_packets(responses, _ANSWERS)

    def search_team_shards(team_shards: pa.Table, responses: pa.Table) -> pa.Table:
        shared_anchors = (
            unpack(responses).sort_by("anchor")
            if len(responses)
            else _ANSWERS.empty_table()
        )
        local_duplicates, outgoing_runs = zip(
            *(
                _search_shard(shard, shared_anchors, num_buckets)
                for shard, _ in unpack_shards(team_shards)
            )
        )
        hot_runs = (
            rows.filter(pc.field("crowded")).select(
                [*local_duplicates[0].column_names, "text"]
            )
            for rows in outgoing_runs
        )
        packets = to_packets(
            pa.concat_tables(outgoing_runs).filter(~pc.field("crowded")), _RUNS
        )
        return pa.concat_tables(
            [*local_duplicates, *hot_runs, pa.table(packets)], promote_options="default"
        )

    shards = shards.withColumn("team", floor(col("draw") * num_teams))
    anchors = shards.mapInArrow(emit_anchor_counts, packet_ddl(_ANCHORS))
    responses = store(
        anchors.groupBy("route").applyInArrow(compare_anchors, packet_ddl(_ANSWERS))
    )
    cogrouped = shards.groupBy("team").cogroup(responses.groupBy("route"))
    return cogrouped.applyInArrow(
        search_team_shards, f"{_REPEAT_DDL}, text binary, {packet_ddl(_RUNS)}"
    )


def _group_windows_by_anchor(
    shard: Shard, window_mask: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive selected windows by anchor, encoding each anchor as its bucket plus a 32-bit hash."""
    anchors = shard.anchors()
    starts, window_counts = find_runs(anchors, window_mask)
    starts, window_counts = (
        starts[window_mask[starts]],
        window_counts[window_mask[starts]],
    )
    hashes = splitmix64(anchors[starts])
    return (
        starts,
        window_counts,
        ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).astype(np.int64),
    )


def _count_anchors(shard: Shard, team: int, num_buckets: int) -> pa.Table:
    """Count the windows for each distinct anchor in a shard."""
    _, window_counts, anchors = _group_windows_by_anchor(
        shard, shard.windows(), num_buckets
    )
    anchors, inverse = np.unique(anchors, return_inverse=True)
    window_counts = np.bincount(inverse, window_counts).astype(np.int32)
    return pa.table(
        {
            "to": anchors >> 32,
            "anchor": anchors,
            "team": np.full(len(anchors), team),
            "windows": window_counts,
        }
    )


def _find_shared_anchors(lists: Iterable[pa.Table], limit: int) -> Iterator[pa.Table]:
    """Yield responses telling each team which of its anchors in one bucket are shared across shards or hot.

    An anchor's rows are emitted and evicted once its window count exceeds ``limit``, so they never accumulate.
    """
    anchors = teams = window_counts = hot_anchors = np.empty(0, np.int64)
    is_shared = np.empty(0, bool)
    for table in lists:
        buffered = {"anchor": anchors, "team": teams, "windows": window_counts}
        anchors, teams, window_counts = (
            np.concatenate([values, table[name].to_numpy()])
            for name, values in buffered.items()
        )
        distinct_anchors, inverse, shard_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        hot_anchors = np.union1d(
            hot_anchors, distinct_anchors[np.bincount(inverse, window_counts) > limit]
        )
        is_hot = np.isin(distinct_anchors, hot_anchors)[inverse]
        yield _build_anchor_responses(teams[is_hot], anchors[is_hot], crowded=True)
        anchors = anchors[~is_hot]
        teams = teams[~is_hot]
        window_counts = window_counts[~is_hot]
        is_shared = (shard_counts > 1)[inverse[~is_hot]]
    yield _build_anchor_responses(teams[is_shared], anchors[is_shared], crowded=False)


def _build_anchor_responses(
    teams: np.ndarray, anchors: np.ndarray, crowded: bool
) -> pa.Table:
    return pa.table(
        {"to": teams, "anchor": anchors, "crowded": np.full(len(anchors), crowded)}
    )


def _drop_unique_windows(
    shard: Shard, shared_anchors: pa.Table, num_buckets: int
) -> Shard:
    """Drop windows whose anchor occurs only once in the corpus, since no other document can contain them."""
    starts, window_counts, anchors = _group_windows_by_anchor(
        shard, shard.windows(), num_buckets
    )
    distinct_anchors, inverse, counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_repeated = (
        (counts > 1) | (_lookup_anchor_rows(distinct_anchors, shared_anchors) >= 0)
    )[inverse]
    keep_mask = np.zeros(len(shard.text), bool)
    keep_mask[concat_ranges(starts[is_repeated], window_counts[is_repeated])] = True
    return shard.excerpt(*_mask_to_ranges(keep_mask))


def _lookup_anchor_rows(anchors: np.ndarray, shared_anchors: pa.Table) -> np.ndarray:
    """Return each anchor's row index in ``shared_anchors``, which must be sorted by anchor, or -1 if absent."""
    sorted_anchors = shared_anchors["anchor"].to_numpy()
    row_indices = np.searchsorted(sorted_anchors, anchors)
    return np.where(
        np.append(sorted_anchors, -1)[row_indices] == anchors, row_indices, -1
    )


def _search_shard(
    shard: Shard, shared_anchors: pa.Table, num_buckets: int
) -> tuple[pa.Table, pa.Table]:
    """Return the duplicates within a shard, and sorted runs of the remaining windows that may occur in other shards."""
    shard = _drop_unique_windows(shard, shared_anchors, num_buckets)
    ranks = suffix_ranks(shard.text)
    is_duplicate = shard.repeated(ranks)
    starts, window_counts = _mask_to_ranges(is_duplicate)
    local_duplicates = pa.table(shard.locate(starts) | {"windows": window_counts})

    starts, window_counts, anchors = _group_windows_by_anchor(
        shard, shard.windows() & ~is_duplicate, num_buckets
    )
    anchor_rows = _lookup_anchor_rows(anchors, shared_anchors)
    segment_ids, offsets, window_counts = split_segments(
        window_counts * (anchor_rows >= 0), _RUN_WINDOWS
    )
    starts = starts[segment_ids] + offsets
    sizes = window_counts + shard.length - 1
    rank_order = np.argsort(
        np.repeat(starts, window_counts) * len(ranks)
        + ranks[concat_ranges(starts, window_counts)],
        kind="stable",
    )
    outgoing_runs = shard.locate(starts) | {
        "windows": window_counts,
        "to": anchors[segment_ids] >> 32,
        "anchor": anchors[segment_ids],
        "crowded": shared_anchors["crowded"].take(anchor_rows[segment_ids]),
        "text": to_binary_array(shard.text[concat_ranges(starts, sizes)], sizes),
        "sorted": to_binary_array(
            concat_ranges(0, window_counts)[rank_order].astype(np.uint8), window_counts
        ),
    }
    return local_duplicates, pa.table(outgoing_runs)


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = find_runs(mask)
    return starts[mask[starts]], lengths[mask[starts]]


def _merge_bucket(bucket: pa.Table, length: int) -> pa.Table:
    """Find duplicates among all runs in a bucket, merging a few anchors at a time."""
    enable_memory_reuse()
    (rows,) = bucket.combine_chunks().to_batches()
    is_duplicate = _flag_duplicate_runs(rows)
    duplicate_runs, rows = rows.select(
        ["doc_id", "content", "start", "windows"]
    ).filter(is_duplicate), rows.filter(~is_duplicate)
    order = np.lexsort([rows["doc_id"].to_numpy(), rows["anchor"].to_numpy()])
    batches = (
        rows.take(order[start : start + _MERGE_RUNS])
        for start in range(0, len(order), _MERGE_RUNS)
    )
    merged = (_merge_runs(batch, length) for batch in rebatch_by_key(batches, "anchor"))
    return pa.Table.from_batches([duplicate_runs, *merged]).combine_chunks()


def _flag_duplicate_runs(rows: pa.RecordBatch) -> np.ndarray:
    """Flag runs whose exact bytes also occur under a smaller id; these are removed entirely and need no merging."""
    text_ids = rows["text"].dictionary_encode().indices.to_numpy()
    doc_ids = rows["doc_id"].to_numpy()
    min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    return min_doc_ids[text_ids] < doc_ids


def _merge_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find duplicates among runs that are sorted by anchor and document id."""
    text, offsets = get_bytes_and_offsets(batch["text"])
    window_counts, anchors, doc_ids = (
        batch[name].to_numpy() for name in ("windows", "anchor", "doc_id")
    )
    suffixes = (
        np.repeat(offsets[:-1], window_counts)
        + get_bytes_and_offsets(batch["sorted"])[0]
    )
    starts, lengths = _mask_to_ranges(
        merge_sorted_runs(text, suffixes, length, window_counts, anchors, doc_ids)
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids[row_indices],
            "content": batch["content"].take(row_indices),
            "start": batch["start"].to_numpy()[row_indices]
            + starts
            - offsets[row_indices],
            "windows": lengths,
        }
    )


def _find_hot_anchor_duplicates(crowded: DataFrame, length: int) -> DataFrame:
    """The repeats among the runs of crowded anchors, as maximal stretches of each run."""
    duplicate_offsets = F.filter(
        "contested", lambda window: window["owner"] < col("doc_id")
    )["shift"]
    marked_runs = lookup(
        crowded, _find_duplicate_windows(crowded, length), "text", "inner"
    ).withColumn("lost", duplicate_offsets)
    next_offsets = transform("lost", lambda offset: offset + 1)
    range_starts = array_except("lost", next_offsets).alias("opens")
    range_ends = array_except(next_offsets, "lost").alias("closes")
    ranges = marked_runs.select(
        "doc_id", "content", "start", inline(arrays_zip(range_starts, range_ends))
    )
    return ranges.selectExpr(
        "doc_id",
        "content",
        "start + opens AS start",
        "bigint(closes - opens) AS windows",
    )


def _find_duplicate_windows(crowded: DataFrame, length: int) -> DataFrame:
    """For each distinct run ``text``, list the offset (``shift``) and first ``owner`` of its duplicate windows.

    A window is listed if it must be removed from at least one document containing the run. A frequent
    passage produces identical runs in every shard, so only distinct runs are exploded into windows.
    """
    first_run = F.min(struct("doc_id", "content", "start", "windows")).alias("run")
    distinct_runs = store(
        crowded.groupBy("text").agg(first_run, F.max("doc_id").alias("last"))
    )
    exploded = distinct_runs.withColumn(
        "shift", explode(sequence(lit(0), F.length("text") - length))
    )
    windows = exploded.select(
        "run",
        "last",
        "shift",
        substring("text", col("shift") + 1, length).alias("bytes"),
    )
    owners = windows.groupBy("bytes").agg(
        F.min("run.doc_id").alias("owner"), F.max("last").alias("last")
    )
    duplicate_windows = lookup(
        windows, owners.where("owner < last").drop("last"), "bytes", "inner"
    ).where("owner < last")
    windows_by_run = duplicate_windows.groupBy("run").agg(
        sort_array(collect_list(struct("shift", "owner"))).alias("contested")
    )
    return distinct_runs.join(windows_by_run, "run").select("text", "contested")


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Sort each list's spans and merge those that overlap or are adjacent."""
    spans = lists.flatten()
    # Texts are shorter than 2**32 bytes, so putting the row index in the upper 32 bits keeps the lists separate.
    row_prefixes = np.repeat(
        np.arange(len(lists)) << 32, lists.value_lengths().to_numpy()
    )
    starts, ends = (
        np.sort(row_prefixes | spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    offsets = np.searchsorted(starts >> 32, np.arange(len(lists) + 1)).astype(np.int32)
    merged_spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, merged_spans)


def _remove_spans(spans: str, result_type: str) -> Column:
    """Return ``text`` with the spans removed, as "binary" or "string"; null for rows without spans."""

    def remove_from_text(text: bytes, removed_spans: list[dict]) -> bytes | str:
        boundaries = [
            0,
            *(span[field] for span in removed_spans for field in ("start", "end")),
            len(text),
        ]
        parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        return (
            b"".join(parts)
            if result_type == "binary"
            else "".join(part.decode(errors="ignore") for part in parts)
        )

    @arrow_udf(result_type)
    def remove_spans_udf(texts: pa.Array, lists: pa.Array) -> pa.Array:
        cleaned_texts = (
            remove_from_text(text.as_py(), span_list.as_py()) if text.is_valid else None
            for text, span_list in zip(texts, lists)
        )
        return pa.array(cleaned_texts, result_type, size=len(texts))

    return remove_spans_udf(when(isnotnull(spans), utf8_bytes("text")), spans)
