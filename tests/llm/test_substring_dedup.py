import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries, substring_dedup
from rollbook.llm.packets import packet_ddl, to_packets, unpack
from rollbook.llm.substring_dedup import (
    SubstringDedupConfig,
    _find_hot_anchor_duplicates,
    _find_shared_anchors,
    mark_duplicate_spans,
    remove_duplicate_spans,
)
from rollbook.llm.suffix_array import (
    compute_lcp_array,
    build_suffix_array,
    suffix_ranks,
)
from rollbook.llm.text_shards import Shard
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, generate_text


def brute_force_dedup(rows, min_bytes):
    """Return each row's ID, removed spans and kept bytes by indexing the lowest doc ID containing each window."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[start : start + min_bytes], doc_id)
    results = []
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_bytes]] < doc_id
            ):
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, removed in zip(text, removed_mask) if not removed),
            )
        )
    return sort_rows(results)


def collect_dedup_results(docs, config):
    rows = mark_duplicate_spans(docs, config).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def generate_overlapping_texts():
    """Generate texts from fragments of a few passages and single-byte runs; about a third share a common phrase."""
    rng = random.Random(5)
    passages = [
        generate_text(seed, 60, lang) for seed, lang in enumerate(["ka", "ol", "ру"])
    ] + ["\0" * 150, "ab" * 70]

    def sample_fragment():
        start = rng.randrange(100)
        return rng.choice([*passages, generate_text(rng.random(), 40)])[
            start : start + rng.randrange(20, 160)
        ]

    ids = rng.sample(range(-500, 500), 120)
    return [
        (
            n,
            sample_fragment()
            + "the same common phrase over and over" * (n % 3 == 0)
            + sample_fragment()
            + sample_fragment(),
        )
        for n in ids
    ]


@settings(deadline=None)
@given(
    st.binary(max_size=300) | st.text("ab\0", max_size=300).map(str.encode),
    st.integers(1, 70),
)
def test_suffix_array_and_lcp_array_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(suffix_ranks(data))
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


def test_anchor_exceeding_limit_is_flagged_hot_for_every_team():
    window_counts_by_team = [{7: 6, 8: 1, 9: 1}, {7: 6}, {7: 1, 8: 1}]
    anchor_tables = (
        pa.Table.from_pylist(
            [
                {"team": team, "anchor": anchor, "windows": count}
                for anchor, count in window_counts.items()
            ]
        )
        for team, window_counts in enumerate(window_counts_by_team)
    )
    actual = {
        tuple(row.values())
        for row in pa.concat_tables(
            _find_shared_anchors(anchor_tables, limit=10)
        ).to_pylist()
    }
    assert actual == {
        (0, 7, True),
        (1, 7, True),
        (2, 7, True),
        (0, 8, False),
        (2, 8, False),
    }


def make_shard(*texts):
    ids = np.arange(len(texts))
    sizes = np.array([len(text) for text in texts])
    return Shard(
        np.frombuffer(b"".join(texts), np.uint8),
        ids,
        ids,
        np.zeros_like(ids),
        sizes,
        50,
    )


@pytest.mark.parametrize(("common", "repeats"), [(80, [(1, 1, 5001, 31)]), (0, [])])
def test_suffix_sort_skips_text_without_duplicate_candidates(
    monkeypatch, common, repeats
):
    random_bytes = random.Random(1).randbytes
    sorted_bytes = []
    monkeypatch.setattr(
        substring_dedup,
        "suffix_ranks",
        lambda text: sorted_bytes.extend(text) or suffix_ranks(text),
    )
    passage = random_bytes(common)
    shard = make_shard(
        *(
            random_bytes(5000) + delimiter + passage + delimiter + random_bytes(5000)
            for delimiter in (b"a", b"b")
        )
    )
    local_duplicates, outgoing = substring_dedup._search_shard(
        shard, substring_dedup._ANSWERS.empty_table(), 1
    )
    assert [tuple(row.values()) for row in local_duplicates.to_pylist()] == repeats
    assert len(outgoing) == 0 and len(sorted_bytes) < 300


def test_identical_runs_are_merged_only_for_lowest_doc_id(monkeypatch):
    merged_doc_ids = []
    original_merge_runs = substring_dedup._merge_runs

    def merge_runs_spy(batch, length):
        merged_doc_ids.extend(batch["doc_id"].to_pylist())
        return original_merge_runs(batch, length)

    monkeypatch.setattr(substring_dedup, "_merge_runs", merge_runs_spy)
    run = {
        "content": 0,
        "start": 0,
        "windows": 1,
        "anchor": 1,
        "text": b"abc",
        "sorted": b"\0",
    }
    bucket = pa.Table.from_pylist(
        [run | {"doc_id": doc_id} for doc_id in (4, 2, 2, 3)], substring_dedup._RUNS
    )
    assert sorted(substring_dedup._merge_bucket(bucket, 3)["doc_id"].to_pylist()) == [
        3,
        4,
    ]
    assert merged_doc_ids == [2, 2]


def test_hot_anchor_duplicates_return_one_row_per_span_not_per_window(spark):
    texts = [
        (1, b"bcde"),
        (2, b"ghij"),
        *((doc_id, b"abcdefghij") for doc_id in (3, 3, 4, 5)),
        (6, b"klmno"),
    ]
    rows = [(doc_id, 0, 100, len(text) - 2, text) for doc_id, text in texts]
    hot_runs_df = spark.createDataFrame(
        rows, "doc_id long, content long, start long, windows long, text binary"
    )
    actual = {
        (row.doc_id, row.start, row.windows)
        for row in _find_hot_anchor_duplicates(hot_runs_df, 3).collect()
    }
    assert actual == {(3, 101, 2), (3, 106, 2), (4, 100, 8), (5, 100, 8)}


@pytest.mark.parametrize("destinations", [50, 1100])
def test_typed_packets_deliver_each_record_exactly_once_in_single_shuffle(
    spark, destinations
):
    schema = pa.schema({"id": pa.int64()})
    num_records = 20 * destinations

    def send(batches):
        for batch in batches:
            yield to_packets(
                pa.table(
                    {"to": batch["id"].to_numpy() % destinations, "id": batch["id"]}
                ),
                schema,
            )

    def receive(packets):
        return pa.table(
            {
                "route": packets["route"][:1],
                "ids": [sorted(unpack(packets)["id"].to_pylist())],
            }
        )

    sent_df = spark.range(num_records, numPartitions=3).mapInArrow(
        send, packet_ddl(schema)
    )
    received_df = sent_df.groupBy("route").applyInArrow(
        receive, "route long, ids array<long>"
    )
    assert (
        received_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert sorted(received_df.collect()) == [
        (route, list(range(route, num_records, destinations)))
        for route in range(destinations)
    ]
    assert sorted(
        row[0] for row in sent_df.selectExpr("explode(packet.id)").collect()
    ) == list(range(num_records))


@pytest.mark.parametrize(
    "search",
    [
        pytest.param(SubstringDedupConfig(), id="large shards"),
        pytest.param(SubstringDedupConfig(shard_bytes=200), id="many shards"),
        pytest.param(
            SubstringDedupConfig(shard_bytes=900, merge_windows=100),
            id="crowded anchors",
        ),
        pytest.param(
            SubstringDedupConfig(min_bytes=9, shard_bytes=700), id="short strings"
        ),
    ],
)
def test_dedup_matches_brute_force(spark, configure, search):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    rows = generate_overlapping_texts()
    assert collect_dedup_results(documents(spark, rows), search) == brute_force_dedup(
        rows, search.min_bytes
    )


def test_duplicate_span_requires_50_byte_match_in_single_earlier_document(spark):
    passage = generate_text(1, 30)[:50]
    rows = enumerate(
        [
            passage[:25],
            passage[25:],
            f"{passage}|{passage}",
            f"[{passage[:49]}]",
            f"<{passage}>",
        ]
    )
    assert [
        spans
        for _, spans, _ in collect_dedup_results(
            documents(spark, rows), SubstringDedupConfig()
        )
    ] == [[], [], [], [], [(1, 51)]]


def test_handles_edge_case_rows(spark):
    assert collect_dedup_results(
        documents(spark, EDGE_CASE_ROWS), SubstringDedupConfig(shard_bytes=50_000)
    ) == brute_force_dedup(EDGE_CASE_ROWS, 50)


def test_span_removal_keeps_valid_utf8_and_drops_fully_duplicated_rows(spark):
    passage = generate_text(1, 30)
    # The two accented letters share their first UTF-8 byte, so that byte is part of the duplicate span.
    docs = documents(
        spark,
        [(1, f"{passage}é"), (2, f"a {passage}è!"), (3, passage), (4, None), (5, "")],
    )
    deduplicated_df = remove_duplicate_spans(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == [
        (1, f"{passage}é"),
        (2, "a !"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert collect_dedup_results(documents(spark, []), SubstringDedupConfig()) == []


def test_repeated_passages_query_on_sample_corpus(spark, corpus_dir, corpus):
    sizes = {doc_id: len(row["text"].encode()) for doc_id, row in corpus.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_dedup(
            [(doc_id, row["text"]) for doc_id, row in corpus.items()], 50
        )
    ]
    result_df = queries.repeated_passages(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    assert sort_rows(result_df.collect()) == sort_rows(expected)
