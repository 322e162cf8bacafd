import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries, simhash
from rollbook.llm.bk_tree import BKTree
from rollbook.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    split_words,
)


def fingerprint(text, shingle_size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows, radius=2):
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    groups = []
    for value in {value for _, value in fingerprints}:
        neighbor_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in neighbor_groups] + [
            {value}.union(*neighbor_groups)
        ]
    component_ids = {
        value: min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups
        for value in group
    }
    return sort_rows(
        (doc_id, value, component_ids[value]) for doc_id, value in fingerprints
    )


def collect_duplicate_groups(docs, config):
    return sort_rows(
        (row[0], row[1] % 2**64, row[2])
        for row in find_near_duplicate_groups(docs, config).collect()
    )


def generate_near_duplicate_chains():
    """Generate chains of near-duplicates, one word edit per step, whose endpoints are only transitively connected."""
    rng, texts = random.Random(1), []
    for seed in range(4):
        words = generate_text(seed, 300).split()
        for step in range(40):
            words[rng.randrange(len(words))] = f"edit{step}"
            texts.append(" ".join(words))
    texts += [texts[0]] * 80
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 255) | st.integers(2**64 - 64, 2**64 - 1), min_size=1),
    st.integers(0, 5),
)
def test_bk_tree_search_returns_exactly_the_fingerprints_within_radius(values, radius):
    probes = np.array([*values, 77, 2**63], np.uint64)
    tree = BKTree.build(np.array(list(values), np.uint64))
    probe_indices, node_indices = map(np.concatenate, zip(*tree.search(probes, radius)))
    matches = zip(probes[probe_indices].tolist(), tree.nodes[node_indices].tolist())
    assert sorted(matches) == sorted(
        (a, b) for a in probes.tolist() for b in values if (a ^ b).bit_count() <= radius
    )


def test_bk_tree_edges_encode_distance_to_parent():
    tree = BKTree.build(np.array([0b0000, 0b0011, 0b0001, 0b1100], np.uint64))
    assert tree.nodes.tolist() == [0b0000, 0b0001, 0b0011, 0b1100]
    assert [divmod(edge, 65) for edge in tree.edges.tolist()] == [
        (0, 1),
        (0, 2),
        (2, 4),
    ]


@pytest.mark.parametrize(
    "text", ["one", "one      two", "a b c d e f g h", " a  bbbbbbbbbb c\n"]
)
def test_shingles_span_chunk_boundaries(monkeypatch, text):
    monkeypatch.setattr(simhash, "_STRETCH", 2)
    assert int(simhash._compute_fingerprint(text.encode(), 3)) % 2**64 == fingerprint(
        text
    )


@pytest.mark.parametrize(
    "method",
    [SimHashConfig(), SimHashConfig(max_distance=3, tree_size=4, broadcast_bytes=0)],
)
def test_groups_match_brute_force(spark, method):
    rows = generate_near_duplicate_chains()
    expected = brute_force_groups(rows, method.max_distance)
    assert 4 < len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert collect_duplicate_groups(documents(spark, rows), method) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert collect_duplicate_groups(docs, SimHashConfig()) == brute_force_groups(
        EDGE_CASE_ROWS
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(row[:4] for row in deduplicated_df.collect()) == sort_rows(
        EDGE_CASE_ROWS[index] for index in (0, 1, 4, 5, 8, 9, 11, 12)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_on_sample_corpus(spark, corpus_dir, corpus):
    expected = brute_force_groups(
        [(doc_id, row["text"]) for doc_id, row in corpus.items()]
    )
    result_df = queries.near_duplicates(spark, corpus_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
