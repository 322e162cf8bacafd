import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.llm import queries
from rollbook.llm.packing import PackingConfig, _BinPacker, pack_documents, pack_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    split_words,
)


def validate_bins(rows, config):
    """Assert that each bin's chunks are contiguous and satisfy the packing constraints, then return them by bin."""
    bins = defaultdict(list)
    for row in sorted((row for row in rows if row.length), key=lambda row: row.offset):
        assert row.offset == sum(previous.length for previous in bins[row.bin_id])
        bins[row.bin_id].append(row)
    for chunks in bins.values():
        sources = {chunk.source for chunk in chunks}
        assert sum(chunk.length for chunk in chunks) <= config.capacity
        assert len({chunk.cluster for chunk in chunks}) == len(chunks)
        assert len(sources) <= (config.max_sources or len(sources))
        assert not any(sources.issuperset(pair) for pair in config.apart)
    return bins


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 7), st.integers(0, 3), st.integers(0, 3)), max_size=60
    ),
    st.integers(1, 4),
)
def test_places_each_chunk_in_best_fit_compatible_bin(chunks, max_sources):
    conflicts = {0: 1, 1: 0}
    packer, bins = _BinPacker(12, max_sources), []
    for length, source, cluster in sorted(chunks, reverse=True):
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_index)
            for bin_index, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + length <= 12
            and len({source, *(chunk[1] for chunk in bin_chunks)}) <= max_sources
            and not any(
                chunk[1] == conflicts.get(source) or 0 < cluster == chunk[2]
                for chunk in bin_chunks
            )
        ]
        negated_offset, bin_index = min(candidates)
        conflict_mask = 1 << conflicts[source] if source in conflicts else 0
        assert packer.place(
            length, 1 << source, conflict_mask, cluster and 1 << cluster
        ) == (bin_index, -negated_offset)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((length, source, cluster))


def test_sharded_packing_is_dense_and_deterministic(spark):
    rng = random.Random(4)
    rows = [
        (n, "x" * rng.randint(1, 130), f"cluster{n // 2}", rng.choice("aabcd"))
        for n in range(3000)
    ]
    config = PackingConfig(
        capacity=100, max_sources=2, apart=(("a", "b"),), shard_chunks=500
    )

    def run_packing(docs):
        return pack_documents(
            docs, config, size=F.length("text"), cluster=col("lang")
        ).collect()

    packed = run_packing(documents(spark, rows))
    total_length = sum(len(row[1]) for row in rows)
    assert sum(row.length for row in packed) == total_length
    assert total_length / (100 * len(validate_bins(packed, config))) > 0.97
    assert sort_rows(run_packing(documents(spark, rows).repartition(7))) == sort_rows(
        packed
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    config = PackingConfig(capacity=10, shard_chunks=100)
    packed = pack_documents(
        documents(spark, [(1, "a b", None, "web")] * 1000), config
    ).collect()
    assert len(validate_bins(packed, config)) == 1000
    assert max(Counter(row.bin_id >> 32 for row in packed).values()) < 200


def test_handles_edge_case_rows(spark):
    config = PackingConfig(capacity=256, apart=(("web", None),))
    packed = (
        pack_texts(documents(spark, EDGE_CASE_ROWS), config).orderBy("start").collect()
    )
    texts = defaultdict(str)
    for row in packed:
        texts[row.doc_id, row.cluster, row.copy] += row.text or ""
    assert sorted(texts.values()) == sorted(
        row[1] if split_words(row[1]) else "" for row in EDGE_CASE_ROWS
    )
    validate_bins(packed, config)
    sizes = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in EDGE_CASE_ROWS
    ]
    chunks = [
        (*row, start, min(size - start, 256))
        for *row, size in sizes
        for start in range(0, max(size, 1), 256)
    ]
    assert sort_rows(
        (row.doc_id, row.source, row.start, row.length) for row in packed
    ) == sort_rows(chunks)
    assert all((row.bin_id is None) == (row.length == 0) for row in packed)
    assert sorted(row.copy for row in packed if row.doc_id == 6) == [0, 1]


def test_empty_input_returns_no_bins(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_query_packs_near_duplicates_into_separate_bins_regardless_of_id(
    spark, tmp_path
):
    # Synthetic data: near-duplicates that differ only in their suffix, and unrelated texts that reuse their IDs.
    shared_prefix = f"{generate_text(1, 21)} " * 10
    near_duplicates = [
        (doc_id, f"{shared_prefix}end{n}", None, "copy")
        for n, doc_id in enumerate([1, 2, 2, None])
    ]
    null_id_rows = [
        (None, f"{generate_text(2, 21)} " * 10 + f"end{n}", None, "nameless")
        for n in range(2)
    ]
    unrelated_rows = [
        (doc_id, generate_text(n + 3, 50), None, "other")
        for n, doc_id in enumerate([1, 2, None])
    ]
    rows = [
        *near_duplicates,
        near_duplicates[0],
        *null_id_rows,
        *unrelated_rows,
        (9, None, None, "empty"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert sort_rows((row.doc_id, row.length) for row in packed) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    validate_bins(packed, queries.PACKING_CONFIG)
    bins_per_source = Counter(
        source
        for source, _ in {(row.source, row.bin_id) for row in packed if row.length}
    )
    assert bins_per_source == {"copy": 5, "nameless": 2, "other": 1}


def test_packed_sequences_query_on_sample_corpus(spark, corpus_dir, corpus):
    packed = queries.packed_sequences(spark, corpus_dir).collect()
    packed_lengths = Counter()
    for row in packed:
        packed_lengths[row.doc_id] += row.length
    assert packed_lengths == {
        doc_id: len(split_words(row["text"])) for doc_id, row in corpus.items()
    }
    assert (
        packed_lengths.total()
        / (2048 * len(validate_bins(packed, queries.PACKING_CONFIG)))
        > 0.9
    )
    component_ids = {
        row.doc_id: row.component_id
        for row in queries.near_duplicates(spark, corpus_dir).collect()
    }
    assert set(
        Counter(
            (row.bin_id, component_ids[row.doc_id]) for row in packed if row.length
        ).values()
    ) == {1}
