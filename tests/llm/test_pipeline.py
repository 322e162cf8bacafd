from collections import Counter

import pytest

import corpus_pipeline
from rollbook.llm.frames import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    split_words,
)


def collect_stage_results(spark, rows):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, None))
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 150, lang), lang, f"source{n % 4}")
        for n, lang in enumerate(list(SYLLABLES) * 10, 100)
    ]
    passage = " ".join(clean_rows[0][1].split()[20:80])
    unique_text = generate_text(999, 100).upper()
    duplicate_rows = [
        (200, clean_rows[3][1].upper(), "ka", "web"),
        (201, f"{unique_text}|{passage}", "ka", "web"),
    ]
    identified, deduplicated, stripped, mixed, packed = collect_stage_results(
        spark, EDGE_CASE_ROWS + clean_rows + duplicate_rows
    )

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    # Document 5 is not in any of the training languages, so it may be either kept or dropped.
    assert count_ids(EDGE_CASE_ROWS + clean_rows + duplicate_rows) - count_ids(
        identified
    ) - Counter([5]) == Counter([2, 3, 4, None, -(2**63)])
    assert count_ids(identified) - count_ids(deduplicated) == Counter([6, 7, 200])
    texts = {row.doc_id: row.text for row in stripped}
    assert texts[201] == f"{unique_text}|"
    assert all(texts[doc_id] == text for doc_id, text, *_ in clean_rows)
    assert all(row.n_chars == len(row.text) for row in stripped)
    assert set(mixed) <= set(stripped) and max(count_ids(mixed).values()) == 2
    assert sum(row.length for row in packed) == sum(
        len(split_words(row.text)) for row in mixed
    )
    assert max(Counter((row.bin_id, row.doc_id) for row in packed).values()) == 1


def test_all_stages_handle_empty_input(spark):
    assert collect_stage_results(spark, []) == [[]] * 5


def test_run_packs_sample_corpus_and_cleans_up_intermediate_checkpoints(
    spark, corpus_dir, corpus, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        packed = corpus_pipeline.run(spark, corpus_dir).collect()
    finally:
        spark.conf.set("spark.checkpoint.dir", original_checkpoint_dir)
    assert len(list(tmp_path.iterdir())) == 1
    assert {row.doc_id for row in packed} < set(corpus)
    total_words = sum(len(split_words(row["text"])) for row in corpus.values())
    assert sum(row.length for row in packed) == pytest.approx(
        1.3 * total_words, abs=0.2 * total_words
    )
