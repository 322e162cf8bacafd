import zlib

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.byte_cnn import ByteCNN
from rollbook.llm.language_id import (
    TrainingConfig,
    _sample_excerpts,
    identify_languages,
    filter_by_language,
    train_identifier,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    sort_rows,
    documents,
    generate_text,
)

FAST_TRAINING = TrainingConfig(steps=60)
TRAINING_ROWS = [
    (n, generate_text(n, 50, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 20, 100)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS), FAST_TRAINING
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    *filter_banks, weights, bias = (
        param.astype(float) for param in ByteCNN.untrained((1, 3), 4, 3, rng).parameters
    )
    network = ByteCNN(filter_banks, weights, bias)
    windows = rng.integers(6, size=(5, 12)).astype(np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_unseen_documents_by_full_text_ignoring_labels(spark, identifier):
    rows = [
        (n, generate_text(n, 12, lang), "mislabelled", lang)
        for n, lang in enumerate(list(SYLLABLES) * 30, 1000)
    ]
    rows.append(
        (
            0,
            generate_text(1, 300, "ka") + " " + generate_text(2, 3000, "ol").upper(),
            None,
            "ol",
        )
    )
    predictions = identify_languages(documents(spark, rows), identifier).collect()
    assert [row.lang_pred for row in predictions] == [row[3] for row in rows]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_handles_edge_case_rows(spark, identifier):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    for row in identify_languages(docs_df, identifier).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ([row.lang] if row.lang else SYLLABLES)
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)
    filtered_df = filter_by_language(docs_df, identifier, ["ру"], min_score=0.9)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(row[:4] for row in filtered_df.collect()) == sort_rows(
        row for row in EDGE_CASE_ROWS if row[2] == "ру"
    )


def test_training_is_independent_of_partitioning_and_duplicates(spark, identifier):
    retrained = train_identifier(
        documents(
            spark, EDGE_CASE_ROWS + TRAINING_ROWS + TRAINING_ROWS[:1] * 50
        ).repartition(5),
        FAST_TRAINING,
    )
    assert all(
        map(np.array_equal, retrained.network.parameters, identifier.network.parameters)
    )


def test_training_sample_is_bounded_and_stratified_by_language(spark):
    sample = _sample_excerpts(
        documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS),
        TrainingConfig(max_excerpts=12),
    )
    assert len(sample) <= 12
    assert set(sample["lang"].to_pylist()) == set(SYLLABLES)
    assert max(map(len, sample["excerpt"].to_pylist())) <= 1024


def test_untrained_identifier_predicts_und_and_keeps_texts_with_letters(spark):
    untrained = train_identifier(documents(spark, []))
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert [
        row.lang_pred for row in identify_languages(docs_df, untrained).collect()
    ] == ["und", "und"]
    assert [row.doc_id for row in filter_by_language(docs_df, untrained).collect()] == [
        1
    ]
    assert identify_languages(documents(spark, []), untrained).collect() == []


def test_predicted_languages_query_on_sample_data(spark, corpus_dir, corpus):
    result_df = queries.predicted_languages(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    rows = result_df.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in corpus
    }
    assert (
        np.mean(
            [
                row.lang_pred == corpus[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.95
    )
