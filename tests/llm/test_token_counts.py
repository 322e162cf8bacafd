import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from rollbook.llm import queries, token_counts
from rollbook.llm.arrays import slice_by_budget
from rollbook.llm.token_counts import token_count
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"   \n\t\r\u00a0\u0085\u2003\u3000\x1c\0",
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "\u0301",
    "中",
    "😀",
    "▁",
]
FRAGMENTS += ["<|endoftext|>", "<s>", "Σ"]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


def compute_reference_counts(path, texts):
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return [len(processor.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(str(path))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def collect_token_counts(spark, texts, path, **options):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(token_count("text", path, **options))
        .collect()
    ]


def test_slices_by_byte_budget_and_isolates_oversized_items():
    batches = slice_by_budget(np.array([4, 4, 3, 50, 0, 10]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_full_text_encoding(spark, tokenizer_dir, name):
    rng = random.Random(2)
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)
    ]
    path = tokenizer_dir / name
    assert collect_token_counts(
        spark, texts, path, batch_bytes=3000
    ) == compute_reference_counts(path, texts)


@pytest.mark.parametrize(
    ("name", "separator"), [*zip(TOKENIZER_FILES, "   "), (TOKENIZER_FILES[0], "\n")]
)
def test_long_text_is_tokenized_in_bounded_batches(
    tokenizer_dir, monkeypatch, name, separator
):
    path = tokenizer_dir / name
    encoder = token_counts._ENCODERS[path.suffix](path.read_bytes())
    counter = token_counts._TokenCounter(encoder, 1000)
    batch_sizes = []
    original_lengths = encoder.lengths
    monkeypatch.setattr(
        encoder,
        "lengths",
        lambda texts: batch_sizes.append(sum(map(len, texts)))
        or original_lengths(texts),
    )
    counter.count(pa.array([generate_text(1, 5000).replace(" ", separator)]))
    assert 0 < max(batch_sizes) <= 1000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_text_without_whitespace_is_split_only_where_token_count_is_preserved(
    tokenizer_dir, monkeypatch, name
):
    fragments = [fragment for fragment in FRAGMENTS if not fragment.isspace()] + [
        *"+,./:;、。，のカ"
    ]
    path = tokenizer_dir / name
    text = "".join(random.Random(4).choices(fragments, k=50_000))
    encoder = token_counts._ENCODERS[path.suffix](path.read_bytes())
    counter = token_counts._TokenCounter(encoder, 16)
    batch_sizes = []
    original_lengths = encoder.lengths
    monkeypatch.setattr(
        encoder,
        "lengths",
        lambda texts: batch_sizes.append(sum(map(len, texts)))
        or original_lengths(texts),
    )
    assert counter.count(pa.array([text])).tolist() == compute_reference_counts(
        path, [text]
    )
    assert (max(batch_sizes) < 1000) == (name == "byte_bpe_50k.json")


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    path = tmp_path / "phrases.json"
    Tokenizer(models.WordLevel({"?": 0, "a b": 1}, unk_token="?")).save(str(path))
    assert collect_token_counts(spark, ["a b", None], path) == [1, 0]


def test_empty_input_returns_no_counts(spark, tokenizer_dir):
    assert collect_token_counts(spark, [], tokenizer_dir / TOKENIZER_FILES[0]) == []


def test_token_counts_query_on_sample_corpus(spark, corpus_dir, corpus, tokenizer_dir):
    texts = [row["text"] for row in corpus.values()]
    counts = compute_reference_counts(tokenizer_dir / TOKENIZER_FILES[0], texts)
    result_df = queries.token_counts(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in zip(corpus, texts, counts)
    ]
    assert sorted(result_df.collect()) == expected
