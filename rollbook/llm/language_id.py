"""Language identification with a byte-level convolutional network trained on the corpus's own labels.

Each text is lowercased and split into overlapping fixed-length windows. Every window is classified,
and the probabilities are averaged, weighted by the number of letter bytes in each window.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from rollbook.llm.arrays import slice_by_budget, get_bytes_and_offsets, split_segments
from rollbook.llm.byte_cnn import ByteCNN
from rollbook.llm.frames import unique_column_name

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 1024
_TRAINING_BATCH, _SCORING_BATCH = 96, 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample size: at most ``max_excerpts`` excerpts of 1,024 characters.

    Each language gets an equal share of the sample, which is the only text collected to the Spark driver.
    """

    max_excerpts: int = 8000
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its class labels, ``languages``."""

    languages: list[str]
    network: ByteCNN
    window_bytes: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` of the full text and its probability as ``score``.

        Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` with
        score 0, as do all texts if the model was trained on no languages.
        """

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = slice_by_budget(np.diff(get_bytes_and_offsets(texts)[1]), 1 << 22)
            votes = np.vstack([self._votes(texts[chunk]) for chunk in chunks])
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                votes.argmax(axis=1)
            )
            scores = votes.max(axis=1) / np.maximum(
                votes.sum(axis=1), np.finfo(float).tiny
            )
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang", "score"]
            )

        return predict_language(make_valid_utf8(text))

    def _votes(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted sum of window probabilities per text and language. Column 0, for ``und``, is all zeros."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        is_scorable = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
            False
        ).to_numpy(False) & bool(self.languages)
        overlap = max(map(len, self.network.banks)) - 1
        window_rows, window_offsets, _ = split_segments(
            np.diff(offsets) * is_scorable, self.window_bytes - overlap
        )
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(window_rows), _SCORING_BATCH):
            rows = window_rows[batch_start : batch_start + _SCORING_BATCH]
            starts = (
                offsets[rows]
                + window_offsets[batch_start : batch_start + _SCORING_BATCH]
            )
            windows = _extract_windows(
                data, starts, offsets[rows + 1], self.window_bytes
            )
            letter_counts = (
                (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80)
            ).sum(axis=1, keepdims=True)
            np.add.at(
                votes[:, 1:], rows, self.network.probabilities(windows) * letter_counts
            )
        return votes


def train_identifier(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns. Training is deterministic.

    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    sample = _sample_excerpts(labelled_df, config)
    languages, first_indices, counts = np.unique(
        sample["lang"].to_pylist(), return_index=True, return_counts=True
    )
    data, offsets = get_bytes_and_offsets(
        pc.utf8_lower(sample["excerpt"].combine_chunks())
    )
    rng = np.random.default_rng(config.seed)
    window_bytes = config.window_bytes

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH)
        rows = first_indices[labels] + rng.integers(counts[labels])
        # Randomly truncate windows so the model also trains on inputs like short texts and the ends of long ones.
        lengths = np.minimum(
            np.geomspace(8, 2 * window_bytes, _TRAINING_BATCH).astype(int), window_bytes
        )
        starts = rng.integers(
            offsets[rows],
            np.maximum(offsets[rows + 1] - lengths, offsets[rows]),
            endpoint=True,
        )
        return (
            _extract_windows(
                data,
                starts,
                np.minimum(starts + lengths, offsets[rows + 1]),
                window_bytes,
            ),
            labels,
        )

    network = ByteCNN.untrained(config.widths, config.filters, len(languages), rng)
    network.train(sample_batch, config.steps if len(languages) else 0)
    return LanguageIdentifier(languages.tolist(), network, window_bytes)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns based only on ``text``; see ``LanguageIdentifier.predict``."""
    prediction_col = unique_column_name(docs, "language")
    predicted_df = docs.withColumn(prediction_col, identifier.predict("text"))
    return predicted_df.withColumns(
        {
            "lang_pred": col(prediction_col)["lang"],
            "score": col(prediction_col)["score"],
        }
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (default: all trained languages) with at least ``min_score``.

    Texts without letters are always dropped. If the identifier has no languages, all other rows are kept.
    """
    if not identifier.languages:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    prediction = identifier.predict("text")
    allowed_languages = identifier.languages if languages is None else list(languages)
    return docs.where(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _sample_excerpts(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect a stratified training sample, sorted by language. Texts are downsampled by hash before being shuffled."""
    sample_hash = pmod(xxhash64(lit(config.seed), "text"), 1 << 40)
    texts_df = labelled_df.select(
        col("lang").cast("string"), "text", sample_hash.alias("draw")
    ).dropna()
    distinct_counts_df = texts_df.groupBy("lang").agg(approx_count_distinct("draw"))
    counts_by_lang = dict(distinct_counts_df.limit(config.max_excerpts + 1).collect())
    if len(counts_by_lang) > config.max_excerpts:
        raise ValueError(
            f"lang has more values than the {config.max_excerpts} excerpts of the sample"
        )
    quota = config.max_excerpts // max(len(counts_by_lang), 1)

    cutoffs = lit(
        [2.0 * quota / count * (1 << 40) for count in counts_by_lang.values()]
    ).cast("array<double>")
    cutoff = map_from_arrays(lit(list(counts_by_lang)).cast("array<string>"), cutoffs)[
        col("lang")
    ]
    start = (
        pmod("draw", greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1).cast("int")
        + 1
    )
    excerpt = make_valid_utf8(substring("text", start, _EXCERPT_CHARS)).alias("excerpt")
    sampled_df = (
        texts_df.where(col("draw") < cutoff).select("lang", "draw", excerpt).distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    ranked_df = sampled_df.where(col("excerpt").rlike(_LETTER_PATTERN)).withColumn(
        "place", rank
    )
    return (
        ranked_df.where(col("place") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return one row of ``window_bytes`` bytes per start offset, padded with spaces from its end offset onward."""
    positions = starts[:, None] + np.arange(window_bytes)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.uint8(ord(" "))
    )
