"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last return the columns of
``docs``. Empty input produces empty output, and extra columns are passed through.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollbook.llm.frames import read_table, materialize_result
from rollbook.llm.language_id import filter_by_language, train_identifier
from rollbook.llm.mixing import mix_sources
from rollbook.llm.packing import pack_texts
from rollbook.llm.queries import (
    SIMHASH_CONFIG,
    SUBSTRING_DEDUP_CONFIG,
    PACKING_CONFIG,
    default_mix_config,
)
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.substring_dedup import remove_duplicate_spans
from rollbook.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match one of the languages labelled in ``lang``, at a score threshold of 0.5.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are scored like
    any other. If no document has a label, all documents containing a letter are kept.
    """
    return filter_by_language(docs, train_identifier(docs), min_score=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate cluster.

    Identical rows count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a lower id, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Rows with null or empty text, or a null id, keep their text.
    """
    return remove_duplicate_spans(docs, SUBSTRING_DEDUP_CONFIG).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of words.

    Upsampled copies keep their id. Texts with no words are kept only when their source is included in full.
    """
    return mix_sources(docs, default_mix_config())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per chunk, with its text.

    Copies of a document go to different sequences. Long texts are split into chunks, and a text with
    no words gets a row but no sequence.
    """
    return pack_texts(docs, PACKING_CONFIG)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialized in the shared checkpoint directory and deleted once the
    next stage's output has been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
