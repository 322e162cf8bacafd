"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

``data_dir`` contains the ``documents``, ``embeddings``, ``pages`` and ``labels`` tables and is never modified.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from rollbook.llm.frames import read_table, utf8_bytes
from rollbook.llm.knn import is_valid_vector, top_k
from rollbook.llm.language_id import identify_languages, train_identifier
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.mixing import MixConfig, plan_mix, round_robin_weights
from rollbook.llm.packing import PackingConfig, pack_documents
from rollbook.llm.simhash import (
    SimHashConfig,
    label_near_duplicates,
    find_near_duplicate_groups,
)
from rollbook.llm.substring_dedup import SubstringDedupConfig, mark_duplicate_spans
from rollbook.llm.token_counts import token_count
from rollbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    filter_urls,
    match_listed_rule,
    mine_rules,
)

SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=2)
SUBSTRING_DEDUP_CONFIG = SubstringDedupConfig(min_bytes=50)
PACKING_CONFIG = PackingConfig(capacity=2048, max_sources=4)
URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def default_mix_config() -> MixConfig:
    """Return a mix config that targets 1.5 times the corpus size, with at most two epochs per document."""
    return MixConfig(round_robin_weights(5, 2, 1), share=1.5, max_epochs=2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SIMHASH_CONFIG
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th vector, with embeddings quantized to 1/256."""
    valid_vectors = read_table(spark, data_dir, "embeddings").where(
        is_valid_vector("embedding")
    )
    vectors = valid_vectors.withColumn(
        "embedding", transform("embedding", lambda x: floor(256 * x.cast("double")))
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, along with its source's target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), default_mix_config())
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and the SHA-256 of the remaining bytes."""
    marked = mark_duplicate_spans(
        read_table(spark, data_dir, "documents"), SUBSTRING_DEDUP_CONFIG
    )
    n_bytes = octet_length(utf8_bytes("text")).cast("long")
    return marked.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to mined rules.

    Rules are mined from the reviews in ``labels``, where a toxic or low-quality page counts as
    blocked. Pages without a review are labeled with their ``URL_RULES`` verdict.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    reviews = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS bad"
    )
    is_blocked = coalesce(
        "bad", match_listed_rule("url", URL_RULES)["verdict"] == BLOCK
    )
    mined_rules = mine_rules(
        pages.join(reviews, "page_id", "left").select(
            "url", is_blocked.alias("blocked")
        )
    )
    return filter_urls(pages, URL_RULES, mined_rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        array_join("mined_rule", " ").alias("mined_rule"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on all but the ``held_out`` 25% of documents."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    identifier = train_identifier(docs.where("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        octet_length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, all licenses it mentions, and its notices as JSON."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        array_join(sort_array(array_distinct("notices.license")), " AND ").alias(
            "licenses"
        ),
        size("notices").alias("n_notices"),
        to_json("notices").alias("notices"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, each with no near duplicates and at most four sources."""
    docs = label_near_duplicates(
        read_table(spark, data_dir, "documents"), "cluster", SIMHASH_CONFIG
    )
    return pack_documents(docs, PACKING_CONFIG, cluster=col("cluster"))
