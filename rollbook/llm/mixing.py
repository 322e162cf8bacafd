"""Mix sources to target weights using whole documents, solving a subset sum to meet each source's budget.

Each source is first repeated for as many full epochs as fit its target. To fill the remainder, its
documents are counted by exact size, ``subset_sum`` uses that histogram to decide how many of each
size to sample, and a seeded ordering selects them. A source with n tokens has at most sqrt(2n)
distinct sizes, so its histogram fits in a single task however large the source is.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rollbook.llm.frames import (
    document_key,
    store,
    materialize_result,
    take,
    word_count,
)
from rollbook.llm.subset_sum import sample_to_budget
from rollbook.plans.joins import lookup
from rollbook.plans.ordering import Queues


@dataclass(frozen=True)
class MixConfig:
    """Settings that split a budget of ``share`` times the corpus size across sources in proportion to ``weight``.

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``sqrt("source_size")``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight. Sources with a null or non-positive weight get no budget.
    """

    weight: Column
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Build a weight expression from a source-to-weight mapping. Unlisted sources get 0."""
    return coalesce(
        *(
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ),
        lit(0)
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit(list(weights)), source_index % len(weights))


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` in the mix.

    ``size`` defaults to the word count, and null sizes count as 0. A null source is treated as its own
    source. Duplicate rows and rows with a null id each count as a document. Documents of size 0 are
    only included in full epochs of their source. Ties on size are broken by a seeded hash, so the mix
    is deterministic for a given input and config. Empty input yields an empty result.
    """
    return _build_mix_plan(docs, config, size).select(
        "key.doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as many times as ``plan_mix`` specifies."""
    copies_df = _build_mix_plan(docs, config, size).groupBy("key").agg(F.sum("copies"))
    return take(docs, document_key("source", "text"), copies_df)


def _build_mix_plan(
    docs: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))

    def build() -> DataFrame:
        # Wrap the source in a struct to make the join key null-safe.
        group_key = struct(col("source").cast("string").alias("source"))
        sizes_df = store(
            docs.select(
                document_key("source", "text").alias("key"),
                group_key.alias("group"),
                size.alias("size"),
            )
        )
        counts_df = store(sizes_df.groupBy("group", "size").count())
        targets_df = store(_compute_source_targets(counts_df, config))

        hashed_df = sizes_df.withColumn("seq", xxhash64(lit(config.seed), "key"))
        ranked_df = Queues.measure(
            hashed_df, struct("group", "size"), "key"
        ).count_earlier(hashed_df, "place")
        joined_df = lookup(
            lookup(
                ranked_df,
                _compute_sample_quotas(counts_df, targets_df, config.seed),
                ["group", "size"],
            ),
            targets_df,
            "group",
        )
        copies = col("epochs") + when(col("place") < col("quota"), 1).otherwise(0)
        return joined_df.select(
            "key", "group", "size", "source_size", "target", copies.alias("copies")
        )

    return materialize_result(docs.sparkSession, build)


def _compute_source_targets(counts_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and remainder (``rest``). The windows see only one row per source."""
    sources_df = counts_df.groupBy("group").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    weighted_df = sources_df.select("*", "group.source").withColumn(
        "weight", greatest(config.weight, lit(0.0))
    )
    weight = col("weight")
    cap = col("source_size") * config.max_epochs
    cap_per_weight = try_divide(cap, weight)
    # Water-filling: each row's candidate level assumes that the preceding sources are capped and the others split the remaining budget.
    # No candidate exceeds the true allocation per unit of weight and one equals it, so take the maximum.
    budget = F.sum("source_size").over(Window.partitionBy()) * config.share
    capped_total = (
        F.sum(cap).over(Window.orderBy(cap_per_weight.asc_nulls_last(), "source")) - cap
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(cap_per_weight.desc_nulls_first(), desc("source"))
    )
    levels_df = weighted_df.withColumn(
        "level", try_divide(budget - capped_total, uncapped_weight)
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return (
        levels_df.select(
            "group", "source_size", least(cap, level * weight).alias("target")
        )
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn(
            "rest",
            F.round(col("target") - col("epochs") * col("source_size")).cast("long"),
        )
    )


def _compute_sample_quotas(
    counts_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute how many documents of each source and size get one extra copy beyond the full epochs."""

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        quotas = sample_to_budget(
            histogram["size"].to_numpy(),
            histogram["count"].to_numpy(),
            histogram["rest"][0].as_py(),
            seed,
        )
        return histogram.select(["group", "size"]).append_column(
            "quota", pa.array(quotas)
        )

    remaining_budgets_df = targets_df.where("rest > 0").select("group", "rest")
    histograms = lookup(
        counts_df.where("size > 0"), remaining_budgets_df, "group", "inner"
    ).groupBy("group")
    return histograms.applyInArrow(
        compute_quotas, "group struct<source: string>, size long, quota long"
    )
