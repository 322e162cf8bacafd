"""Filter URLs with a curated allow/block list, falling back to association rules mined from labels.

A frequent token that meets the confidence threshold on its own becomes a rule. A URL's remaining
frequent tokens form its basket. FP-growth finds the frequent itemsets in the baskets of blocked URLs.
Because it enumerates itemsets of every size, those in long baskets are mined level-wise instead, one
token at a time. Each itemset is counted over all labelled URLs and kept if it meets the confidence
threshold and no shorter rule subsumes it.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from rollbook.llm.frames import unique_column_name, store
from rollbook.plans.joins import lookup
from rollbook.plans.scratch import scratch_scope

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for paths starting with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MinedRule:
    """A block rule for URLs containing all ``tokens``.

    ``support`` is the count and ``confidence`` the fraction of matching labelled URLs that were blocked.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds and size limits for rule mining.

    A rule must reach ``min_confidence``, match at least ``min_count`` blocked URLs and a ``min_support``
    fraction of them, and have at most ``rule_tokens`` tokens. ``basket_tokens`` is the maximum basket
    size passed to FP-growth and does not affect which rules are found.
    """

    min_support: float = 0.005
    min_count: int = 10
    min_confidence: float = 0.9
    rule_tokens: int = 3
    basket_tokens: int = 12


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed by component: ``host:shop``, ``path:en``, ``query:ref``."""

    def tokenize(component: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def match_listed_rule(url: Column | str, rules: Sequence[ListedRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    host_and_path = concat(url_host(url), url_path(url))
    matches = (
        when(
            host_and_path.rlike(
                rf"\A([^/]*\.)?{re.escape(rule.host)}(?![^/]){re.escape(rule.path)}"
            ),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def filter_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    mined_rules: Sequence[MinedRule] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns based on each row's ``url``.

    ``rule`` is the listed rule that determines the verdict. If none matches, a URL is blocked when it
    contains all tokens of a mined rule; ``mined_rule`` holds the first such rule. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Rows are evaluated independently,
    regardless of length.
    """
    rule_col = unique_column_name(pages, "listed")
    mined_rule = _TokenIndex([rule.tokens for rule in mined_rules]).first_match(
        url_tokens("url")
    )
    annotated = pages.withColumns(
        {
            "host": url_host("url"),
            "path": url_path("url"),
            rule_col: match_listed_rule("url", listed_rules),
            "mined_rule": mined_rule,
        }
    )
    verdict = coalesce(
        f"{rule_col}.verdict", when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    )
    return annotated.withColumns(
        {"rule": col(f"{rule_col}.name"), "verdict": verdict}
    ).drop(rule_col)


def mine_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> list[MinedRule]:
    """Mine block rules from the ``url`` and boolean ``blocked`` columns, sorted by descending confidence.

    Rows with a null label are ignored, and duplicate rows are counted separately. Returns no rules if
    there are too few blocked rows. Ties are broken by support and then by tokens.
    """
    with scratch_scope(labelled.sparkSession):
        examples = store(
            labelled.where(isnotnull("blocked")).select(
                url_tokens("url").alias("tokens"), "blocked"
            )
        )
        blocked_count = examples.where("blocked").count()
        min_count = max(config.min_count, config.min_support * blocked_count, 1)
        if blocked_count < min_count:
            return []
        frequent_tokens = store(
            _compute_item_stats(
                examples.select(explode("tokens").alias("item"), "blocked"), min_count
            )
        )
        rules = set(
            _collect_confident_rules(
                frequent_tokens.withColumn("item", array("item")), config
            )
        )
        low_confidence_tokens = frequent_tokens.where(
            col("confidence") < config.min_confidence
        )
        baskets = store(_build_baskets(examples, low_confidence_tokens, config))
        rules.update(_mine_short_baskets(baskets, min_count, config))
        rules.update(
            _mine_long_baskets(baskets, low_confidence_tokens, min_count, config)
        )
    rule_itemsets = {rule.tokens for rule in rules}
    minimal_rules = (
        rule
        for rule in rules
        if not any(
            subset in rule_itemsets
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
    )
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def _compute_item_stats(items: DataFrame, min_count: float) -> DataFrame:
    return _filter_by_support(items.groupBy("item").agg(*_label_counts()), min_count)


def _label_counts() -> tuple[Column, Column]:
    return count_if("blocked").alias("support"), count_if(~col("blocked")).alias(
        "allowed"
    )


def _filter_by_support(counts: DataFrame, min_count: float) -> DataFrame:
    return counts.where(col("support") >= min_count).withColumn(
        "confidence", expr("support / (support + allowed)")
    )


def _collect_confident_rules(
    stats: DataFrame, config: RuleMiningConfig
) -> list[MinedRule]:
    confident_rows = stats.where(col("confidence") >= config.min_confidence).collect()
    return [
        MinedRule(tuple(row.item), row.support, row.confidence)
        for row in confident_rows
    ]


def _build_baskets(
    examples: DataFrame, low_confidence_tokens: DataFrame, config: RuleMiningConfig
) -> DataFrame:
    """Build a basket of sorted ``items`` for each URL with at least two low-confidence tokens.

    ``long`` flags the blocked baskets that are too large for FP-growth.
    """
    examples_with_id = examples.withColumn("example", monotonically_increasing_id())
    tokens = examples_with_id.select(
        "example", "blocked", explode("tokens").alias("item")
    )
    items = lookup(tokens, low_confidence_tokens.select("item"), "item", "left_semi")
    baskets = items.groupBy("example", "blocked").agg(
        sort_array(collect_list("item")).alias("items")
    )
    is_long = col("blocked") & (F.size("items") > config.basket_tokens)
    return baskets.where(F.size("items") > 1).withColumn("long", is_long)


def _mine_short_baskets(
    baskets: DataFrame, min_count: float, config: RuleMiningConfig
) -> list[MinedRule]:
    """Use FP-growth to find the high-confidence itemsets that are frequent in the short baskets alone.

    The candidate count is bounded by the number of itemsets in one short basket divided by ``min_support``.
    """
    short_baskets = baskets.where("blocked AND NOT long")
    basket_count = short_baskets.count()
    if basket_count < min_count:
        return []
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count)
        .fit(short_baskets)
        .freqItemsets
    )
    eligible_itemsets = itemsets.where(
        F.size("items").between(2, config.rule_tokens) & (col("freq") >= min_count)
    )
    candidates = sorted(
        tuple(sorted(row["items"])) for row in eligible_itemsets.collect()
    )
    matches = baskets.select(
        explode(_TokenIndex(candidates).matches(col("items"))).alias("item"), "blocked"
    )
    confident_rows = (
        _compute_item_stats(matches, min_count)
        .where(col("confidence") >= config.min_confidence)
        .collect()
    )
    return [
        MinedRule(candidates[row.item], row.support, row.confidence)
        for row in confident_rows
    ]


def _mine_long_baskets(
    baskets: DataFrame, tokens: DataFrame, min_count: float, config: RuleMiningConfig
) -> Iterator[MinedRule]:
    """Yield the minimal high-confidence itemsets found in long baskets, counted level-wise over all baskets."""
    if baskets.where("long").isEmpty():
        return
    distinct_baskets = baskets.groupBy("items").agg(
        *_label_counts(), F.max("long").alias("long")
    )
    baskets_with_id = store(
        distinct_baskets.withColumn("basket", monotonically_increasing_id())
    )
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    prefixes = baskets_with_id.repartition(num_partitions, "basket").withColumn(
        "stem", array().cast("array<string>")
    )
    low_confidence = tokens.withColumn("item", array("item"))
    aggs = (
        F.sum("support").alias("support"),
        F.sum("allowed").alias("allowed"),
        F.max("long").alias("long"),
    )
    for size in range(2, config.rule_tokens + 1):
        candidates = _extend_with_item_pairs(prefixes)
        stats = store(
            _prune_redundant_itemsets(
                _filter_by_support(
                    candidates.groupBy("item").agg(*aggs).where("long"), min_count
                ),
                low_confidence,
            )
        )
        yield from _collect_confident_rules(stats, config)
        low_confidence = stats.where(col("confidence") < config.min_confidence)
        if low_confidence.isEmpty():
            return
        prefixes = (
            lookup(candidates, low_confidence.select("item"), "item", "left_semi")
            .groupBy(
                "basket",
                "support",
                "allowed",
                "long",
                F.slice("item", 1, size - 1).alias("stem"),
            )
            .agg(sort_array(collect_list(element_at("item", size))).alias("items"))
        )


def _extend_with_item_pairs(prefixes: DataFrame) -> DataFrame:
    """Generate candidate itemsets (``item``) by appending each pair of sorted ``items`` to the prefix in ``stem``."""
    first_items = prefixes.select("*", posexplode("items").alias("place", "first"))
    pairs = first_items.withColumn(
        "second", explode(F.slice("items", col("place") + 2, F.size("items")))
    )
    itemset = concat("stem", array("first", "second"))
    return pairs.select("basket", "support", "allowed", "long", itemset.alias("item"))


def _prune_redundant_itemsets(stats: DataFrame, low_confidence: DataFrame) -> DataFrame:
    """Keep the itemsets whose immediate subsets are all in ``low_confidence`` and match more allowed URLs.

    A token that excludes no allowed URL cannot raise the confidence of this itemset or any superset, so a
    shorter rule would subsume it. Tokens that always co-occur are therefore never extended beyond pairs.
    """
    subsets = stats.withColumn(
        "part", explode(transform("item", lambda token: array_remove("item", token)))
    )
    with_subset_stats = lookup(
        subsets,
        low_confidence.selectExpr("item AS part", "allowed AS part_allowed"),
        "part",
        "inner",
    )
    subset_counts = (
        with_subset_stats.where("allowed < part_allowed").groupBy(stats.columns).count()
    )
    return subset_counts.where(col("count") == F.size("item")).drop("count")


class _TokenIndex:
    """An inverted index from each token to the itemsets that contain it."""

    def __init__(self, itemsets: Sequence[tuple[str, ...]]):
        self._indexed = list(itemsets)
        self._postings: dict[str, list[int]] = {}
        for index, tokens in enumerate(itemsets):
            for token in tokens:
                self._postings.setdefault(token, []).append(index)

    def _contained_in(self, tokens: list[str]) -> list[int]:
        hits = Counter(
            chain.from_iterable(self._postings.get(token, ()) for token in tokens)
        )
        return [
            index for index, count in hits.items() if count == len(self._indexed[index])
        ]

    def matches(self, tokens: Column) -> Column:
        """Return the indices of all itemsets contained in ``tokens``, which must be distinct."""

        @arrow_udf("array<int>")
        def matching_rules(token_lists: pa.Array) -> pa.Array:
            return pa.array(
                [self._contained_in(tokens) for tokens in token_lists.to_pylist()],
                pa.list_(pa.int32()),
            )

        return matching_rules(tokens)

    def first_match(self, tokens: Column) -> Column:
        """Return the first itemset contained in ``tokens``, or null. The tokens must be distinct."""

        @arrow_udf("array<string>")
        def first_rule(token_lists: pa.Array) -> pa.Array:
            hits_per_row = map(self._contained_in, token_lists.to_pylist())
            return pa.array(
                [self._indexed[min(hits)] if hits else None for hits in hits_per_row],
                pa.list_(pa.string()),
            )

        return first_rule(tokens)
