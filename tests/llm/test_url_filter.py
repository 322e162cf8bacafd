import os
import random
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from rollbook.llm import queries
from rollbook.llm.url_filter import MinedRule, RuleMiningConfig, filter_urls, mine_rules
from tests.llm.corpora import sort_rows

# Synthetic URLs, each with its expected host, path, rule and verdict under the default rule list.
CASES = [
    (
        "https://Shop.EXAMPLE.com/en/1?x=/es/#y",
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com?next=/en/", "example.com", "", None, "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://É.net/fr/a://b.com/\nc", "É.net", "/fr/a://b.com/\nc", "net/fr/", "block"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    (
        "http://net/es/" + "a/" * 50_000,
        "net",
        "/es/" + "a/" * 50_000,
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    return spark.createDataFrame(
        [(url, 1, 2, 3) for url in urls],
        "url string, host int, listed int, verdict int",
    )


def create_labelled_df(spark, rows):
    return spark.createDataFrame(
        [(*row, 0) for row in rows], "url string, blocked boolean, tokens int"
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = filter_urls(
        pages(spark, [case[0] for case in CASES]), queries.URL_RULES
    )
    assert sort_rows(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sort_rows(CASES)
    assert result_df.first().listed == 2


def test_mines_minimal_high_confidence_rules(spark):
    # Synthetic data: one host is always blocked, and two otherwise benign tokens are blocked in combination.
    url_parts = product(
        ["casino", "free", "news", "blog"], ["pills", "tips", "maps"], range(20)
    )
    rows = [
        (
            f"http://{host}.test/{path}/{number}",
            host == "casino" or (host, path) == ("free", "pills"),
        )
        for host, path, number in url_parts
    ]
    edge_case_rows = [
        (None, True),
        ("http://casino.test/", None),
        ("http://rare.test/", True),
    ]
    assert mine_rules(create_labelled_df(spark, rows + edge_case_rows)) == [
        MinedRule(("host:casino",), 60, 1.0),
        MinedRule(("host:free", "path:pills"), 20, 1.0),
    ]


def test_long_url_yields_one_rule_per_frequent_token(spark):
    url = "http://x.test/" + "/".join(f"part{n}" for n in range(200))
    rules = mine_rules(
        create_labelled_df(
            spark, [(url, True)] * 30 + [("http://x.test/", False)] * 30
        ),
        RuleMiningConfig(basket_tokens=5),
    )
    assert [(len(rule.tokens), rule.support, rule.confidence) for rule in rules] == [
        (1, 30, 1.0)
    ] * 200


def test_mines_multi_token_rule_despite_long_path_template(spark):
    # Synthetic data: individually, each template token is more predictive than the host or the last path token.
    template = "/".join(f"part{n}" for n in range(300))
    allowed_urls = [f"http://news.test/{template}"] * 10 + [
        "http://free.test/maps",
        "http://news.test/pills",
    ] * 40
    allowed_urls += [
        f"http://free.test/{template}/maps",
        f"http://news.test/{template}/pills",
    ] * 5
    rows = [(f"http://free.test/{template}/pills", True)] * 30 + [
        (url, False) for url in allowed_urls
    ]
    rules = mine_rules(create_labelled_df(spark, rows))
    assert rules == [MinedRule(("host:free", "path:pills"), 30, 1.0)]
    assert (
        filter_urls(pages(spark, ["http://free.org/pills"]), queries.URL_RULES, rules)
        .first()
        .verdict
        == "block"
    )


def brute_force_rules(paths, config):
    """Return the minimal rules meeting the support and confidence thresholds by counting every itemset in every path."""

    def iter_subsets(tokens, max_size):
        return (
            subset
            for size in range(1, max_size + 1)
            for subset in combinations(tokens, size)
        )

    occurrences, support = Counter(), Counter()
    for words, blocked in paths:
        for tokens in iter_subsets(
            sorted(f"path:{word}" for word in words), config.rule_tokens
        ):
            occurrences[tokens] += 1
            support[tokens] += blocked
    support_threshold = max(
        config.min_count, config.min_support * sum(blocked for _, blocked in paths)
    )
    candidates = {
        tokens
        for tokens, n in support.items()
        if n >= support_threshold and n / occurrences[tokens] >= config.min_confidence
    }
    minimal_itemsets = (
        tokens
        for tokens in candidates
        if candidates.isdisjoint(iter_subsets(tokens, len(tokens) - 1))
    )
    rules = (
        MinedRule(tokens, support[tokens], support[tokens] / occurrences[tokens])
        for tokens in minimal_itemsets
    )
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


@pytest.mark.parametrize(
    "mining",
    [RuleMiningConfig(), RuleMiningConfig(basket_tokens=1, rule_tokens=4)],
    ids=["mixed", "all long"],
)
def test_mined_rules_match_brute_force(spark, mining):
    # Synthetic paths of 2 to 20 words, labelled by known rules with some label noise.
    rng = random.Random(3)
    words = [f"w{n}" for n in range(26)]
    sampled_paths = [set(rng.sample(words, rng.randint(2, 20))) for _ in range(500)]
    paths = [
        (
            path,
            path >= {"w1", "w2"} or path >= {"w3", "w4", "w5"} or rng.random() < 0.03,
        )
        for path in sampled_paths
    ]
    paths += (
        paths[:50]
        + [({"spam", *words}, True), ({"x", "y"}, True), ({"x"}, False), ({"y"}, False)]
        * 10
    )
    expected = brute_force_rules(paths, mining)
    assert {len(rule.tokens) for rule in expected} == set(
        range(1, mining.rule_tokens + 1)
    )
    rows = [("file:///" + "/".join(sorted(path)), blocked) for path, blocked in paths]
    assert mine_rules(create_labelled_df(spark, rows), mining) == expected


def test_mined_rules_apply_only_when_no_listed_rule_matches(spark):
    urls = [
        "http://free.org/pills",
        "http://free.org/maps",
        "http://pills.org/free",
        "http://free.com/pills",
    ]
    mined_rules = [MinedRule(("host:free", "path:pills"), 20, 1.0)]
    rows = filter_urls(pages(spark, urls), queries.URL_RULES, mined_rules).collect()
    assert [row.verdict for row in rows] == ["block", "allow", "allow", "allow"]
    assert rows[0].mined_rule == ["host:free", "path:pills"]


def test_empty_input_returns_no_rules_or_verdicts(spark):
    assert mine_rules(create_labelled_df(spark, [])) == []
    assert mine_rules(create_labelled_df(spark, [(None, True)] * 20)) == []
    assert filter_urls(pages(spark, [])).collect() == []


def test_url_verdicts_query_on_sample_corpus(spark, corpus_dir):
    urls = {
        row["page_id"]: row["url"]
        for row in pq.read_table(os.path.join(corpus_dir, "pages.parquet")).to_pylist()
    }
    rows = queries.url_verdicts(spark, corpus_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        assert f"://{row.host}{row.path}" in urls[row.page_id].lower()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
