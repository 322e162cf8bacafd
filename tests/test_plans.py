"""Test the distributed primitives against plain Python reference implementations."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from rollbook.functions.rules import ROW
from rollbook.plans.graphs import connected_components
from rollbook.plans.iteration import iterate_until
from rollbook.plans.joins import with_membership_flag, lookup
from rollbook.plans.ledger import Ledger, Posting
from rollbook.plans.ordering import DEFAULT_GROUP_LIMIT, Queues, as_of_join
from rollbook.plans.scratch import materialize, new_scratch_path, scratch_scope
from rollbook.plans.sieve import Sieve
from tests.support import assert_same_rows, collect_column, create_df

PARAMETRIZE_GROUP_LIMITS = pytest.mark.parametrize(
    "limit", [DEFAULT_GROUP_LIMIT, 300], ids=["whole", "split"]
)


@pytest.fixture(scope="module")
def payments():
    """Return skewed rows: half share one hot key, some have a null key, and ``seq`` has extreme outliers."""
    rng = random.Random(7)
    seqs = sorted({*rng.sample(range(-500, 5000), 2000), 2**60, 2**60 + 1})
    keys = ["hot"] * 40 + [None] * 4 + [f"key{n}" for n in range(36)]
    return [
        {"seq": seq, "key": rng.choice(keys), "amount": rng.randrange(1, 400)}
        for seq in seqs
    ]


@PARAMETRIZE_GROUP_LIMITS
def test_running_sum_matches_reference(spark, group_limit, payments, limit):
    group_limit(limit)
    totals, expected = Counter(), []
    for row in payments:
        expected.append(totals[row["key"]] if row["key"] else 0)
        totals[row["key"]] += row["amount"]

    df = create_df(spark, payments)
    queues = Queues.measure(df, ROW.key)

    assert queues.crowded == (limit < DEFAULT_GROUP_LIMIT)
    assert (
        collect_column(queues.sum_earlier(df, "total", ROW.amount), "total") == expected
    )


@PARAMETRIZE_GROUP_LIMITS
def test_as_of_join_matches_latest_strictly_earlier_event(
    spark, group_limit, payments, limit
):
    group_limit(limit)
    events = [
        {"seq": row["seq"], "key": row["key"], "value": row["amount"]}
        for row in payments[::290]
        if row["key"]
    ]
    expected = [
        next(
            (
                e["value"]
                for e in reversed(events)
                if e["key"] == row["key"] and e["seq"] < row["seq"]
            ),
            None,
        )
        for row in payments
    ]

    joined_df = as_of_join(
        create_df(spark, payments), "found", ROW.key, create_df(spark, events)
    )

    assert collect_column(joined_df, "found") == expected


@pytest.mark.parametrize(
    "limit", [DEFAULT_GROUP_LIMIT, 300, 20], ids=["whole", "few pages", "many pages"]
)
def test_ledger_leaves_balance_unchanged_for_rejected_requests(
    spark, group_limit, payments, limit
):
    group_limit(limit)
    budget, spent, expected = 3000, Counter(), []
    for row in payments:
        expected.append(spent[row["key"]])
        if row["key"] and spent[row["key"]] + row["amount"] <= budget:
            spent[row["key"]] += row["amount"]

    ledger = Ledger(
        lit(0).cast("bigint"),
        lambda payment: payment.spent + payment.amount <= budget,
        Posting(
            "spent",
            ROW.key,
            lambda balance, _: balance,
            lambda balance, payment: balance + payment.amount,
        ),
    )

    assert (
        collect_column(ledger.replay(create_df(spark, payments)), "spent") == expected
    )


def test_connected_components_handles_chain_star_cycle_and_self_loop(spark):
    chain = random.Random(3).sample(range(1000, 2000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    groups = defaultdict(set)
    for a, b in edges:
        merged = groups[a] | groups[b] | {a, b}
        groups.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_df(spark, [{"a": a, "b": b} for a, b in edges])
    )

    assert_same_rows(
        components_df,
        [{"node": node, "component": min(group)} for node, group in groups.items()],
    )


def test_lookup_allows_aqe_skew_join_next_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, -1) AS key"
    )
    joined_df = (
        lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum(ROW.id * ROW["count"]))
    )

    assert len(joined_df.collect()) == 10_001
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_sieve_split_matches_all_keys_and_preserves_rows(spark):
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS own", "int(-id) AS other")
    sieve = Sieve.of(spark.range(-200, 100), when(~ROW.id.between(-150, 0), ROW.id))
    matched, unmatched = (
        [row.id for row in part.collect()]
        for part in sieve.split(df, ROW.own, ROW.other)
    )
    assert sorted(matched) == [*range(1, 100), *range(151, 201)]
    assert sorted(matched + unmatched) == list(range(5000))


def test_small_groups_add_no_split_points(spark, group_limit):
    group_limit(10)
    df = spark.range(1000).selectExpr("id AS seq", "greatest(id, 29) AS key")
    queues = Queues.measure(df, ROW.key)
    assert len(queues.cuts) == 2
    assert collect_column(queues.count_earlier(df, "ahead"), "ahead") == [
        *range(30),
        *[0] * 970,
    ]


def test_membership_flag_does_not_duplicate_rows_or_match_null(spark):
    df = create_df(
        spark, [{"seq": 1, "key": "a"}, {"seq": 2, "key": None}, {"seq": 3, "key": "A"}]
    )
    lookup_df = create_df(spark, [{"key": "a"}, {"key": "a"}, {"key": None}])

    assert collect_column(
        with_membership_flag(df, "found", ROW.key, lookup_df), "found"
    ) == [True, False, False]


def test_only_last_iteration_is_retained_and_scratch_scope_deletes_only_its_own_tables(
    spark,
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_df = materialize(spark.range(3))
    existing_dirs = set(os.listdir(checkpoint_dir))

    with scratch_scope(spark):
        result = iterate_until(
            outer_df,
            lambda df: df.selectExpr("id + 1 AS id"),
            lambda df: df.where("id < 4").isEmpty(),
        )
        assert_same_rows(result, [{"id": 4}, {"id": 5}, {"id": 6}])
        assert len(set(os.listdir(checkpoint_dir)) - existing_dirs) == 1

    assert set(os.listdir(checkpoint_dir)) == existing_dirs
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark)
