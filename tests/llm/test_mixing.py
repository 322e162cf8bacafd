from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from rollbook.llm import queries
from rollbook.llm.mixing import MixConfig, mix_sources, weights_by_source, plan_mix
from rollbook.llm.subset_sum import sample_to_budget
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, split_words


def compute_reference_targets(sizes):
    """Compute the default mix config's targets by capping and redistributing until none exceeds its cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, target in targets.items()
            if target > 2 * sizes[name]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (capped | targets).items()}
        capped |= newly_capped


def totals(pairs):
    sums = Counter()
    for name, value in pairs:
        sums[name] += value
    return dict(sums)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_sampling_minimizes_budget_error(histogram, fraction):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    sampled_counts = sample_to_budget(lengths, counts, budget, seed=0)
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert ((sampled_counts >= 0) & (sampled_counts <= counts)).all()
    assert abs(lengths @ sampled_counts - budget) == min_error


def test_sampling_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 20_000, 3)
    counts = 10**12 // lengths**3 + 1
    budget = int(0.37 * (lengths @ counts))
    sampled_counts = sample_to_budget(lengths, counts, budget, seed=0)
    assert lengths @ sampled_counts == budget
    for mask in (lengths < 500, lengths > 10_000):
        assert sampled_counts[mask].sum() / counts[mask].sum() == pytest.approx(
            0.37, abs=0.03
        )


def test_splitting_skewed_groups_does_not_change_plan(spark, group_limit):
    docs = documents(
        spark,
        [
            (n, "a b c" if n % 3 else "a " * (n % 17), None, "xy"[n % 5 == 0])
            for n in range(600)
        ],
    )
    config = MixConfig(weights_by_source({"x": 1, "y": 1}), share=0.5, max_epochs=3)
    plan = plan_mix(docs, config).collect()
    sampled_sizes = totals((row.source, row.size * row.copies) for row in plan)
    assert all(abs(sampled_sizes[row.source] - row.target) <= 0.5 for row in plan)
    assert {(row.source, row.copies) for row in plan} == {
        ("x", 0),
        ("x", 1),
        ("y", 1),
        ("y", 2),
    }
    assert sort_rows(
        plan_mix(docs, MixConfig(config.weight, 0.5, 3, seed=1)).collect()
    ) != sort_rows(plan)
    group_limit(20)
    assert sort_rows(plan_mix(docs.repartition(5), config).collect()) == sort_rows(plan)


def test_mix_matches_plan_for_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(docs, queries.default_mix_config()).collect()
    expected_rows = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected_rows)
    targets = compute_reference_targets(totals(row[1:] for row in expected_rows))
    assert {row.source: row.target for row in plan} == pytest.approx(targets)

    mixed_df = mix_sources(docs, queries.default_mix_config())
    assert mixed_df.columns == docs.columns
    sampled_rows = [
        (row.doc_id, row.source, len(split_words(row.text)))
        for row in mixed_df.collect()
    ]
    assert sort_rows(sampled_rows) == sort_rows(
        row[:3] for row in plan for _ in range(row.copies)
    )


def test_unweighted_source_is_excluded_even_when_budget_is_unmet(spark):
    docs = documents(
        spark,
        [
            (1, "abcd", None, "kept"),
            (2, "abcdefgh", None, "unlisted"),
            (3, None, None, "blank"),
        ],
    )
    plan = plan_mix(
        docs,
        MixConfig(weights_by_source({"kept": 1, "blank": 1}), max_epochs=2),
        size=length("text"),
    )
    assert {row.source: (row.target, row.copies) for row in plan.collect()} == {
        "kept": (8.0, 2),
        "unlisted": (0.0, 0),
        "blank": (0.0, 0),
    }


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), queries.default_mix_config()).collect() == []


def test_source_mix_query_on_sample_corpus(spark, corpus_dir, corpus):
    result_df = queries.source_mix(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    rows = result_df.collect()
    sizes = totals(
        (row["source"], len(split_words(row["text"]))) for row in corpus.values()
    )
    targets = compute_reference_targets(sizes)
    sampled_sizes = totals((row.source, row.taken) for row in rows)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(row["text"])) for doc_id, row in corpus.items()
    }
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert sum(
        abs(sampled_sizes[name] - target) for name, target in targets.items()
    ) < 0.01 * sum(targets.values())
