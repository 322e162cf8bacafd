import math
import os
import random
from itertools import zip_longest

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm import knn, queries
from rollbook.llm.knn import top_k
from tests.llm.corpora import sort_rows


def create_vectors_df(spark, rows, element_type="long"):
    ddl = f"vec_id long, embedding array<{element_type}>, cell string, score string"
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], ddl
    ).coalesce(2)


def scan(query_rows, data, k, metric="inner_product"):
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
        )

    neighbors = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(neighbors)


def generate_clustered_vectors(count):
    """Generate tight clusters with different norms, where a third of the rows share the same vector."""
    rng = random.Random(3)
    centroids = [[1000, 0, 0], [-900, 0, 0], [0, 950, 0], [0, -1000, 0], [0, 0, 980]]
    points = [
        (
            [x + rng.randint(-6, 6) for x in rng.choice(centroids)]
            if n % 3
            else centroids[0]
        )
        for n in range(count)
    ]
    return list(enumerate(points))


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_and_prunes_distant_cells(spark, monkeypatch, metric):
    captured_routes = []
    original_routes_fn = knn._routes
    monkeypatch.setattr(
        knn,
        "_routes",
        lambda *args: captured_routes.extend(original_routes_fn(*args))
        or captured_routes,
    )
    data = generate_clustered_vectors(400)
    query_rows = data[::4]
    result_df = top_k(
        create_vectors_df(spark, query_rows),
        create_vectors_df(spark, data),
        4,
        metric,
        pivots=30,
        block_rows=12,
    )
    assert sort_rows(result_df.collect()) == scan(query_rows, data, 4, metric)
    cells, groups, blocks, slices = (
        set(values) for values in list(zip(*captured_routes))[:4]
    )
    assert len(captured_routes) < len(cells) * len(groups) / 2
    assert max(blocks) > 1 and max(slices) > 1


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [1.0, 2.0]),
        (5, [-3.0]),
        (6, [0.5, 0.5, 8.0]),
    ]
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (5, [7.0])], "double"
    )
    assert sort_rows(top_k(vectors_df, vectors_df, 10).collect()) == scan(
        valid_rows, valid_rows, 10
    )


def test_large_integers_are_scored_exactly(spark):
    data = [(vec_id, [2**31 + vec_id % 3, vec_id]) for vec_id in range(8)]
    assert sort_rows(
        top_k(
            create_vectors_df(spark, data[:2]), create_vectors_df(spark, data), 3
        ).collect()
    ) == scan(data[:2], data, 3)


@pytest.mark.parametrize("asking, data", [([], [(1, [1])]), ([(1, [1])], [])])
def test_returns_no_rows_when_either_input_is_empty(spark, asking, data):
    assert (
        top_k(
            create_vectors_df(spark, asking), create_vectors_df(spark, data), 3
        ).collect()
        == []
    )


def test_nearest_vectors_query_on_sample_data(spark, corpus_dir):
    rows = pq.read_table(os.path.join(corpus_dir, "embeddings.parquet")).to_pylist()
    data = [
        (row["vec_id"], np.floor(256 * np.array(row["embedding"])).astype(int).tolist())
        for row in rows
    ]
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(result_df.collect()) == scan(
        [row for row in data if row[0] % 50 == 0], data, 5
    )
