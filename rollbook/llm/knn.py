"""Exact top-k nearest neighbor search using a Voronoi-partitioned join.

Queries and data are assigned to their nearest pivot. Per-cell statistics bound the search radius of
each group of query cells, and only the data rows within that radius are replicated to the group.
Groups are processed in blocks of bounded size, so a skewed cell is split like any large group.
The Spark driver collects only the pivots and ``k + 4`` numbers per cell, regardless of table size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    forall,
    hypot,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rollbook.llm.frames import store, materialize_result
from rollbook.llm.voronoi import (
    METRICS,
    EmbeddingSpace,
    as_matrix,
    pairwise_distances,
    group_cells,
    top_k_indices,
    compute_search_radii,
)

# Bounds the size of the broadcast routing table, which has at most one row per (cell, group) pair.
MAX_PIVOTS = 1024
_ROUTE_DDL = "cell long, group long, blocks long, slices long, member boolean, low double, high double"
# Maximum number of scores a task holds in memory at once.
_SCORES = 1 << 20


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    metric: str = "inner_product",
    pivots: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` data rows per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product, or the
    negated squared distance for "euclidean"; it is a long if both inputs hold integers. Ties are
    broken by the smaller id, and a query never matches its own id. Rows with a null id or an invalid
    vector are ignored. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are
    zero-padded. The result is empty if either input is empty.
    """
    if metric not in METRICS or k < 1 or not 1 <= pivots <= MAX_PIVOTS:
        raise ValueError(
            f"need a metric of {METRICS}, k >= 1 and 1 to {MAX_PIVOTS} pivots"
        )
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "long" if is_integral else "double"

    def build() -> DataFrame:
        candidates_df = _candidates(
            _prepare_vectors(queries, element_type),
            _prepare_vectors(data, element_type),
            k + 1,
            metric,
            pivots,
            block_rows,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked_df = candidates_df.where("query_id <> vec_id").select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.where(col("rank") <= k)

    return materialize_result(data.sparkSession, build)


def _prepare_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    valid_df = rows.where(isnotnull("vec_id") & is_valid_vector("embedding"))
    min_vector = F.min(col("embedding").cast(f"array<{element_type}>")).alias(
        "embedding"
    )
    return store(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(min_vector)
    )


def _candidates(
    queries: DataFrame,
    data: DataFrame,
    count: int,
    metric: str,
    pivots: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``count`` rows from every data slice routed to its group."""
    spark = data.sparkSession
    output_schema = f"query_id long, vec_id long, score {data.schema['embedding'].dataType.elementType.simpleString()}"
    sample = (
        data.orderBy(xxhash64("vec_id"))
        .limit(pivots)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(sample):
        return spark.createDataFrame([], output_schema)
    space = _build_embedding_space(queries.union(data), metric)
    pivot_vectors = np.unique(
        space.place(sample.combine_chunks(), as_queries=False), axis=0
    )
    queries = _assign_cells(queries, space, pivot_vectors, as_queries=True)
    data = _assign_cells(data, space, pivot_vectors, as_queries=False)
    routes = _routes(
        queries,
        data,
        pairwise_distances(pivot_vectors, pivot_vectors),
        count,
        block_rows,
    )
    routes = broadcast(spark.createDataFrame(routes, _ROUTE_DDL))

    def hash_bucket(num_buckets_col: str) -> Column:
        return pmod(xxhash64("vec_id", "group"), num_buckets_col)

    def explode_buckets(num_buckets_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(num_buckets_col) - 1))

    def group_by_bucket(rows: DataFrame, block_id: Column, slice_id: Column):
        bucketed_df = rows.select(
            "group",
            block_id.alias("block"),
            slice_id.alias("slice"),
            "vec_id",
            "embedding",
        )
        # Both sides derive from the routing table, so re-alias the columns to avoid ambiguous references.
        return bucketed_df.toDF(*bucketed_df.columns).groupBy("group", "block", "slice")

    def search_block(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return _search_cell_group(
            query_table, data_table.sort_by("vec_id"), space, count
        )

    grouped_queries = group_by_bucket(
        queries.join(routes, "cell").where("member"),
        hash_bucket("blocks"),
        explode_buckets("slices"),
    )
    routed_df = data.join(routes, "cell").where("depth BETWEEN low AND high")
    return grouped_queries.cogroup(
        group_by_bucket(routed_df, explode_buckets("blocks"), hash_bucket("slices"))
    ).applyInArrow(search_block, output_schema)


def _build_embedding_space(rows: DataFrame, metric: str) -> EmbeddingSpace:
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    max_dim, max_norm = rows.agg(F.max(F.size("embedding")), F.max(norm)).first()
    return EmbeddingSpace(metric, max(max_dim, 1), max_norm or 1.0)


def _assign_cells(
    rows: DataFrame, space: EmbeddingSpace, pivot_vectors: np.ndarray, as_queries: bool
) -> DataFrame:
    """Add each row's Voronoi ``cell`` and its ``depth``, the distance to that cell's pivot."""

    @arrow_udf("cell long, depth double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = pairwise_distances(space.place(vectors, as_queries), pivot_vectors)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "depth"]
        )

    return store(
        rows.withColumn("home", find_nearest_pivot("embedding")).select(
            "vec_id", "embedding", "home.*"
        )
    )


def _routes(
    queries: DataFrame, data: DataFrame, gaps: np.ndarray, count: int, block_rows: int
) -> list[tuple]:
    """Build the routing table: per (cell, group), the query membership flag and the depth range of data to search."""
    query_sizes, query_radii = _collect_cell_stats(queries)
    data_sizes, data_radii = _collect_cell_stats(data)
    depth_rank = row_number().over(Window.partitionBy("cell").orderBy("depth"))
    nearest_df = data.select("cell", "depth", depth_rank.alias("place")).where(
        col("place") <= count
    )
    search_radii = compute_search_radii(
        gaps,
        query_radii,
        dict(nearest_df.groupBy("cell").agg(collect_list("depth")).collect()),
        count,
    )

    routes = []
    for group, members in enumerate(group_cells(gaps, query_sizes, block_rows)):
        # A row's distance to a member's pivot is at least its depth and, by the triangle inequality,
        # at least the distance between the two pivots minus its depth.
        min_depths = np.min(
            [gaps[member] - search_radii[member] for member in members], axis=0
        )
        max_depth = float(max(search_radii[member] for member in members))
        candidate_cells = {
            cell
            for cell, radius in data_radii.items()
            if min_depths[cell] <= min(radius, max_depth)
        }
        num_blocks = math.ceil(sum(query_sizes[cell] for cell in members) / block_rows)
        num_slices = math.ceil(
            sum(data_sizes[cell] for cell in candidate_cells) / block_rows
        )
        for cell in candidate_cells.union(members):
            routes.append(
                (
                    cell,
                    group,
                    num_blocks,
                    num_slices,
                    cell in members,
                    float(min_depths[cell]),
                    max_depth,
                )
            )
    return routes


def _collect_cell_stats(rows: DataFrame) -> tuple[dict[int, int], dict[int, float]]:
    cell_stats = rows.groupBy("cell").agg(F.count("*"), F.max("depth")).collect()
    return {cell: size for cell, size, _ in cell_stats}, {
        cell: radius for cell, _, radius in cell_stats
    }


def _search_cell_group(
    query_table: pa.Table, data_table: pa.Table, space: EmbeddingSpace, count: int
) -> pa.Table:
    if not len(query_table) or not len(data_table):
        return pa.table({})
    queries, data = (
        as_matrix(table["embedding"].combine_chunks(), space.width)
        for table in (query_table, data_table)
    )
    batch_size = max(1, _SCORES // len(data))
    results = []
    for start in range(0, len(queries), batch_size):
        scores = space.scores(queries[start : start + batch_size], data)
        query_indices, data_indices = top_k_indices(scores, count)
        ids = {
            "query_id": query_table["vec_id"].take(start + query_indices),
            "vec_id": data_table["vec_id"].take(data_indices),
        }
        results.append(pa.table(ids | {"score": scores[query_indices, data_indices]}))
    return pa.concat_tables(results)
