"""Geometry helpers for a Voronoi k-nearest-neighbour join (Lu et al., 2012): cells, bounds and query groups."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import concat_ranges

METRICS = ("inner_product", "euclidean")
# Points lie in the unit ball, so this tolerance covers the rounding error of any distance.
_DISTANCE_TOLERANCE = 1e-5


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per vector, zero-padding shorter vectors to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(len(vectors) * width, values.dtype)
    matrix[concat_ranges(np.arange(len(vectors)) * width, lengths)] = values
    return matrix.reshape(len(vectors), width)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class EmbeddingSpace:
    """Maps vectors to a space in which, for a given query, closer points have higher scores.

    ``radius`` is the maximum norm. For inner products, an extra coordinate lifts the data onto the
    unit sphere and queries are normalized onto its equator (Neyshabur and Srebro, 2015).
    """

    metric: str
    width: int
    radius: float

    def place(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        points = as_matrix(vectors, self.width).astype(np.float64) / self.radius
        if self.metric == "euclidean":
            return points
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if as_queries:
            return np.hstack(
                [points / np.where(norms > 0, norms, 1), np.zeros_like(norms)]
            )
        return np.hstack([points, np.sqrt(np.maximum(1 - np.square(norms), 0))])

    def scores(self, queries: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return inner products or negated squared distances. Integer scores are exact, but clipped to int64."""
        is_integer = queries.dtype.kind == "i"
        dtype = object if is_integer and 4 * self.radius**2 >= 2**53 else np.float64
        queries = queries.astype(dtype)
        data = data.astype(dtype)
        scores = queries @ data.T
        if self.metric == "euclidean":
            scores = (
                2 * scores
                - (queries * queries).sum(axis=1)[:, None]
                - (data * data).sum(axis=1)
            )
        return (
            scores.clip(-(2**63), 2**63 - 1).astype(np.int64) if is_integer else scores
        )


def compute_search_radii(
    pivot_distances: np.ndarray,
    query_radii: dict[int, float],
    nearest_distances: dict[int, list[float]],
    k: int,
) -> dict[int, float]:
    """Return a radius around each query cell's pivot that contains the ``k`` nearest neighbours of all its queries.

    ``pivot_distances`` holds the pairwise distances between pivots. ``nearest_distances`` maps each
    cell to the distances from its pivot to its ``k`` closest data points.
    """
    point_cells = [
        cell for cell, distances in nearest_distances.items() for _ in distances
    ]
    point_distances = np.array(
        [distance for distances in nearest_distances.values() for distance in distances]
    )
    if len(point_distances) < k:
        return dict.fromkeys(query_radii, np.inf)
    return {
        cell: 2 * radius
        + np.partition(pivot_distances[cell, point_cells] + point_distances, k - 1)[
            k - 1
        ]
        + _DISTANCE_TOLERANCE
        for cell, radius in query_radii.items()
    }


def group_cells(
    pivot_distances: np.ndarray, query_counts: dict[int, int], group_size: int
) -> list[list[int]]:
    """Combine nearby cells into groups of about ``group_size`` queries that share one replica of the data."""
    groups, remaining = [], sorted(query_counts)
    while remaining:
        remaining.sort(key=pivot_distances[remaining[0]].__getitem__)
        num_cells = max(
            1,
            int(
                np.searchsorted(
                    np.cumsum([query_counts[cell] for cell in remaining]),
                    group_size,
                    "right",
                )
            ),
        )
        groups.append(remaining[:num_cells])
        remaining = remaining[num_cells:]
    return groups


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > threshold
    tied = scores == threshold
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
