"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the length of the longest path, the edge list never grows, and
a node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from rollbook.functions.rules import ROW
from rollbook.plans.iteration import iterate_until
from rollbook.plans.joins import lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by its smallest node."""
    edge_list = edge_list.toDF("a", "b")
    edges = edge_list.where(ROW.a != ROW.b).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    star_forest = iterate_until(
        edges, lambda edges: _small_star(_large_star(edges)), _is_star_forest
    )
    nodes = edge_list.select(explode(array("a", "b")).alias("node")).distinct()
    return nodes.join(star_forest, "node", "left").select(
        "node", coalesce("other", "node").alias("component")
    )


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return lookup(edges, min_neighbours, "node", "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    reversed_edges = edges.select("other", "node").toDF("node", "other")
    return (
        _with_min_neighbour(reversed_edges, reversed_edges.union(edges))
        .select("other", "least")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(ROW.other == ROW.least, ROW.node).otherwise(ROW.other)
    return (
        _with_min_neighbour(edges, edges)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.where((ROW.side == 0) & (ROW.degree > 1)).isEmpty()
