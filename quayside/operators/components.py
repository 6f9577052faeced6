"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

A chain of any length converges in a logarithmic number of steps, the number of edges never grows, and a node's
neighbours are aggregated with ``min`` rather than collected into a list.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quayside.operators.joins import join_aggregate
from quayside.sources.scratch import materialize_iteration, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the component's smallest node.

    The smallest node of each component and isolated nodes are omitted: their component ID is their own ID.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct(), "edges")
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = materialize_iteration(edges, next(steps), "edges")
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    new_edges = join_aggregate(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    new_edges = (
        join_aggregate(edges, min_neighbours, ["high"])
        .select(new_high, "least")
        .toDF("high", "low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("points_down")
    )
    return degrees.filter((col("points_down") == 1) & (col("degree") > 1)).isEmpty()
