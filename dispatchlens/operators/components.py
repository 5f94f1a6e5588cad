"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The algorithm converges in few iterations, even for long chains. Each step is an aggregation and a
many-to-one join, so a giant component is never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.joins import lookup_join
from dispatchlens.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``."""
    endpoint_cols = edges.columns
    stars = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    )
    stars = materialize(
        stars.where(F.col("node") != F.col("lower")).distinct(), "edges"
    )
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)), "edges")
    roots = stars.select("lower", "lower").distinct()
    return stars.union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("points_down", "node")
    )
    has_extra_edges = (F.max("points_down") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, ["lower"], "left").select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), ["node"])
        .select(source_node.alias("node"), F.col("lowest").alias("lower"))
        .distinct()
    )
