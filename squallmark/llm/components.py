"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.operators.joins import lookup
from squallmark.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges with ``high`` > ``low``.

    The root is the smallest node in the component and has no row of its own. Uses the alternating
    large-star/small-star algorithm of Kiveris et al. (2014), whose iteration count grows with the
    logarithm of the component size. Only minima are aggregated, so the neighbors of a high-degree
    node are never collected in one task. Each iteration is materialized to shared storage.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbor, if it is smaller."""
    min_neighbors = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined_df = lookup(
        edges.withColumnRenamed("low", "node"), min_neighbors, ["node"], "left"
    )
    return joined_df.select("high", F.coalesce("smallest", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup(edges, min_neighbors, ["high"])
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree one."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a task-local union-find and return each node's smallest reachable index.

    ``roots`` is the result for the edges added so far; initialize it with ``numpy.arange``.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
