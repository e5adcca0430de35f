"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.workspace import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round links a node and all its neighbours to the smallest of them, until every edge leads to
    the smallest node of its component. The number of rounds grows with the logarithm of the longest
    path, and the edges stay in Spark throughout.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before, state = None, _state(edges)
    while state != before and state[0]:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        linked = both.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = checkpointed(linked.filter("a > b").distinct())
        before, state = state, _state(edges)
    return edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected node of each of ``nodes`` numbered nodes, for edges held in a task."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new
