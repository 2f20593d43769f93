"""Connected components of a graph represented as an edge list.

Large-star and small-star steps alternate until every component is a star centred on its minimum node (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Each step is an aggregation and a join, so the neighbours of a
high-degree node are never collected in one place.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tablewright.operators.joins import lookup_join
from tablewright.runtime.workspace import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Return (node, component) for each node in a two-column edge list. A component's id is its minimum node.

    Self-loops and edges with a null endpoint are ignored.
    """
    valid_df = df.toDF("a", "b").filter(col("a") != col("b"))
    edges_df = _materialize_edges(
        valid_df.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("lower")
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = _materialize_edges(
            _small_star(_materialize_edges(_large_star(edges_df)))
        )
    return edges_df.union(edges_df.select("lower", "lower").distinct()).toDF(
        "node", "component"
    )


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node (0 to `num_nodes` - 1) of a task-local graph with the minimum node in its component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("lower")).agg(
        F.min("lower").alias("least")
    )
    return lookup_join(edges_df, min_neighbour_df, ["lower"]).select(
        "node", coalesce("least", "lower").alias("lower")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("lower").alias("least"))
    src = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    return lookup_join(edges_df, min_neighbour_df, ["node"], "inner").select(
        src.alias("node"), col("least").alias("lower")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        stack(lit(2), "node", lit(True), "lower", lit(False)).alias("node", "upper")
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("upper") & (count("*") > 1)).alias("open"))
        .filter("open")
        .count()
        == 0
    )


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.distinct(), "links")
