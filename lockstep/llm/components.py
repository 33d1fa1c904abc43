"""Connected components for distributed graphs in DataFrames and small graphs in NumPy arrays."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.sources.folders import CheckpointManager


def find_connected_components(
    edges: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return ``node`` and ``root`` for each non-root node, where ``root`` is the smallest node in its component.

    Alternates large-star and small-star steps until the graph is a star forest, which converges in few iterations even
    on long paths (Kiveris et al., 2014). Per-node minima are checkpointed and joined back, which lets Spark split the
    skewed partitions caused by high-degree nodes.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = checkpoints.write(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        with CheckpointManager() as step_checkpoints:
            minima = step_checkpoints.write(
                edges.groupBy(F.col("node").alias("root")).agg(
                    F.min("root").alias("lowest")
                )
            )
            large_star = edges.join(minima, "root", "left").select(
                "node", F.coalesce("lowest", "root").alias("root")
            )
            minima = step_checkpoints.write(
                large_star.groupBy("node").agg(F.min("root").alias("lowest"))
            )
            small_star = large_star.join(minima, "node").select(
                F.col("root").alias("node"), F.col("lowest").alias("root")
            )
            previous_edges, edges = edges, checkpoints.write(
                small_star.filter("node <> root").union(minima).distinct()
            )
        checkpoints.remove(previous_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("is_larger") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .isEmpty()
    )


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges in place to a union-find forest where each node points directly to its component's smallest node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
