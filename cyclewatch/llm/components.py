"""Distributed connected components."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cyclewatch.llm.frames import sort_merge_join, materialize

EDGE_SCHEMA = "vertex bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``vertex`` to its ``root``, the minimum vertex in its component.

    ``edges`` has the same two columns, with ``root < vertex``. Each iteration links both endpoints
    of every edge to the minimum neighbour of either, halving long paths until only star graphs
    remain. Iterations use aggregations and joins, so a high-degree vertex needs no oversized task.
    """
    edges = materialize(edges.distinct())
    while True:
        min_neighbours = materialize(
            edges.groupBy("vertex").agg(F.min("root").alias("least"))
        )
        joined = sort_merge_join(
            sort_merge_join(edges, min_neighbours, "vertex"),
            min_neighbours.toDF("root", "least_of_root"),
            "root",
        )
        relinked = joined.selectExpr(
            "explode(array(vertex, root)) AS tip",
            "least(least, least_of_root) AS hook",
            "root",
        )
        has_changed = F.max(col("hook") != col("root"))
        edges = materialize(
            relinked.filter("tip <> hook")
            .groupBy("tip", "hook")
            .agg(has_changed)
            .toDF("vertex", "root", "moved")
        )
        if not edges.filter("moved").count():
            return edges.drop("moved")


def build_star_edges(
    ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a small symmetric adjacency matrix to one edge from each non-root vertex to its component's root."""
    roots = ids.copy()
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        prev_unvisited = unvisited.copy()
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        in_component = prev_unvisited & ~unvisited
        roots[in_component] = ids[in_component].min()
    return ids[roots != ids], roots[roots != ids]


def build_edge_batch(
    star_edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Combine ``build_star_edges`` results into one deduplicated record batch with ``EDGE_SCHEMA``."""
    edges = np.concatenate([np.zeros((2, 0), np.int64), *star_edges], axis=1)
    return pa.record_batch(list(np.unique(edges, axis=1)), ["vertex", "root"])
