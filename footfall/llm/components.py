"""Connected components, distributed for edge tables and in-memory for small per-task graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from footfall.llm.rows import join_group_totals
from footfall.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the lowest id in its component.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et al.
    (2014), which never increase the edge count and converge in few rounds even on long chains.
    Neighbours are pre-aggregated to their minimum before any shuffle, so high-degree nodes are safe.
    """
    endpoints = greatest(*pairs_df.columns).alias("node"), least(
        *pairs_df.columns
    ).alias("root")
    edges_df = materialize(pairs_df.select(*endpoints).filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        min_neighbors_df = _min_neighbors(edges_df).toDF("root", "least")
        large_star_df = join_group_totals(
            edges_df, min_neighbors_df, "root", "left"
        ).select("node", coalesce("least", "root").alias("root"))
        small_star_df = join_group_totals(
            large_star_df, _min_neighbors(large_star_df), "node"
        ).selectExpr("if(root = least, node, root) AS node", "least AS root")
        edges_df = materialize(small_star_df.distinct())
    return edges_df


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees_df.filter("has_root = 1 AND n > 1").count() == 0
