"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of edges never grows, and a chain of n nodes converges in about log n iterations. Each step is an aggregation and a
salted join, so a node with millions of neighbours is never processed by a single task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.folders import create_scratch_folder
from tapledger.plans.joins import lookup_join, salted_join
from tapledger.plans.lineage import materialize
from tapledger.plans.skew import (
    HotKeys,
    is_estimated_within_limit,
    detect_hot_keys,
    get_rows_per_task,
)


def build_edges_by_shared_value(nodes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each ``node`` to the minimum node with the same ``keys`` values: n - 1 edges rather than all pairs."""
    min_nodes_df = (
        nodes_df.groupBy(*keys)
        .agg(F.min("node").alias("other"), F.max("node").alias("highest"))
        .filter(F.col("other") != F.col("highest"))
        .drop("highest")
    )
    return lookup_join(nodes_df, min_nodes_df, keys, "inner").select("node", "other")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected edges ``(node, other)``, where ``root`` is the component's minimum node.

    Roots themselves have no row. Nodes may be of any orderable type, including structs.
    """
    spark = edges_df.sparkSession
    folder = create_scratch_folder(spark, "edges")
    directed_df = edges_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges_df = materialize(
        directed_df.filter(F.col("node") != F.col("other")).distinct(), folder
    )
    converged_dfs = []
    while not _find_unconverged_nodes(edges_df).isEmpty():
        hot_nodes = HotKeys(["node"])
        if not is_estimated_within_limit(edges_df, get_rows_per_task(spark)):
            hot_nodes = detect_hot_keys(_symmetrize_edges(edges_df), ["node"])
            converged_df, edges_df = _split_converged_edges(edges_df, hot_nodes)
            converged_dfs.append(converged_df)
        previous_folder = folder
        folder = create_scratch_folder(spark, "edges")
        edges_df = materialize(
            _small_star(_large_star(edges_df, hot_nodes), hot_nodes), folder
        )
        previous_folder.remove()
    return reduce(DataFrame.unionByName, converged_dfs, edges_df).withColumnRenamed(
        "other", "root"
    )


def _reverse_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("other AS node", "node AS other")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.unionByName(_reverse_edges(edges_df))


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("other").alias("lowest"))


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and degree above 1. A component with none has converged to a star."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("n"))
    )
    return node_stats_df.filter("lowest < node AND n > 1").select("node")


def _split_converged_edges(
    edges_df: DataFrame, hot_nodes: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of converged components and the rest. Most converge immediately and can skip later iterations."""
    unconverged_df = salted_join(
        edges_df, _find_unconverged_nodes(edges_df), ["node"], "left_semi", hot_nodes
    )
    active_nodes_df = unconverged_df.select(
        F.explode(F.array("node", "other")).alias("node"), F.lit(True).alias("busy")
    ).distinct()
    flagged_df = materialize(
        salted_join(
            _reverse_edges(edges_df), active_nodes_df, ["node"], "left", hot_nodes
        )
    )
    return _reverse_edges(flagged_df.filter("busy IS NULL")), _reverse_edges(
        flagged_df.filter("busy")
    )


def _large_star(edges_df: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if none is smaller."""
    joined_df = salted_join(
        _reverse_edges(edges_df),
        _get_min_neighbours(edges_df),
        ["node"],
        "left",
        hot_nodes,
    )
    return joined_df.selectExpr(
        "other AS node", "coalesce(lowest, node) AS other"
    ).distinct()


def _small_star(edges_df: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = salted_join(
        edges_df, _get_min_neighbours(edges_df), ["node"], "inner", hot_nodes
    )
    return joined_df.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()
