"""Distributed trie construction: build one trie per shard of sorted paths, then merge the boundary nodes.

A *path* is a row with the columns in :data:`PATH_COLUMNS`. ``steps`` holds concatenated fixed-width digests and
``tokens`` holds each step's token count. The three ``*_below`` columns are totals for the subtree under the last step.

Paths are range-partitioned, so skew from a frequent first turn or many duplicate conversations is spread across
several shards. Only nodes on a shard's first or last path can also occur in another shard. All other nodes are final
when their task completes.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.arrays import lengths_to_offsets, find_runs, to_utf8_bytes
from tapledger.llm.ternary_tree import NO_NODE, TernaryTree
from tapledger.plans.lineage import materialize

STEP_BYTES = 16
SUBTREE_TOTAL_COLUMNS = {
    "n_children": "children_below",
    "n_leaves": "leaves_below",
    "saved_tokens": "saved_below",
}
PATH_COLUMNS = (
    "conv_id",
    "first_depth",
    "steps",
    "tokens",
    "goes_on",
    *SUBTREE_TOTAL_COLUMNS.values(),
)

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_TOTAL_COLUMNS, "n_tokens")
_SHARD_SCHEMA = (
    ", ".join(f"{name} long" for name in ("shard", *_NODE_COLUMNS))
    + ", is_leaf boolean, key binary, parent_key binary, members array<long>"
)


class Trie(NamedTuple):
    """A trie stored as DataFrames. ``nodes`` has one row per node, keyed by ``(conv_id, depth)``.

    ``endings`` has ``(conv_id, depth, members)``: the ids of the conversations that end at that node, ascending.
    Long member lists are split across rows so that no row is larger than a shard.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie_from_paths(
    paths: DataFrame, n_partitions: int, steps_per_shard: int
) -> Trie:
    """Build a ternary search tree for each shard of about ``steps_per_shard`` steps, and merge the boundary nodes."""
    sorted_paths = (
        paths.select(*PATH_COLUMNS)
        .repartitionByRange(n_partitions, "steps", "conv_id")
        .sortWithinPartitions("steps", "conv_id")
        .withColumn("place", F.monotonically_increasing_id())
    )
    # Materialize because range boundaries are sampled and all downstream steps must see the same partitioning.
    shard_nodes = materialize(
        sorted_paths.mapInArrow(
            lambda batches: _process_shards(batches, steps_per_shard), _SHARD_SCHEMA
        )
    )
    interior = shard_nodes.filter(F.col("key").isNull())
    boundary = shard_nodes.filter(F.col("key").isNotNull())

    boundary_summary = boundary.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("shard").alias("last_shard")
    )
    partial_nodes = materialize(
        boundary.drop("conv_id", "members").join(boundary_summary, "key")
    )
    # Include the shard in the join key to avoid skew: the root may have one child per conversation.
    boundary_ids = partial_nodes.select("shard", "key", "conv_id")
    parent_ids = boundary_ids.toDF("shard", "parent_key", "parent_conv_id")
    merged = _merge_boundary_nodes(partial_nodes)
    linked_nodes = (
        interior.filter(F.col("parent_key").isNotNull())
        .select(*merged.columns)
        .unionByName(merged)
    )
    linked_nodes = linked_nodes.join(
        parent_ids, ["shard", "parent_key"], "left"
    ).select(*_NODE_COLUMNS)
    nodes = (
        interior.filter(F.col("parent_key").isNull())
        .select(*_NODE_COLUMNS)
        .unionByName(linked_nodes)
    )

    node_members = interior.unionByName(
        boundary.drop("conv_id").join(boundary_ids, ["shard", "key"])
    )
    return Trie(
        nodes,
        node_members.filter(F.size("members") > 0).select(
            "conv_id", "depth", "members"
        ),
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial totals into one row per boundary node.

    Nodes shared with a later shard form a path from the root. The later shard counts each of them again, as a child
    and possibly as a leaf, and counts its token cost again. Each shard corrects for this double counting first.
    """
    in_later_shard = F.col("shard") < F.col("last_shard")
    bottom_up_window = Window.partitionBy("shard", in_later_shard).orderBy(
        F.desc("depth")
    )
    corrections = {
        "n_children": -(F.count("*").over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -F.count_if("is_leaf").over(bottom_up_window),
        "saved_tokens": F.sum("n_tokens").over(bottom_up_window),
    }
    corrected_totals = {
        name: F.col(name) + F.when(in_later_shard, delta).otherwise(0)
        for name, delta in corrections.items()
    }
    return (
        partial_nodes.withColumns(corrected_totals)
        .groupBy(
            "conv_id",
            "depth",
            "n_tokens",
            "parent_key",
            F.col("last_shard").alias("shard"),
        )
        .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
    )


def _process_shards(
    batches: Iterator[pa.RecordBatch], steps_per_shard: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step_offsets = lengths_to_offsets(
            pc.list_value_length(batch["tokens"]).to_numpy()
        )[:-1]
        for row_slice in find_runs(step_offsets // steps_per_shard):
            yield _build_shard_nodes(batch[row_slice])


def _build_shard_nodes(paths: pa.RecordBatch) -> pa.RecordBatch:
    """Build the nodes of one shard, with shard-local subtree totals."""
    data, offsets = to_utf8_bytes(paths["steps"])
    # The dictionary is sorted, so dictionary encoding preserves the order of the paths.
    dictionary, first_indices, ids = np.unique(
        data.view(f"V{STEP_BYTES}"), return_index=True, return_inverse=True
    )
    tree = TernaryTree(
        [path.tolist() for path in np.split(ids, offsets[1:-1] // STEP_BYTES)]
    )
    n_tokens = paths["tokens"].flatten().to_numpy()[first_indices][tree.symbol].tolist()
    parents, node_stats = _accumulate_subtree_totals(tree, paths, n_tokens)

    keys: list[bytes | None] = [None] * len(tree)
    for row in (0, len(paths) - 1):
        node, steps = tree.ends[row], paths["steps"][row].as_py()
        while node != NO_NODE:
            keys[node] = hashlib.sha256(steps).digest()
            node, steps = parents[node], steps[:-STEP_BYTES]

    def get_parent_values(values: list) -> list:
        return [None if node == NO_NODE else values[node] for node in parents]

    node_stats |= {
        "parent_conv_id": get_parent_values(node_stats["conv_id"]),
        "n_tokens": n_tokens,
    }
    return pa.record_batch(
        {
            "shard": pa.repeat(paths["place"][0], len(tree)),
            **{name: pa.array(node_stats[name], pa.int64()) for name in _NODE_COLUMNS},
            "is_leaf": pa.array(node_stats["is_leaf"]),
            "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(get_parent_values(keys), pa.binary()),
            "members": pa.array(node_stats["members"], pa.list_(pa.int64())),
        }
    )


def _accumulate_subtree_totals(
    tree: TernaryTree, paths: pa.RecordBatch, n_tokens: list[int]
) -> tuple[list[int], dict[str, list]]:
    """Return each node's parent and statistics. Paths are counted at their last node, then aggregated bottom-up."""
    depth, n_convs, n_children, n_leaves, saved_tokens = (
        [0] * len(tree) for _ in range(5)
    )
    min_conv_id = [np.iinfo(np.int64).max] * len(tree)
    parents = [NO_NODE] * len(tree)
    is_leaf = [False] * len(tree)
    members: list[list[int]] = [[] for _ in range(len(tree))]

    lengths = pc.list_value_length(paths["tokens"]).to_pylist()
    for node, length, path in zip(
        tree.ends, lengths, paths.drop_columns(["steps", "tokens", "place"]).to_pylist()
    ):
        depth[node] = path["first_depth"] + length - 1
        min_conv_id[node] = min(min_conv_id[node], path["conv_id"])
        n_convs[node] += 1
        n_children[node] += path["children_below"]
        n_leaves[node] += path["leaves_below"]
        saved_tokens[node] += path["saved_below"]
        if not path["goes_on"]:
            members[node].append(path["conv_id"])

    for node, parent in reversed(list(tree.walk())):
        is_leaf[node] = bool(members[node]) and not n_children[node]
        n_leaves[node] += is_leaf[node]
        saved_tokens[node] += (n_convs[node] - 1) * n_tokens[node]
        if parent != NO_NODE:
            parents[node], depth[parent] = parent, depth[node] - 1
            min_conv_id[parent] = min(min_conv_id[parent], min_conv_id[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved_tokens[parent] += saved_tokens[node]

    totals = dict(zip(_TOTAL_COLUMNS, (n_convs, n_children, n_leaves, saved_tokens)))
    return parents, {
        "conv_id": min_conv_id,
        "depth": depth,
        "is_leaf": is_leaf,
        "members": members,
        **totals,
    }
