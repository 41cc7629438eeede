"""Build a dataset's Merkle manifest: one root that commits to every row, and an inclusion proof for each row.

Each group's leaves are split into aligned *partitions*, each forming a subtree. The partitions then run a butterfly
exchange: in step k, those whose ranks differ only in the k-th digit exchange their current roots, and each computes
the common ancestor's hash independently. After the last step, every partition has its group's root and all siblings
on the path to it, so no top-down pass is needed to build proofs. The same exchange then runs across groups.

Each exchange involves ``fanout`` rows, and no task collects more than one partition's leaves. Texts are hashed during
the scan, and the proofs, which dominate the data size, are only built after the last shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.functions.text import named
from tapledger.llm.ranks import ranked
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize_and_count

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MAX_FANOUT = 64

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_MANIFEST_COLUMNS = ("leaf", "subroot", "root", "proof")


def leaf_hash(*fields: Column) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or as ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    return _hash(
        *[
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
            for text in texts
        ]
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof, leaf, lambda node, step: _hash(step["left"], node, step["right"])
    )


def build_merkle_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    key: str = "doc_id",
    group_by: str = "lang",
    keep: Sequence[str] = (),
    fanout: int = 2,
    leaves_per_partition: int = 1024,
) -> DataFrame:
    """Return the ``key``, ``group_by`` and ``keep`` columns plus ``leaf``, ``subroot``, ``root`` and ``proof``.

    Each row's leaf is the :func:`leaf_hash` of its ``fields``. A group's leaves are sorted by ascending ``key``, then
    hashed level by level in chunks of ``fanout``, including any shorter final chunk, until only the ``subroot``
    remains. The subroots, sorted by group, are reduced to the ``root`` in the same way. Hashes are lowercase hex
    SHA-256. A proof has one entry per level, holding the concatenated ``left`` and ``right`` siblings.

    Null keys and groups sort first, and null fields hash differently from empty ones. Texts are hashed in full. Ties
    on the key are broken by leaf hash, and duplicate rows produce duplicate leaves. Other columns are ignored, and
    manifest columns replace input columns of the same name. An empty input returns no rows and therefore no root.
    ``leaves_per_partition`` is rounded up to a power of ``fanout`` and only affects performance.
    """
    if not 2 <= fanout <= MAX_FANOUT:
        raise ValueError(f"the fanout lies from 2 to {MAX_FANOUT}")
    passthrough_cols = [
        name
        for name in dict.fromkeys([key, group_by, *keep])
        if name.lower() not in _MANIFEST_COLUMNS
    ]
    leaves = df.select(
        F.struct(named(group_by).alias("value")).alias("group"),
        named(key).alias("key"),
        leaf_hash(*map(named, fields)).alias("leaf"),
        F.struct(*map(named, passthrough_cols)).alias("kept"),
    )
    leaves, max_group_size = ranked(leaves, "group", ["key", "leaf"])
    height = _tree_height(leaves_per_partition, fanout)
    partitions = _build_partition_trees(leaves, fanout, height)

    roots = partitions.select(
        "group", "rank", "size", F.element_at("levels", -1)[0].alias("node")
    )
    subroots = materialize_and_count(
        butterfly_reduce(roots, fanout, _tree_height(max_group_size, fanout) - height)
    )
    group_proofs = MeasuredTable(
        _merge_group_roots(subroots.filter("rank = 0"), fanout)
    )
    upper_proofs = group_proofs.join_to(subroots, ["group"], "inner").select(
        "group",
        "rank",
        F.col("node").alias("subroot"),
        "root",
        F.concat("proof", "group_proof").alias("upper"),
    )
    leaf_proofs = F.transform(
        "leaves",
        lambda leaf, index: leaf.withField(
            "lower", _intra_partition_proof(index, fanout, height)
        ),
    )
    joined = partitions.join(upper_proofs, ["group", "rank"]).select(
        "subroot", "root", "upper", F.inline(leaf_proofs)
    )
    return joined.select(
        "kept.*", "leaf", "subroot", "root", F.concat("lower", "upper").alias("proof")
    )


def butterfly_reduce(members: DataFrame, fanout: int, n_steps: int) -> DataFrame:
    """Replace each member's ``node`` with its group's Merkle root, and add its inclusion ``proof``.

    Members are ``(group, rank, size, node)`` rows, and ``n_steps`` is the height of the largest group's tree. Each
    group is first padded to a power of ``fanout`` with members that have a null node and only relay hashes. This makes
    every exchange complete, so the few members of a partial final subtree do not have to serve all the others.
    """
    rank = F.col("rank")
    size = F.col("size")
    node = F.col("node")
    widths = F.lit([fanout**step for step in range(max(n_steps, 0) + 1)]).cast(
        "array<long>"
    )
    padded_size = F.array_min(F.filter(widths, lambda width: width >= size))
    members = members.withColumn(
        "rank", F.explode(F.sequence(rank, padded_size - 1, size))
    )
    members = members.withColumns(
        {"node": F.when(rank < size, node), "proof": F.array().cast(_PROOF_SCHEMA)}
    )
    for step in range(n_steps):
        stride = fanout**step
        digit = F.expr(f"rank div {stride} % {fanout}")
        peer_window = Window.partitionBy("group", rank - digit * stride)
        peer_nodes = F.sort_array(
            F.collect_list(F.struct(rank, node)).over(peer_window)
        )["node"]
        concatenated_hashes = F.nullif(F.array_join("swapped", ""), F.lit(""))
        members = members.withColumn("swapped", peer_nodes).withColumns(
            {
                "node": F.when(size > stride, _hash(concatenated_hashes)).otherwise(
                    node
                ),
                "proof": F.when(
                    size > stride,
                    F.array_append(
                        "proof", _proof_entry(F.col("swapped"), digit, fanout)
                    ),
                ).otherwise(F.col("proof")),
            }
        )
    return members.filter(rank < size).drop("swapped")


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _tree_height(n_nodes: int, fanout: int) -> int:
    """Return the number of levels needed to reduce ``n_nodes`` nodes to a single root."""
    return next(
        height
        for height in range(n_nodes.bit_length() + 1)
        if fanout**height >= n_nodes
    )


def _proof_entry(nodes: Column, index: Column, fanout: int) -> Column:
    """Build the proof entry (left and right siblings) for the node at ``index`` within a level."""
    index = index.cast("int")
    child_index = index % fanout
    distances = range(1, fanout)
    left = [
        F.when(child_index >= distance, F.get(nodes, index - distance))
        for distance in reversed(distances)
    ]
    right = [
        F.when(child_index + distance < fanout, F.get(nodes, index + distance))
        for distance in distances
    ]
    return F.struct(
        F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right")
    )


def _build_partition_trees(leaves: DataFrame, fanout: int, height: int) -> DataFrame:
    """Return each partition's ``rank``, ``leaves`` and tree ``levels``, with its group's partition count as ``size``.

    A partial final partition is still hashed up to the full height, unless the whole group's tree is shorter.
    """

    def add_level(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)

        def hash_children(start: Column) -> Column:
            return _hash(
                F.concat_ws(
                    "", *[F.get(nodes, start + offset) for offset in range(fanout)]
                )
            )

        return F.array_append(
            levels,
            F.transform(
                F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(fanout)), hash_children
            ),
        )

    partition_size = fanout**height
    steps = F.filter(
        _strides(fanout, height), lambda stride: stride < F.col("n_leaves")
    )
    return (
        leaves.groupBy("group", F.expr(f"rank div {partition_size}").alias("partition"))
        .agg(
            F.max("size").alias("n_leaves"),
            F.sort_array(F.collect_list(F.struct("rank", "leaf", "kept"))).alias(
                "leaves"
            ),
        )
        .select(
            "group",
            F.col("partition").alias("rank"),
            F.expr(f"(n_leaves - 1) div {partition_size} + 1").alias("size"),
            "leaves",
            F.aggregate(steps, F.array(F.col("leaves.leaf")), add_level).alias(
                "levels"
            ),
        )
    )


def _strides(fanout: int, height: int) -> Column:
    return F.lit([fanout**level for level in range(height)]).cast("array<long>")


def _intra_partition_proof(index: Column, fanout: int, height: int) -> Column:
    """Build the part of a leaf's proof that lies within its partition."""
    return F.transform(
        F.slice("levels", 1, F.size("levels") - 1),
        lambda nodes, level: _proof_entry(
            nodes, F.floor(index / F.get(_strides(fanout, height), level)), fanout
        ),
    )


def _merge_group_roots(subroots: DataFrame, fanout: int) -> DataFrame:
    """Run a butterfly reduction with one member per group and return ``(group, root, group_proof)``."""
    members = subroots.select(
        F.lit(0).alias("group"), F.col("group").alias("name"), "node"
    )
    members, n_groups = ranked(members, "group", ["name"])
    reduced = butterfly_reduce(members, fanout, _tree_height(n_groups, fanout))
    return reduced.select("name", "node", "proof").toDF("group", "root", "group_proof")
