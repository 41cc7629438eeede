"""Build a conversation prefix trie to find shared prefixes and count the tokens saved by reusing them.

Each turn is reduced to a 128-bit digest and a token count at scan time to avoid shuffling text. The trie is then
built by :mod:`tapledger.llm.trie_shards`.

No task collects more than ``turns_per_path`` turns of one conversation. Longer conversations are split into *layers*.
Each continuation path starts with a digest of all earlier turns, so it merges only with paths that share that prefix.
Deeper layers are aggregated first, and their totals propagate to the layers above through the end of one member's path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.corpus import null_as_empty
from tapledger.llm.trie_shards import (
    SUBTREE_TOTAL_COLUMNS,
    STEP_BYTES,
    Trie,
    build_trie_from_paths,
)
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize_and_measure, materialize_and_count
from tapledger.plans.ordered import with_position, with_running_aggregates
from tapledger.plans.skew import get_rows_per_task, get_shuffle_partitions

_TURN_KEY = ["conv_id", "turn"]
_LAYER_KEY = ["conv_id", "first_depth"]


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    turns_per_path: int = 512,
    turns_per_shard: int = 100_000,
) -> Trie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows, with a root and one node per distinct prefix of turns.

    A node's *members* are the conversations that start with its prefix. ``conversations`` may supply additional
    ``conv_id`` values that have no turns; these end at the root. Node columns:

    - ``conv_id`` (smallest member), ``depth`` (number of turns) and ``parent_conv_id`` (null for the root);
    - ``n_convs``, ``n_children`` and ``n_tokens`` (word count of the last turn);
    - ``n_leaves`` and ``saved_tokens`` (subtree totals). Each node saves its tokens for all but one of its members.

    Turns are compared by role and text, treating nulls as empty strings. Text length is unrestricted. Null turn
    numbers sort first, ties are broken by role and text, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` and any extra columns are ignored. If there are no conversations, the trie has no nodes, not even a
    root. ``turns_per_path`` and ``turns_per_shard`` affect only performance.
    """
    if turns_per_path < 1 or turns_per_shard < 1:
        raise ValueError("a path and a shard hold at least one turn")
    spark = turns.sparkSession
    layers, metrics = materialize_and_measure(
        _split_into_layers(turns, conversations, turns_per_path),
        n_steps=F.sum(F.size("tokens") + 1),
        n_full=F.count_if(F.size("tokens") == turns_per_path),
    )
    n_partitions = max(
        get_shuffle_partitions(spark),
        (metrics["n_steps"] or 0) // get_rows_per_task(spark),
    )
    paths = _layers_to_paths(
        layers.filter("first_depth = 0"), F.lit(bytes(STEP_BYTES)), turns_per_path
    )
    if metrics["n_full"]:
        continuations = materialize_and_count(
            _build_continuation_paths(layers, turns_per_path)
        )
        roots = build_trie_from_paths(
            continuations, n_partitions, turns_per_shard
        ).nodes.filter(F.col("parent_conv_id").isNull())
        paths = _with_subtree_totals(
            paths.unionByName(continuations), roots, turns_per_path
        )
    nodes, endings = build_trie_from_paths(paths, n_partitions, turns_per_shard)
    # Drop the roots of deeper layers, since each duplicates the last node of the layer above.
    return Trie(
        nodes.filter(F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0)),
        endings,
    )


def plan_prefix_reuse(trie: Trie) -> DataFrame:
    """Return ``(conv_id, donor_id, n_shared_turns)``, mapping each conversation to one whose prefix it can reuse.

    ``donor_id`` is the lower-id conversation with the longest common prefix, or null if none shares a prefix. Ties
    go to the smallest id. A job that processes conversations in id order then computes each trie node exactly once.
    The result has one row per conversation in the trie and requires no shuffle.
    """
    # A conversation either branches off as the smallest member of a node, or ends at a node with a smaller member.
    branching = trie.nodes.filter(
        ~F.col("conv_id").eqNullSafe(F.col("parent_conv_id"))
    ).select(
        "conv_id",
        F.col("parent_conv_id").alias("donor_id"),
        (F.col("depth") - 1).alias("n_shared_turns"),
    )
    contained = trie.endings.select(
        F.explode("members").alias("member"), "conv_id", "depth"
    ).filter("member != conv_id")
    n_shared = F.col("n_shared_turns")
    return branching.union(contained).withColumns(
        {
            "donor_id": F.when(n_shared > 0, F.col("donor_id")),
            "n_shared_turns": F.greatest(n_shared, F.lit(0)),
        }
    )


def _digest(*parts: Column | str) -> Column:
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 2 * STEP_BYTES)
    )


def _encode_turns(turns: DataFrame) -> DataFrame:
    """Materialize ``(conv_id, turn, content, step, n_tokens)`` per turn. The first three columns form the sort key.

    ``content`` is only needed to break ties between duplicate turn numbers. The text is rescanned only if ties exist.
    """
    role = null_as_empty("role")
    text = null_as_empty("text")
    turns = turns.select(
        F.col("conv_id").cast("long"), F.struct("turn").alias("turn"), "role", "text"
    )

    def encode_and_materialize(df: DataFrame, is_tied: Column) -> DataFrame:
        return materialize_and_count(
            df.dropna(subset=["conv_id"]).select(
                *_TURN_KEY,
                F.when(is_tied, F.struct(role, text)).alias("content"),
                _digest(F.length(role), role, text).alias("step"),
                word_count(text).alias("n_tokens"),
            )
        )

    encoded = encode_and_materialize(turns, F.lit(False))
    duplicate_keys = (
        encoded.groupBy(*_TURN_KEY)
        .agg(F.count("*").alias("n_tied"))
        .filter("n_tied > 1")
    )
    if duplicate_keys.isEmpty():
        return encoded
    return encode_and_materialize(
        MeasuredTable(duplicate_keys).join_to(turns, _TURN_KEY, "left"),
        F.isnotnull("n_tied"),
    )


def _split_into_layers(
    turns: DataFrame, conversations: DataFrame | None, turns_per_path: int
) -> DataFrame:
    """Return ``(conv_id, first_depth, steps, tokens)``: turn digests and token counts from offset ``first_depth``."""
    encoded = _encode_turns(turns)
    position = F.col("position")
    numbered = with_position(encoded, ["conv_id"], ["turn", "content"]).select(
        "conv_id",
        (position - 1 - (position - 1) % turns_per_path).alias("first_depth"),
        F.struct("position", "step", "n_tokens").alias("turn"),
    )
    sorted_turns = F.sort_array(F.collect_list("turn"))
    layers = numbered.groupBy(*_LAYER_KEY).agg(
        F.unhex(
            F.array_join(
                F.transform(sorted_turns["step"], lambda step: F.hex(step)), ""
            )
        ).alias("steps"),
        sorted_turns["n_tokens"].alias("tokens"),
    )
    if conversations is None:
        return layers
    conv_ids = conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
    empty_conversations = conv_ids.join(
        encoded.select("conv_id").distinct(), "conv_id", "left_anti"
    )
    return layers.union(
        empty_conversations.select("conv_id", F.lit(0), F.lit(b""), F.array())
    )


def _layers_to_paths(
    layers: DataFrame, root_digest: Column, turns_per_path: int
) -> DataFrame:
    """Prepend a zero-token root step to each layer. A full path always has a continuation, which may have no turns."""
    return layers.select(
        *_LAYER_KEY,
        F.concat(root_digest, F.coalesce("steps", F.lit(b""))).alias("steps"),
        F.array_prepend(F.coalesce("tokens", F.array()), 0).alias("tokens"),
        F.array_size("tokens").eqNullSafe(turns_per_path).alias("goes_on"),
        *[F.lit(0).cast("long").alias(name) for name in SUBTREE_TOTAL_COLUMNS.values()],
    )


def _build_continuation_paths(layers: DataFrame, turns_per_path: int) -> DataFrame:
    """Build the continuation of each full path. Running sums of the earlier layers' digests identify its prefix."""
    full_layers = layers.filter(F.size("tokens") == turns_per_path)
    full_layers = materialize_and_count(
        full_layers.select(
            *_LAYER_KEY, F.hex(_digest("first_depth", F.hex("steps"))).alias("digest")
        )
    )
    digest_halves = {
        name: F.conv(F.substring("digest", start, STEP_BYTES), 16, 10).cast(
            "decimal(20, 0)"
        )
        for name, start in (("high", 1), ("low", STEP_BYTES + 1))
    }
    prefixes = with_running_aggregates(
        full_layers, ["conv_id"], ["first_depth"], sums=digest_halves
    ).select(
        "conv_id",
        (F.col("first_depth") + turns_per_path).alias("first_depth"),
        _digest("high", "low").alias("top"),
    )
    return _layers_to_paths(
        prefixes.join(layers.filter("first_depth > 0"), _LAYER_KEY, "left"),
        F.col("top"),
        turns_per_path,
    )


def _with_subtree_totals(
    paths: DataFrame, roots: DataFrame, turns_per_path: int
) -> DataFrame:
    """Propagate each layer root's subtree totals to the earlier paths of its smallest member.

    That conversation passes through every ancestor node, so each ancestor counts the totals exactly once.
    """
    totals = roots.select(
        "conv_id",
        (F.col("depth") - turns_per_path).alias("first_depth"),
        *[
            F.col(node_col).alias(path_col)
            for node_col, path_col in SUBTREE_TOTAL_COLUMNS.items()
        ],
    )
    full_paths = paths.filter("goes_on").drop(*SUBTREE_TOTAL_COLUMNS.values())
    layer_totals = (
        full_paths.select(*_LAYER_KEY).join(totals, _LAYER_KEY, "left").fillna(0)
    )
    sums = {name: F.col(name) for name in ("leaves_below", "saved_below")}
    running_totals = with_running_aggregates(
        materialize_and_count(layer_totals),
        ["conv_id"],
        [F.desc("first_depth")],
        sums=sums,
    )
    return paths.filter("NOT goes_on").unionByName(
        full_paths.join(running_totals, _LAYER_KEY)
    )
