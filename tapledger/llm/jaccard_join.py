"""An exact Jaccard similarity self-join of documents on their word shingle sets.

Documents are joined only on their rarest shingles (prefix filter), and only if their set sizes (length filter) and
the shingles remaining after the shared one (positional filter) can reach the threshold. Each remaining pair goes
through the suffix filter and is verified once. Documents with identical sets are deduplicated to one representative.

In both find functions, A to Z are lowercased and words are split on ASCII whitespace. A text shorter than the
shingle size yields one shingle. A null or blank text has no shingles and matches nothing. A row with a null id also
matches nothing. Texts are not truncated. Rows that share an id are treated as one document with the union of their
matches. Other columns are ignored, and an empty input returns an empty result.
"""

from dataclasses import replace
from fractions import Fraction
from itertools import count
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.shingle_sets import build_shingle_sets, jaccard_similarity
from tapledger.plans.components import connected_components
from tapledger.plans.joins import MeasuredTable, lookup_join, salted_join
from tapledger.plans.lineage import (
    get_known_row_count,
    materialize,
    materialize_and_measure,
    materialize_and_count,
)
from tapledger.plans.skew import HotKeys, find_keys_above_fair_share

# Documents per side of a tile in a token's self-join. Tiling spreads a frequent token across many tasks.
TILE_SIDE = 1000
# Comparisons per prefix entry above which another anchor round is cheaper than enumerating all candidates.
MEETINGS_PER_ENTRY = 16


class SimilarPairs(NamedTuple):
    """``pairs`` holds ``(doc_id, other_id, similarity)`` for pairs of representatives, with the smaller id first.

    ``members`` holds ``(doc_id, n_shingles, representative_id)``. The representative is the smallest id with the
    same shingle set.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    block_bytes: int | None = None,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    Each pair of ids is returned once, with the highest similarity if either id has multiple texts.
    n near-duplicates of a text produce n^2 / 2 pairs. To get only the groups, use :func:`find_near_duplicate_groups`.
    """
    join = _PrefixJoin(docs, threshold, shingle_words, block_bytes)
    cross_group_entries, _ = _find_cross_group_entries(join.entries, join.hot_tokens)
    matches = join.verified(join.all_candidates(cross_group_entries)).dropna()
    pairs = matches.groupBy("doc_id", "other_id").agg(
        F.max("similarity").alias("similarity")
    )
    return SimilarPairs(pairs, join.members())


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labeling each connected component by its smallest id.

    Pairs that are already connected can be skipped, so each document is first compared with a single anchor. This
    connects a large group of near-duplicates with one comparison per member. All cross-group candidate pairs are
    then verified. The groups are exactly the connected components of :func:`find_similar_pairs`.
    """
    join = _PrefixJoin(docs, threshold, shingle_words, block_bytes)
    entries, prev_comparisons = join.entries, inf
    compared_pairs = join.verified(join.anchor_candidates(entries, F.col("typicality")))
    for seed in count():
        components = _find_components(compared_pairs)
        grouped = lookup_join(
            entries.drop("group"),
            components.toDF("doc_id", "group"),
            ["doc_id"],
            like=entries,
        )
        grouped = grouped.withColumn("group", F.coalesce("group", "doc_id")).select(
            *join.entries.columns
        )
        entries, metrics = _find_cross_group_entries(grouped, join.hot_tokens)
        if (
            metrics["meetings"] <= MEETINGS_PER_ENTRY * metrics["entries"]
            or 2 * metrics["meetings"] > prev_comparisons
        ):
            break
        prev_comparisons = metrics["meetings"]
        anchor_pairs = join.anchor_candidates(
            entries, F.xxhash64("doc_id", F.lit(seed))
        )
        compared_pairs = compared_pairs.unionByName(
            join.verified(_exclude_compared_pairs(anchor_pairs, compared_pairs))
        )
    if metrics["meetings"]:
        remaining_pairs = join.verified(
            _exclude_compared_pairs(join.all_candidates(entries), compared_pairs)
        )
        components = connected_components(
            components.toDF("node", "other").unionByName(_to_edges(remaining_pairs))
        )
    members = materialize_and_count(join.members())
    labeled = lookup_join(
        members, components.toDF("representative_id", "root"), ["representative_id"]
    )
    return labeled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "representative_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the rows with the smallest id in each group from :func:`find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(docs, threshold, shingle_words)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    # Wrap the input columns in a struct to avoid name collisions with the join's columns.
    wrapped = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        MeasuredTable(duplicate_ids)
        .join_to(wrapped, ["doc_id"], "left_anti")
        .select("row.*")
    )


class _PrefixJoin:
    """Holds the materialized shingle sets of a corpus and ``entries``, one row per representative and prefix token."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        block_bytes: int | None,
    ) -> None:
        if not (0 < threshold <= 1 and shingle_words >= 1):
            raise ValueError(
                "the threshold lies above 0 and at most at 1, and a shingle has at least one word"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.sets = materialize(
            build_shingle_sets(docs, shingle_words, self.threshold, block_bytes)
        )
        self.linkable = self.sets.dropna(subset=["doc_id", "digest"])
        self.described = self.linkable.dropna(subset=["typicality"])
        identical_sets = self.described.groupBy(
            "digest", "size", "n_unique", "typicality", "prefix"
        )
        self.representatives, metrics = materialize_and_measure(
            identical_sets.agg(F.min("doc_id").alias("doc_id")),
            entries=F.coalesce(F.sum(F.size("prefix")), F.lit(0)),
        )
        n_remaining = F.col("size") - F.col("n_unique") - F.col("index")
        self.entries = self.representatives.select(
            "*", F.posexplode("prefix").alias("index", "token")
        ).select(
            "token",
            "doc_id",
            "size",
            "typicality",
            n_remaining.alias("rest"),
            # The smaller set of a pair must have a shared token within this shorter indexing prefix.
            self._enough(n_remaining, F.col("size"), F.col("size")).alias("early"),
            F.col("doc_id").alias("group"),
        )
        # Every join on token uses a subset of these entries, so hot keys only need to be counted once.
        self.hot_tokens = find_keys_above_fair_share(
            self.entries, ["token"], metrics["entries"]
        )

    def members(self) -> DataFrame:
        """Map each row to its representative."""
        representative_ids = self.representatives.select(
            "digest", F.col("doc_id").alias("lowest")
        )
        unlinkable = self.sets.filter(
            F.col("doc_id").isNull() | F.col("digest").isNull()
        ).select("doc_id", "size")
        return (
            lookup_join(
                self.linkable.select("digest", "doc_id", "size"),
                representative_ids,
                ["digest"],
                "inner",
            )
            .select("doc_id", "size", "lowest")
            .unionByName(unlinkable.withColumn("lowest", F.col("doc_id")))
            .toDF("doc_id", "n_shingles", "representative_id")
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= numerator * (size + other_size)

    def _may_link(self, one: Column, other: Column) -> Column:
        """Check that two entries for a token are in different groups and pass the length and positional filters.

        The positional bound holds for a pair's first shared token, and one match is enough to make it a candidate.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        length_ok = denominator * F.least(
            one["size"], other["size"]
        ) >= numerator * F.greatest(one["size"], other["size"])
        position_ok = self._enough(
            F.least(one["rest"], other["rest"]), one["size"], other["size"]
        )
        return (one["group"] != other["group"]) & length_ok & position_ok

    def anchor_candidates(self, entries: DataFrame, priority: Column) -> DataFrame:
        """Pick each token's highest-priority document as its anchor, then pair each document with its top anchor."""
        entries = entries.select(
            "token", F.struct(priority.alias("priority"), *_ENTRY_COLUMNS).alias("one")
        )
        anchors = (
            entries.groupBy("token")
            .agg(F.max("one").alias("other"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        joined = salted_join(entries, anchors, ["token"], "inner", self.hot_tokens)
        joined = joined.filter(self._may_link(F.col("one"), F.col("other")))
        top_anchors = joined.groupBy(F.col("one.doc_id").alias("doc_id")).agg(
            F.max("other").alias("other")
        )
        return top_anchors.select(
            *_ordered_pair(F.col("doc_id"), F.col("other.doc_id"))
        )

    def all_candidates(self, entries: DataFrame) -> DataFrame:
        """Return all cross-group candidate pairs, without joining a token's largest group to itself."""
        in_largest = F.col("group") == F.col("largest")
        index_side = _replicate_to_tiles(
            entries.filter("early").withColumn("meets_largest", in_largest),
            "one",
            scattered="row",
        )
        join_flags = F.when(in_largest, F.array(F.lit(False))).otherwise(
            F.array(F.lit(False), F.lit(True))
        )
        probe_side = _replicate_to_tiles(
            entries.withColumn("meets_largest", F.explode(join_flags)),
            "other",
            scattered="column",
        )
        one, other = F.col("one"), F.col("other")
        joined = index_side.join(
            probe_side, ["token", "meets_largest", "row", "column"]
        )
        joined = joined.filter((one < other) & self._may_link(one, other))
        return joined.select(*_ordered_pair(one["doc_id"], other["doc_id"])).distinct()

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Add ``similarity`` to each candidate, or null if below the threshold. Only candidates' sets are shuffled."""
        threshold = self.threshold

        @F.arrow_udf("double")
        def compute_similarity(*columns: pa.Array) -> pa.Array:
            pairs = ([value.as_py() for value in pair] for pair in zip(*columns))
            return pa.array(
                [jaccard_similarity(*pair, threshold) for pair in pairs], pa.float64()
            )

        candidates = materialize_and_count(candidates)
        candidate_ids = candidates.select(
            F.explode(F.array("doc_id", "other_id")).alias("doc_id")
        )
        distinct_ids = MeasuredTable(candidate_ids.distinct())
        sets = distinct_ids.join_to(
            self.described.select("doc_id", "size", "tokens"), ["doc_id"], "left_semi"
        )
        # Each pair carries two full shingle sets, so an anchor's pairs are salted even at low row counts.
        hot_keys = find_keys_above_fair_share(
            candidate_ids, ["doc_id"], get_known_row_count(candidates)
        )
        other_sets = sets.toDF("other_id", "other_size", "other_tokens")
        joined = salted_join(candidates, sets, ["doc_id"], "inner", hot_keys)
        joined = salted_join(
            joined,
            other_sets,
            ["other_id"],
            "inner",
            replace(hot_keys, keys=["other_id"]),
        )
        similarity = compute_similarity("size", "tokens", "other_size", "other_tokens")
        return materialize(
            joined.select("doc_id", "other_id", similarity.alias("similarity"))
        )


_ENTRY_COLUMNS = ("size", "doc_id", "rest", "group")


def _ordered_pair(one: Column, other: Column) -> list[Column]:
    return [
        F.least(one, other).alias("doc_id"),
        F.greatest(one, other).alias("other_id"),
    ]


def _exclude_compared_pairs(
    candidates: DataFrame, compared_pairs: DataFrame
) -> DataFrame:
    return candidates.join(compared_pairs, ["doc_id", "other_id"], "left_anti")


def _to_edges(compared_pairs: DataFrame) -> DataFrame:
    return compared_pairs.dropna().select(
        F.col("doc_id").alias("node"), F.col("other_id").alias("other")
    )


def _find_components(compared_pairs: DataFrame) -> DataFrame:
    return connected_components(_to_edges(compared_pairs))


def _find_cross_group_entries(
    entries: DataFrame, hot_tokens: HotKeys
) -> tuple[DataFrame, dict[str, float]]:
    """Return the entries whose token occurs in multiple groups, along with entry and comparison counts.

    Each entry is annotated with its token's ``largest`` group and entry counts, both in total and outside that group.
    """
    group_counts = entries.groupBy("token", "group").agg(
        F.count("*").alias("n"), F.count_if("early").alias("n_early")
    )
    largest = F.max(F.struct("n", "n_early", "group"))
    token_stats = group_counts.groupBy("token").agg(
        largest["group"].alias("largest"),
        F.sum("n").alias("n_all"),
        (F.sum("n") - largest["n"]).alias("n_outside"),
        largest["n_early"].alias("n_early_inside"),
        (F.sum("n_early") - largest["n_early"]).alias("n_early_outside"),
    )
    token_stats = token_stats.filter(
        "n_outside > 0 AND n_early_inside + n_early_outside > 0"
    )
    n_comparisons = F.when(
        F.col("group") == F.col("largest"), F.col("n_outside")
    ).otherwise(F.col("n_all"))
    return materialize_and_measure(
        salted_join(entries, token_stats, ["token"], "inner", hot_tokens),
        entries=F.count("*"),
        meetings=F.coalesce(
            F.sum(F.when(F.col("early"), n_comparisons.cast("double"))), F.lit(0.0)
        ),
    )


def _replicate_to_tiles(entries: DataFrame, name: str, scattered: str) -> DataFrame:
    """Hash-partition entries along the ``scattered`` axis of their token's tile grid and replicate along the other."""
    meets_largest = F.col("meets_largest")
    axis_sizes = {
        "row": F.when(meets_largest, F.col("n_early_inside")).otherwise(
            F.col("n_early_outside")
        ),
        "column": F.when(meets_largest, F.col("n_outside")).otherwise(F.col("n_all")),
    }
    (replicated_axis,) = axis_sizes.keys() - {scattered}
    return entries.filter(axis_sizes[replicated_axis] > 0).select(
        "token",
        "meets_largest",
        F.struct(*_ENTRY_COLUMNS).alias(name),
        F.pmod(
            F.xxhash64("doc_id"), F.floor(axis_sizes[scattered] / TILE_SIDE) + 1
        ).alias(scattered),
        F.explode(
            F.sequence(F.lit(0), F.floor(axis_sizes[replicated_axis] / TILE_SIDE))
        ).alias(replicated_axis),
    )
