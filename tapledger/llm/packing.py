"""Pack document pieces into training sequences with little padding.

Pieces of equal length are interchangeable, so packing is planned from the length histogram alone, which has at most
one entry per possible length regardless of corpus size. This is the shortest-pack-first histogram packing
of Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Each piece is then joined to
the plan by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.text import named
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize
from tapledger.plans.ordered import with_position

# Pieces of each length are ranked in hash buckets (lanes) to avoid skew on frequent lengths, such as the maximum.
MIN_LANE_PIECES = 64
MAX_LANES = 1 << 18


class Placement(NamedTuple):
    """Maps ``n_pieces`` equal-length pieces starting at ``first_rank`` to sequences starting at ``first_sequence``, 1:1."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    offset: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements in descending length order, always filling the emptiest sequences first.

    A pattern is a range of sequences that contain the same lengths. It is split when only some of them receive a
    piece. Each length adds at most two patterns, so the running time does not depend on the counts.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    patterns: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            if not patterns or patterns[0][0] + length > capacity:
                n_new_sequences = -(-(n_pieces - n_placed) // (capacity // length))
                heapq.heappush(patterns, (0, n_sequences, n_new_sequences))
                n_sequences += n_new_sequences
            offset, first_sequence, count = heapq.heappop(patterns)
            n_to_place = min(count, n_pieces - n_placed)
            yield Placement(length, n_placed, n_to_place, first_sequence, offset)
            n_placed += n_to_place
            heapq.heappush(patterns, (offset + length, first_sequence, n_to_place))
            if n_to_place < count:
                heapq.heappush(
                    patterns, (offset, first_sequence + n_to_place, count - n_to_place)
                )


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece ``(doc_id, start, length)`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Pieces of equal length are ordered
    deterministically using a hash of ``doc_id`` and ``start``; either may be null. Duplicate pieces are placed
    separately, and pieces with a null or zero length are dropped. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are replaced. An empty input returns an empty result.
    """
    columns = [
        named(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    pieces = materialize(pieces.filter("length > 0").select(*columns))
    histogram = dict(pieces.groupBy("length").count().collect())
    plan, strides = _build_placement_table(pieces.sparkSession, histogram, capacity)

    ranked = _rank_pieces(pieces, histogram).join(F.broadcast(strides), "length")
    ranked = ranked.withColumn("stretch", F.expr("rank div stride"))
    index = F.col("rank") - F.col("first_rank")
    return (
        plan.join_to(ranked, ["length", "stretch"], "inner")
        .filter(index.between(0, F.col("n_pieces") - 1))
        .select(
            "piece.*", (F.col("first_sequence") + index).alias("sequence_id"), "offset"
        )
    )


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return ``(piece, length, rank)``, where the rank within a length is the bucket offset plus the position in it.

    Buckets are allocated in proportion to each length's piece count: at most ``MAX_LANES`` plus one per length.
    """
    bucket_size = max(MIN_LANE_PIECES, sum(histogram.values()) // MAX_LANES + 1)
    bucket_counts = [
        (length, count // bucket_size + 1) for length, count in histogram.items()
    ]
    bucketed = (
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("piece"))
        .join(
            F.broadcast(
                _create_integer_df(
                    pieces.sparkSession, bucket_counts, ("length", "n_lanes")
                )
            ),
            "length",
        )
        .select(
            "piece",
            "length",
            F.pmod(F.xxhash64("piece.doc_id", "piece.start"), "n_lanes").alias("lane"),
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    return (
        with_position(bucketed, ["length", "lane"], ["piece.doc_id", "piece.start"])
        .join(F.broadcast(bucket_offsets), ["length", "lane"])
        .selectExpr("piece", "length", "earlier + position - 1 AS rank")
    )


def _build_placement_table(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> tuple[MeasuredTable, DataFrame]:
    """Return the placements, exploded to one row per overlapping rank bin (``stretch``), and each length's bin size.

    Each length has as many bins as placements, so the range join matches each piece with about two placements.
    """
    placements = list(shortest_pack_first(histogram, capacity))
    placement_counts = Counter(placement.length for placement in placements)
    strides = [
        (length, -(-histogram[length] // count))
        for length, count in placement_counts.items()
    ]
    strides = _create_integer_df(spark, strides, ("length", "stride"))
    overlapping_bins = F.expr(
        "sequence(first_rank div stride, (first_rank + n_pieces - 1) div stride)"
    )
    plan = _create_integer_df(spark, placements, Placement._fields).join(
        F.broadcast(strides), "length"
    )
    return (
        MeasuredTable(
            plan.withColumn("stretch", F.explode(overlapping_bins)).drop("stride")
        ),
        strides,
    )


def _create_integer_df(
    spark: SparkSession, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into ``(sequence_id, n_tokens, doc_ids, starts, lengths, ids)``, without padding.

    The three arrays list the pieces in offset order, which determines the attention mask and each token's source.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    pieces = F.col("pieces")
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            pieces["doc_id"].alias("doc_ids"),
            pieces["start"].alias("starts"),
            pieces["length"].alias("lengths"),
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
