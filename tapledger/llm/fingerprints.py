"""Document similarity digests, based on Roussev, "Data Fingerprinting with Similarity Digests" (2010).

Each byte window is ranked by how rare its entropy is in the corpus. A window that is the rarest in enough of its
neighbourhoods is selected as a *feature*. Selection depends only on nearby bytes, so two texts produce the same
features in the passages they share. Features are inserted into a chain of small Bloom filters, and two chains are
compared by their overlapping bits.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrays import (
    combine,
    is_run_start,
    lengths_to_offsets,
    iter_text_batches,
    sliding_reduce,
    to_utf8_bytes,
)

WINDOW_BYTES = 32
# A neighbourhood is WINDOW_BYTES consecutive windows. A feature must rank first in at least this many neighbourhoods.
MIN_POPULARITY = 12
ENTROPY_LEVELS = 1000
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Runs of one or two characters are rare but uninformative, so windows below this entropy level rank last.
_MIN_USEFUL_LEVEL = 200
# Bit overlap counts only if it exceeds the expected random overlap by this many standard deviations.
_SIGNIFICANCE = 5
_CHUNK_BYTES = 1 << 16


def compute_entropy_ranks(docs: DataFrame) -> list[int]:
    """Rank entropy levels by their window count across the corpus, rarest first.

    Fingerprints are comparable only if they were computed with the same ranks, so store the ranks alongside them.
    """

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_batches(batch["text"]):
                data, valid_mask, _ = _concat_with_padding(texts)
                for start in range(0, len(data), _CHUNK_BYTES):
                    levels = compute_entropy_levels(
                        data[start : start + _CHUNK_BYTES + WINDOW_BYTES - 1]
                    )
                    counts += np.bincount(
                        levels[valid_mask[start : start + len(levels)]],
                        minlength=len(counts),
                    )
        yield pa.record_batch(
            {"level": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        build_histogram, "level long, n long"
    )
    counts = dict(partial_counts.groupBy("level").sum("n").collect())
    rarest_first = sorted(
        range(ENTROPY_LEVELS + 1),
        key=lambda level: (level < _MIN_USEFUL_LEVEL, counts.get(level, 0)),
    )
    return np.argsort(rarest_first).tolist()


def fingerprint(text: Column | str, ranks: Sequence[int]) -> Column:
    """Compute a text's Base64-encoded similarity digest, with one 256-byte filter per roughly 5 kB of text."""
    ranks = np.array(ranks, np.int32)

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_digests(batch, ranks) for _, batch in iter_text_batches(texts)]
        )

    return digests(text)


def with_fingerprints(docs: DataFrame, ranks: Sequence[int] | None = None) -> DataFrame:
    """Add or replace the ``fingerprint`` column. By default, ``ranks`` is computed from ``docs``.

    Identical texts have identical fingerprints regardless of id. Null and empty texts have an empty fingerprint, and
    a text shorter than one window produces a single feature. Texts are processed in full. Ties between equally rare
    windows go to the earliest. Empty input produces an empty result.
    """
    return docs.withColumn(
        "fingerprint",
        fingerprint("text", compute_entropy_ranks(docs) if ranks is None else ranks),
    )


def likeness(one: Column | str, other: Column | str) -> Column:
    """Score the similarity of two fingerprints as the fraction of bits shared beyond chance. Null counts as empty.

    The score is 1 for identical texts, about 0.5 if they share half their content, and 0 for unrelated texts. Filters
    are compared pairwise, so runtime grows with the product of the lengths. Two 20 MB texts take seconds.
    """

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.fill_null("").to_pylist(), right.fill_null("").to_pylist())
        return pa.array([compare_digests(*pair) for pair in pairs], pa.float64())

    return similarity(one, other)


def compute_entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute the entropy of each byte window, scaled from 0 (all bytes equal) to ``ENTROPY_LEVELS`` (all distinct).

    A rolling sum of ``c * log(c)`` over the window's byte counts is updated as bytes enter and leave. It uses integer
    arithmetic, so a window's level does not depend on the preceding data.
    """
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    counts = np.arange(WINDOW_BYTES + 1)
    weights = counts * np.log2(np.maximum(counts, 1))
    increments = np.diff(
        np.rint(weights / weights[-1] * (ENTROPY_LEVELS << 10))
    ).astype(np.int32)
    deltas = increments.take(equal_before)
    deltas[WINDOW_BYTES:] -= increments.take(equal_after[:-WINDOW_BYTES])
    return ENTROPY_LEVELS - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> 10
    )


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts into a padded byte buffer and return ``(data, valid_mask, offsets)``.

    ``valid_mask`` marks the start of every window that lies entirely within one text.
    """
    padded = pc.if_else(
        pc.equal(texts, ""), texts, pc.ascii_rpad(texts, WINDOW_BYTES, "\0")
    )
    data, offsets = to_utf8_bytes(padded)
    data = np.pad(data, (WINDOW_BYTES, 2 * WINDOW_BYTES))
    offsets = offsets + WINDOW_BYTES
    valid_mask = np.zeros(len(data), bool)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        valid_mask[start : end - WINDOW_BYTES + 1] = True
    return data, valid_mask, offsets


def _select_feature_positions(
    data: np.ndarray, valid_mask: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the start positions of the windows selected as features.

    ``WINDOW_BYTES - 1`` invalid windows span each text boundary, so no neighbourhood has valid windows from two texts.
    """
    chunk_positions = []
    index_bits = (_CHUNK_BYTES + 2 * WINDOW_BYTES).bit_length()
    for start in range(0, len(data) - 2 * WINDOW_BYTES, _CHUNK_BYTES):
        levels = compute_entropy_levels(
            data[start : start + _CHUNK_BYTES + 3 * WINDOW_BYTES]
        )
        rarity = np.where(
            valid_mask[start : start + len(levels)],
            ranks.take(levels),
            np.int32(len(ranks)),
        )
        minima = sliding_reduce(
            rarity << index_bits | np.arange(len(rarity), dtype=np.int32),
            WINDOW_BYTES,
            np.minimum,
        )
        run_starts = np.flatnonzero(is_run_start(minima))
        popular_starts = run_starts[
            np.diff(run_starts, append=len(minima)) >= MIN_POPULARITY
        ]
        indices = minima[popular_starts].astype(np.int64) & (1 << index_bits) - 1
        chunk_positions.append(
            start
            + indices[
                (indices >= WINDOW_BYTES) & (indices < WINDOW_BYTES + _CHUNK_BYTES)
            ]
        )
    positions = np.concatenate(chunk_positions)
    return positions[valid_mask[positions]]


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, valid_mask, offsets = _concat_with_padding(texts)
    positions = _select_feature_positions(data, valid_mask, ranks)
    hashes = np.ones(len(positions), np.uint64)
    for word64 in sliding_window_view(data, WINDOW_BYTES)[positions].view("<u8").T:
        hashes = combine(hashes, word64)

    text_ids = np.searchsorted(offsets, positions, "right") - 1
    unique_indices = np.sort(
        np.unique(combine(hashes, text_ids.astype(np.uint64)), return_index=True)[1]
    )
    hashes = hashes[unique_indices]
    text_ids = text_ids[unique_indices]
    n_features = np.bincount(text_ids, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    filter_ids = (
        filter_offsets[text_ids]
        + (np.arange(len(text_ids)) - lengths_to_offsets(n_features)[text_ids])
        // FEATURES_PER_FILTER
    )

    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_ids, bit_indices] = True
    chains = np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    return pa.array(
        [base64.b64encode(chain.tobytes()) for chain in chains], pa.string()
    )


def compare_digests(one: str, other: str) -> float:
    """Compute the :func:`likeness` score for one pair of digests.

    A passage can span multiple filters, so each filter is compared with every filter in the other chain.
    """
    if one == other or not (one and other):
        return float(one == other)
    shorter, longer = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted((one, other), key=len)
    )
    popcounts = _count_bits(shorter)
    other_popcounts = _count_bits(longer)
    matched = 0.0
    other_matched = np.zeros(len(longer))
    for bits, popcount in zip(shorter, popcounts):
        overlap = _count_bits(bits & longer)
        expected = popcount * other_popcounts / FILTER_BITS
        stddev = np.sqrt(
            expected
            * (1 - popcount / FILTER_BITS)
            * (1 - other_popcounts / FILTER_BITS)
        )
        is_significant = (overlap >= BITS_PER_FEATURE) & (
            overlap > expected + _SIGNIFICANCE * stddev
        )
        max_overlap = np.minimum(popcount, other_popcounts)
        adjusted_overlap = (
            is_significant
            * max_overlap
            * (overlap - expected)
            / (max_overlap - expected)
        )
        matched += min(adjusted_overlap.sum(), popcount)
        other_matched += adjusted_overlap
    return (matched + np.minimum(other_matched, other_popcounts).sum()) / (
        popcounts.sum() + other_popcounts.sum()
    )


def _count_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
