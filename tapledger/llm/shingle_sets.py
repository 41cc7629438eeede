"""Represent documents as frequency-ordered sets of word shingles and compute their exact Jaccard similarity.

Each shingle is encoded as a *token*: a 57-bit hash of its words, prefixed with a six-bit corpus frequency class.
Sorting tokens therefore puts rare shingles first, in the same order in every document. Frequencies come from a
count-min sketch. An overestimate only makes the order less selective, and a count of 1 guarantees a shingle is unique.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tapledger.llm.arrays import (
    combine,
    hash_strings,
    is_run_start,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sliding_reduce,
    split_words,
)
from tapledger.llm.blocks import get_block_texts, partition_into_blocks
from tapledger.llm.count_min import CountMin

SUFFIX_FILTER_DEPTH = 2

_HASH_BITS = 57


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int | None
) -> DataFrame:
    """Return one row per document, with its ``doc_id`` and the ``size`` of its shingle set.

    Two sets that meet the similarity threshold must share a prefix token. Most sets have only unique shingles in
    their prefix and cannot match, so their other columns are null. The remaining sets have:

    - ``tokens``: the sorted tokens, excluding those unique in the corpus, as raw 64-bit integers;
    - ``prefix``: the subset of ``tokens`` in the prefix, where they follow ``n_unique`` unique tokens;
    - ``digest``: a hash that is the same for identical sets;
    - ``typicality``: the mean frequency class of the prefix, highest for the original among its near-duplicates.

    Among identical sets in a block, only the one with the smallest id has ``tokens``, ``prefix`` and ``typicality``.
    """
    blocks = partition_into_blocks(docs, block_bytes)
    sketch = CountMin.sized_for(blocks, depth=1)
    return blocks.apply_with(
        sketch.totals(blocks, lambda block: _hash_distinct_shingles(block, width)[0]),
        lambda block, totals: _build_ordered_sets(
            block, totals, sketch, width, threshold
        ),
        "doc_id long, size long, n_unique long, typicality double, digest binary, prefix array<long>, tokens binary",
    )


def prefix_length(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the prefix filter length: one more than the number of a set's tokens that a matching set may lack."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _hash_distinct_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes in one flat array, along with the document offsets."""
    words = split_words(pc.ascii_lower(get_block_texts(block)))
    # Pad each document so that one with fewer than `width` words still yields a single, shorter shingle.
    starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.vocabulary)[
        0
    ][words.codes]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = sliding_reduce(padded, width, combine)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = is_run_start(hashes, lengths_to_segment_ids(counts))
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _build_ordered_sets(
    block: pa.Table, totals: pa.Table, sketch: CountMin, width: int, threshold: Fraction
) -> pa.Table:
    hashes, offsets = _hash_distinct_shingles(block, width)
    frequency_classes = np.ceil(2 * np.log2(sketch.estimates(hashes, totals))).astype(
        np.int64
    )
    tokens = frequency_classes << _HASH_BITS | (
        hashes >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    sizes = np.diff(offsets)
    n_unique = np.diff(lengths_to_offsets(frequency_classes == 0)[offsets])
    prefix_lengths = prefix_length(sizes, threshold)

    typicality, digests, prefixes, shared_tokens = (
        [None] * len(block) for _ in range(4)
    )
    seen_digests = set()
    for row in np.flatnonzero(n_unique < np.minimum(prefix_lengths, sizes)):
        sorted_tokens = np.sort(tokens[offsets[row] : offsets[row + 1]])
        digests[row] = xxhash.xxh3_128_digest(sorted_tokens)
        if digests[row] in seen_digests:
            continue
        seen_digests.add(digests[row])
        typicality[row] = np.mean(sorted_tokens[: prefix_lengths[row]] >> _HASH_BITS)
        prefixes[row] = sorted_tokens[n_unique[row] : prefix_lengths[row]]
        shared_tokens[row] = sorted_tokens[n_unique[row] :].tobytes()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "n_unique": n_unique,
            "typicality": pa.array(typicality, pa.float64()),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(shared_tokens, pa.binary()),
        }
    )


def jaccard_similarity(
    left_size: int,
    left_tokens: bytes,
    right_size: int,
    right_tokens: bytes,
    threshold: Fraction,
) -> float | None:
    """Return the Jaccard similarity of two :func:`build_shingle_sets` rows, or None if it is below the threshold.

    The prefixes are intersected first. The much longer suffixes are intersected only if a lower bound on their
    symmetric difference shows that the pair can still meet the threshold. This is the suffix filter of Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
    """
    left = np.frombuffer(left_tokens, np.int64)
    right = np.frombuffer(right_tokens, np.int64)
    min_overlap = -(
        -(left_size + right_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    boundary = min(
        _last_prefix_token(left, left_size, threshold),
        _last_prefix_token(right, right_size, threshold),
    )
    left_split = left.searchsorted(boundary, "right")
    right_split = right.searchsorted(boundary, "right")
    overlap = _intersection_size(left[:left_split], right[:right_split])
    left = left[left_split:]
    right = right[right_split:]
    if (
        overlap
        + (
            len(left)
            + len(right)
            - symmetric_difference_lower_bound(left, right, SUFFIX_FILTER_DEPTH)
        )
        // 2
        < min_overlap
    ):
        return None
    overlap += _intersection_size(left, right)
    return (
        overlap / (left_size + right_size - overlap) if overlap >= min_overlap else None
    )


def _last_prefix_token(tokens: np.ndarray, size: int, threshold: Fraction) -> int:
    return tokens[prefix_length(size, threshold) - (size - len(tokens)) - 1]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def symmetric_difference_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted sets by splitting both at a pivot."""
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split = int(left.searchsorted(right[middle]))
    pivot_found = int(split < len(left) and left[split] == right[middle])
    bound_below_pivot = symmetric_difference_lower_bound(
        left[:split], right[:middle], depth - 1
    )
    return (
        bound_below_pivot
        + 1
        - pivot_found
        + symmetric_difference_lower_bound(
            left[split + pivot_found :], right[middle + 1 :], depth - 1
        )
    )
