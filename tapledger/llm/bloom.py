"""A blocked Bloom filter, built and probed with Spark expressions.

Each key hashes to one block of eight 64-bit words (a cache line) and sets one bit per word (Putze, Sanders and
Singler, 2007). The filter is a DataFrame with one row per block, built with an aggregation and probed with a join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.plans.lineage import materialize

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20

_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]
_BLOCK_COLUMN = "_bloom_block"
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


class BlockedBloomFilter:
    """A Bloom filter over a single-column DataFrame. At 16 bits per key, the false positive rate is about 0.1%.

    The size is capped at ``max_bytes``, so the filter can always be broadcast. Beyond that cap, additional keys only
    raise the false positive rate.
    """

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> None:
        self.n_blocks = max(
            min(keys.count() * bits_per_key, 8 * max_bytes) // _BLOCK_BITS, 1
        )
        key_hash = F.col("hash")
        self.blocks = materialize(
            keys.select(F.xxhash64(keys[0]).alias("hash"))
            .groupBy(self._block(key_hash).alias(_BLOCK_COLUMN))
            .agg(
                *[
                    F.bit_or(mask).alias(word)
                    for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_hash))
                ]
            )
        )

    def _block(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(self.n_blocks))

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the boolean column ``output_col``, which is false only if the key is definitely not in the filter."""
        key_hash = F.col("_bloom_hash")
        all_set = reduce(
            and_,
            [
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_hash))
            ],
        )
        return (
            df.withColumn("_bloom_hash", F.xxhash64(key_col))
            .join(
                F.broadcast(self.blocks),
                self._block(key_hash) == F.col(_BLOCK_COLUMN),
                "left",
            )
            .withColumn(output_col, F.coalesce(all_set, F.lit(False)))
            .drop("_bloom_hash", _BLOCK_COLUMN, *_WORD_COLUMNS)
        )


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return a single-bit mask for each word of a block, selected by six bits of a secondary hash."""
    bit_hash = F.xxhash64(key_hash)
    positions = [
        F.shiftrightunsigned(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
