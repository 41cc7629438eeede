"""Partition documents into blocks for operators that make multiple passes over every word of a corpus.

A corpus has too many word windows to shuffle as individual rows. Each block instead sends its windows as packed
arrays, one row per destination (see :mod:`tapledger.llm.routing`), and receives responses. Block assignment is
deterministic and depends only on the rows, so a retried task sees exactly the same input as the failed attempt.
All passes in a query plan reuse the same shuffle of the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.corpus import null_as_empty
from tapledger.plans.ordered import with_position

# A task needs about 25 times a block's size in memory.
MIN_BLOCK_BYTES = 6 << 20
MAX_BLOCK_BYTES = 16 << 20
# Within those bounds, blocks are sized so that each row sent to another block represents this much text.
# Once blocks reach the maximum size, multi-hop routing is used instead.
TEXT_BYTES_PER_ROW = 2048

# Fixed per-document overhead, so that large numbers of empty documents are also spread across blocks.
_DOCUMENT_BYTES = 8


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents as ``(block, doc_id, position, text)`` in ``count`` blocks of about ``mean_bytes`` of text.

    Rows with the same id share a block and have ``position`` 0, unless together they exceed the block size. Such
    skewed ids are salted across all blocks using ``position``, their row number when ordered by text.
    """

    rows: DataFrame
    count: int
    mean_bytes: int

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the documents of each block, sorted by id (nulls last) and text."""
        return self.rows.groupBy("block").applyInArrow(
            lambda block: func(_sort_block(block)), schema
        )

    def apply_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`apply`, but cogroup with ``responses`` by block and also pass the matching rows to ``func``."""
        cogrouped = self.rows.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: func(_sort_block(block), block_responses),
            schema,
        )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int | None = None
) -> DocumentBlocks:
    """Measure the corpus and hash-partition it into blocks by id, spreading out duplicate texts and hot sources.

    Skewed ids, including null, are salted across blocks even if their rows are identical.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), null_as_empty("text").alias("text")
    )
    n_bytes = F.sum(F.octet_length("text").cast("long") + _DOCUMENT_BYTES)
    id_sizes = texts.groupBy("doc_id").agg(
        n_bytes.alias("bytes"), F.when(F.count("*") > 1, n_bytes).alias("shared_bytes")
    )
    total_bytes, max_shared_bytes = (
        size or 0
        for size in id_sizes.agg(F.sum("bytes"), F.max("shared_bytes")).first()
    )
    block_bytes = block_bytes or min(
        max(isqrt(total_bytes * TEXT_BYTES_PER_ROW), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    n_blocks = total_bytes // block_bytes + 1

    df = texts.withColumn("position", F.lit(0).cast("long"))
    if max_shared_bytes > block_bytes:
        df = _number_skewed_rows(
            df, id_sizes.filter(F.col("shared_bytes") > block_bytes)
        )
    block_id = F.pmod(F.xxhash64("doc_id", "position"), F.lit(n_blocks)).alias("block")
    return DocumentBlocks(
        df.select(block_id, "doc_id", "position", "text"),
        n_blocks,
        total_bytes // n_blocks + 1,
    )


def _number_skewed_rows(df: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Assign row numbers within each skewed id.

    Each skewed id has more than a block of data, so there are fewer ids to broadcast than there are blocks.
    """
    ids = F.broadcast(skewed_ids.select(F.struct("doc_id").alias("crowded")))
    skewed, non_skewed = (
        df.join(ids, F.struct("doc_id") == F.col("crowded"), how)
        for how in ("semi", "anti")
    )
    return non_skewed.unionByName(with_position(skewed, ["doc_id"], ["text"]))


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def get_block_texts(block: pa.Table) -> pa.Array:
    """Return a block's text column as one contiguous array."""
    return block["text"].combine_chunks()


def pack(values: np.ndarray) -> bytes:
    """Encode integers at the minimum common byte width, split them into byte planes and compress with Zstandard."""
    values = values.astype("<i8").view("<u8")
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return bytes([width]) + zstandard.compress(
        values.view(np.uint8).reshape(-1, 8).T[:width].tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode integers encoded by :func:`pack`."""
    *lower_planes, highest_plane = np.frombuffer(
        zstandard.decompress(packed[1:]), np.uint8
    ).reshape(packed[0], -1)
    values = highest_plane.astype(np.int64)
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values


def pack_ascending(values: np.ndarray) -> bytes:
    """Delta-encode and pack sorted integers. The deltas are small, so they take less space."""
    return pack(np.diff(values, prepend=0))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decode integers encoded by :func:`pack_ascending`."""
    return np.cumsum(unpack(packed))
