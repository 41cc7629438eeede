"""Streaming SHA-256 for texts too large to fit in a single column value."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

_ROWS_PER_BATCH = 10_000


def joined_sha256(
    df: DataFrame, keys: Sequence[str], order_by: Column, part: Column, separator: str
) -> DataFrame:
    """Return ``keys`` and the ``sha256`` of each group's ``part`` values, joined by ``separator`` in sort order.

    SHA-256 is sequential, so all parts of a group are processed by one task. They are hashed incrementally, without
    buffering the whole group in memory.
    """
    schema = StructType([*df.select(*keys).schema, StructField("sha256", StringType())])
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, group in groupby(rows, key=lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1])
            for row in group:
                digest.update(separator_bytes + row[-1])
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    parts = df.select(
        *keys, order_by.alias("_order"), part.cast("binary").alias("_part")
    )
    return (
        parts.repartition(*keys)
        .sortWithinPartitions(*keys, "_order")
        .drop("_order")
        .mapInArrow(hash_partition, schema)
    )
