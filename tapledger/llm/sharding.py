"""Shuffle a dataset of any size into shards with equal row counts.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly random permutation of all
records, which is split into equal ranges to form the shards. A preliminary aggregation over a few columns sizes the
buckets and provides their start offsets.

The order depends only on the rows, the seed and the bucket size, not on input partitioning or cluster size. A retried
task therefore writes exactly what the failed attempt would have written.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger.functions.text import named
from tapledger.llm.arrays import combine
from tapledger.plans.joins import MeasuredTable, estimate_in_memory_bytes
from tapledger.plans.lineage import (
    materialize,
    materialize_and_measure,
    materialize_and_count,
)
from tapledger.plans.ordered import with_position, with_running_aggregates
from tapledger.plans.skew import get_shuffle_partitions

# A task needs about four times a bucket's size in memory.
BUCKET_BYTES = 32 << 20
# Use at least this many buckets so that small datasets still have enough parallelism.
MIN_BUCKETS = 1024
# A task processes consecutive buckets up to this size and writes one file per shard they overlap.
TASK_BYTES = 256 << 20


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows and assign each a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. Rows are placed independently: duplicate texts, duplicate rows and rows that
    share a ``key`` (including null) are distributed like any others. Nulls, texts of any length and all other columns
    pass through unchanged, except that ``shard`` and ``slot`` are overwritten. Empty input produces an empty result.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "there is at least one shard, and a bucket holds at least one byte"
        )
    record_schema = StructType(
        [field for field in df.schema if field.name.lower() not in ("shard", "slot")]
    ).toNullable()
    records = df.select(
        F.xxhash64(F.lit(seed).cast("long"), *map(named, key)).alias("draw"),
        F.struct(*map(named, record_schema.names)).cast(record_schema).alias("record"),
    )
    key_stats, totals = materialize_and_measure(
        records.groupBy("draw").agg(
            F.count("*").alias("n_rows"),
            F.sum(estimate_in_memory_bytes(F.col("record"), record_schema)).alias(
                "n_bytes"
            ),
        ),
        n_rows=F.coalesce(F.sum("n_rows"), F.lit(0)),
        n_bytes=F.coalesce(F.sum("n_bytes"), F.lit(0)),
        n_shared=F.count_if(F.col("n_rows") > 1),
    )
    records, record_keys = _number_records(records, key_stats, totals["n_shared"] > 0)

    n_buckets = max(totals["n_bytes"] // bucket_bytes + 1, MIN_BUCKETS)
    n_tasks = min(
        max(
            totals["n_bytes"] // TASK_BYTES + 1, get_shuffle_partitions(df.sparkSession)
        ),
        n_buckets,
    )
    bucket = F.pmod(F.xxhash64("draw", "position"), F.lit(n_buckets))
    # Shuffle each bucket's start offset with its records as an extra row to avoid a broadcast.
    partitioned = (
        records.withColumn("bucket", bucket)
        .unionByName(
            _compute_bucket_offsets(record_keys, bucket), allowMissingColumns=True
        )
        .withColumn("task", F.expr(f"int(bucket * {n_tasks} div {n_buckets})"))
        .repartitionById(n_tasks, "task")
    )
    output_schema = (
        StructType()
        .add("record", record_schema)
        .add("shard", "integer")
        .add("slot", "long")
    )
    n_rows = totals["n_rows"]
    shuffled = partitioned.groupBy("task", "bucket").applyInArrow(
        lambda bucket_rows: _shuffle_bucket(bucket_rows, seed, n_rows, n_shards),
        output_schema,
    )
    return shuffled.select("record.*", "shard", "slot")


def write_shards(df: DataFrame, folder: str, n_shards: int, **options) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to a new directory as Parquet and read it back.

    Each non-empty shard is a partition directory ``shard=<number>``. Read in part-number order, its files yield rows
    sorted by slot, so a training job can stream them sequentially.
    """
    shuffled = shuffle_into_shards(df, n_shards, **options)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return (
        df.sparkSession.read.schema(shuffled.schema)
        .parquet(folder)
        .select(*map(named, shuffled.columns))
    )


def fisher_yates(count: int, seed: int, stream: int) -> list[int]:
    """Return a random permutation of ``range(count)``, determined by ``seed`` and ``stream``."""
    state = combine(
        *np.array([[seed], [stream]], np.int64).view(np.uint64) + np.uint64(1)
    )
    upper_bounds = np.arange(1, count + 1, dtype=np.uint64)
    swap_indices = (combine(upper_bounds, state) % upper_bounds).tolist()
    order = list(range(count))
    for i in range(count - 1, 0, -1):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return order


def _number_records(
    records: DataFrame, key_stats: DataFrame, has_duplicate_keys: bool
) -> tuple[DataFrame, DataFrame]:
    """Add ``position``, the row number per key hash (``draw``). Also return a projection of those two columns."""
    first_position = F.lit(1).cast("long")
    unique_keys = key_stats.filter("n_rows = 1").select(
        "draw", first_position.alias("position")
    )
    if not has_duplicate_keys:
        return records.withColumn("position", first_position), unique_keys
    duplicate_keys = MeasuredTable(key_stats.filter("n_rows > 1").select("draw"))
    duplicate_key_records = duplicate_keys.join_to(
        records, ["draw"], "left_semi"
    ).withColumn("content", _content_hash(F.col("record")))
    duplicate_key_records = materialize(
        with_position(duplicate_key_records, ["draw"], ["content"], like=records).drop(
            "content"
        )
    )
    unique_key_records = duplicate_keys.join_to(
        records, ["draw"], "left_anti"
    ).withColumn("position", first_position)
    return unique_key_records.unionByName(
        duplicate_key_records
    ), unique_keys.unionByName(duplicate_key_records.drop("record"))


def _content_hash(record: Column) -> Column:
    """Hash the record as JSON, since Spark's hash functions reject maps and don't distinguish which field is null."""
    timestamp_options = dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return F.sha2(F.to_json(record, timestamp_options | {"timeZone": "UTC"}), 256)


def _compute_bucket_offsets(record_keys: DataFrame, bucket: Column) -> DataFrame:
    """Return ``(bucket, start)``, where ``start`` is the number of records in all preceding buckets."""
    counts = materialize_and_count(
        record_keys.groupBy(bucket.alias("bucket"))
        .count()
        .withColumn("dataset", F.lit(0))
    )
    offsets = with_running_aggregates(
        counts,
        ["dataset"],
        ["bucket"],
        sums={"start": F.col("count")},
        include_current=False,
    )
    return offsets.select("bucket", "start")


def _shuffle_bucket(
    bucket: pa.Table, seed: int, n_rows: int, n_shards: int
) -> pa.Table:
    """Shuffle one bucket. Records are first sorted by key hash because their input order is nondeterministic."""
    sort_keys = [(name, "ascending") for name in ("draw", "position")]
    *sorted_indices, offset_row = pc.sort_indices(
        bucket, sort_keys, null_placement="at_end"
    ).to_pylist()
    order = np.array(sorted_indices)[
        fisher_yates(len(sorted_indices), seed, bucket["bucket"][0].as_py())
    ]

    global_indices = bucket["start"][offset_row].as_py() + np.arange(len(order))
    # The first `n_larger` shards each have one extra row.
    shard_size, n_larger = divmod(n_rows, n_shards)
    shards = np.maximum(
        global_indices // (shard_size + 1),
        (global_indices - n_larger) // max(shard_size, 1),
    )
    slots = global_indices - shards * shard_size - np.minimum(shards, n_larger)
    return pa.table(
        {
            "record": bucket["record"].take(order),
            "shard": shards.astype(np.int32),
            "slot": slots,
        }
    )
