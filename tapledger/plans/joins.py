"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an
aggregated side does not, and it never splits the nullable side of an outer join. These helpers cover
those cases by salting. Without hot keys they fall back to plain joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tapledger.folders import create_scratch_folder, get_size_in_bytes
from tapledger.functions.text import named
from tapledger.plans.lineage import materialize, materialize_and_measure
from tapledger.plans.skew import (
    SPLIT_COUNT_COLUMN,
    HotKeys,
    estimate_rows,
    is_estimated_within_limit,
    detect_hot_keys,
    get_rows_per_task,
)

BROADCAST_BYTES = "spark.tapledger.broadcastBytes"
# As conservative as Spark's own threshold, since a table is several times larger in memory than on disk.
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
# Repetitive data compresses very well, so the uncompressed size is also capped at this multiple of the threshold.
_MAX_EXPANSION = 4

_HASH_BYTES = 8
# Prefiltering pays off when a table has this many times as many rows as the other side of the join.
_MIN_PREFILTER_RATIO = 4

_LEFT_SALT = "_row_salt"
_RIGHT_SALT = "_partner_salt"
_MATCHED = "_matched"


def _salt_hot_rows(df: DataFrame, hot_keys: HotKeys, salt_column: str) -> DataFrame:
    """Assign salts to the rows of each hot key round-robin, so that even identical rows are distributed.

    Each task first sorts its hot rows by a content hash. A retry then assigns the same salts regardless of
    input order, as in Spark's own round-robin repartitioning.
    """
    row_hash = F.when(
        F.col(SPLIT_COUNT_COLUMN) > 1,
        F.xxhash64(*[named(name) for name, dtype in df.dtypes if "map<" not in dtype]),
    )
    salt = F.pmod(
        F.monotonically_increasing_id() + F.spark_partition_id(),
        F.col(SPLIT_COUNT_COLUMN),
    )
    sorted_df = (
        hot_keys.with_pieces(df)
        .withColumn(salt_column, row_hash)
        .sortWithinPartitions(salt_column)
    )
    return sorted_df.withColumn(salt_column, salt).drop(SPLIT_COUNT_COLUMN)


def _replicate_across_salts(
    df: DataFrame, hot_keys: HotKeys, salt_column: str
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return hot_keys.with_pieces(df).withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), F.col(SPLIT_COUNT_COLUMN) - 1))
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Return ``left_df.join(right_df, on, how)``, salting the left side's ``hot_keys`` across many tasks."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if not hot_keys:
        return left_df.join(right_df, list(on), how)
    replicated_df = _replicate_across_salts(
        right_df.dropna(subset=list(on)), hot_keys, _LEFT_SALT
    ).drop(SPLIT_COUNT_COLUMN)
    return (
        _salt_hot_rows(left_df, hot_keys, _LEFT_SALT)
        .join(replicated_df, [*on, _LEFT_SALT], how)
        .drop(_LEFT_SALT)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    If ``df`` is expensive to compute, pass the scan that its keys come from as ``like``, and that is sampled
    for hot keys instead.
    """
    return salted_join(
        df, lookup_df, on, how, detect_hot_keys(df if like is None else like, on)
    )


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
    hot_partners: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left join on a key that may be skewed on either side.

    See :func:`lookup_join` for ``like``. When joining the same ``right_df`` repeatedly, pass its hot keys as
    ``hot_partners`` to avoid detecting them each time.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join does not fan out")
    right_df = right_df.dropna(subset=list(on))
    left_hot_keys = detect_hot_keys(left_df if like is None else like, on)
    if hot_partners is None:
        hot_partners = detect_hot_keys(right_df, on)
    if not hot_partners:
        return salted_join(left_df, right_df, on, how, left_hot_keys)

    replicated_df = _replicate_across_salts(
        left_df, hot_partners, _RIGHT_SALT
    ).withColumnRenamed(SPLIT_COUNT_COLUMN, "_copies")
    salted_df = _salt_hot_rows(right_df, hot_partners, _RIGHT_SALT).withColumn(
        _MATCHED, F.lit(True)
    )
    # A right-side hot key matches for at least one salt, so drop unmatched replicas: the original row did match.
    return (
        salted_join(replicated_df, salted_df, [*on, _RIGHT_SALT], how, left_hot_keys)
        .filter(F.col(_MATCHED) | (F.col("_copies") == 1))
        .drop(_RIGHT_SALT, _MATCHED, "_copies")
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_table_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows of a large table whose key is not in ``keys_df``, at scan time.

    This avoids shuffling whole tables for a report on one operator or one batch. It is a best-effort optimization
    and may keep non-matching rows: it broadcasts key hashes, and does nothing if there are too many.
    """
    spark = df.sparkSession
    if _estimate_table_bytes(df) <= _HASH_BYTES * get_rows_per_task(
        spark
    ) or is_estimated_within_limit(df, get_rows_per_task(spark)):
        return df
    n_key_rows = estimate_rows(keys_df, _get_broadcast_threshold(spark) // _HASH_BYTES)
    if n_key_rows is None or is_estimated_within_limit(
        df, _MIN_PREFILTER_RATIO * n_key_rows
    ):
        return df
    hashes_df = materialize(keys_df.select(F.xxhash64(*on).alias("_wanted")).distinct())
    return df.join(
        F.broadcast(hashes_df), F.xxhash64(*on) == F.col("_wanted"), "left_semi"
    )


def estimate_in_memory_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an eight-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    match dtype:
        case StringType() | BinaryType():
            size = slot_bytes + F.octet_length(value)
        case StructType():
            size = sum(
                (
                    estimate_in_memory_bytes(value[field.name], field.dataType)
                    for field in dtype
                ),
                slot_bytes,
            )
        case ArrayType():
            size = F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + estimate_in_memory_bytes(x, dtype.elementType),
            )
        case MapType():
            entry_type = (
                StructType().add("key", dtype.keyType).add("value", dtype.valueType)
            )
            size = estimate_in_memory_bytes(F.map_entries(value), ArrayType(entry_type))
        case _:
            return slot_bytes
    return F.coalesce(size, slot_bytes)


class MeasuredTable:
    """A table that is usually, but not always, small enough to broadcast, such as a key list passed to a job.

    It is materialized once, and its on-disk and uncompressed sizes are measured. Within the threshold it is broadcast,
    which avoids shuffling the large side; otherwise it is joined with :func:`lookup_join`.
    """

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        folder = create_scratch_folder(spark, "measured")
        uncompressed_bytes = F.coalesce(
            F.sum(estimate_in_memory_bytes(F.struct(*df.columns), df.schema)), F.lit(0)
        )
        self.rows, metrics = materialize_and_measure(
            df, folder, unpacked=uncompressed_bytes
        )
        limit = _get_broadcast_threshold(spark)
        self.is_small = (
            metrics["unpacked"] <= _MAX_EXPANSION * limit
            and get_size_in_bytes(spark, folder.path) <= limit
        )

    def join_to(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        """Return ``df.join(self.rows, on, how)``, broadcasting this table if it is small enough."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(on), how)
        return lookup_join(df, self.rows, on, how)
