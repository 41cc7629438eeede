"""Detection of hot keys, which have more rows than one task should process.

A shared staff card, a missing payment reference or one large operator can each account for a third of a table.
A small sample detects such keys. The sample only affects how work is partitioned: results are the same
whichever keys it selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.plans.lineage import get_known_row_count, materialize_and_measure

ROWS_PER_TASK = "spark.tapledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Sample size per full task of rows, enough to estimate that count to within about 15 percent.
SAMPLES_PER_TASK = 50
# Caps the size of the broadcast key list. Any key left out has less than a ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000
# Splits are hash-partitioned, so each must be much smaller than a task's row limit to balance the load.
SPLITS_PER_TASK = 16
# Below this row count, processing takes no longer than task startup.
MIN_FAIR_SHARE = 200

SPLIT_COUNT_COLUMN = "_pieces"
_HOT_KEY_COLUMN = "_hot_key"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, each with its split count.

    Null counts as a value. ``n_tasks`` is the total number of tasks their rows need. An instance is falsy if
    there are no hot keys.
    """

    keys: Sequence[str]
    table: DataFrame | None = None
    n_tasks: int = 0

    def __bool__(self) -> bool:
        return self.table is not None

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.table), F.struct(*self.keys) == F.col(_HOT_KEY_COLUMN), how
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._join(df, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._join(df, "left_anti")

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``SPLIT_COUNT_COLUMN``: at least 2 for a hot key, otherwise 1."""
        return (
            self._join(df, "left").drop(_HOT_KEY_COLUMN).fillna({SPLIT_COUNT_COLUMN: 1})
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def _sample(df: DataFrame, n_rows: int) -> tuple[DataFrame, int]:
    """Return a sample of ``df`` and the number of sampled rows that represent ``n_rows`` input rows."""
    n_sampled = min(SAMPLES_PER_TASK, n_rows)
    return df.sample(n_sampled / n_rows if n_rows else 1.0, seed=0), n_sampled


def estimate_rows(df: DataFrame, limit: int) -> int | None:
    """Estimate the row count, or return None if it exceeds ``limit``. Stops scanning once the limit is exceeded."""
    if (known_count := get_known_row_count(df)) is not None:
        return known_count if known_count <= limit else None
    sample_df, n_sampled = _sample(df.select(), limit)
    n_found = len(sample_df.take(n_sampled + 1))
    return None if n_found > n_sampled else n_found * limit // max(n_sampled, 1)


def is_estimated_within_limit(df: DataFrame, limit: int) -> bool:
    """Return whether the estimated row count is at most ``limit``."""
    return estimate_rows(df, limit) is not None


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling ``df``.

    This triggers a job that reads the key columns, so pass a scan rather than the result of a join.
    """
    spark = df.sparkSession
    if is_estimated_within_limit(df, get_rows_per_task(spark)):
        return HotKeys(keys)

    sample_df, samples_per_task = _sample(df.select(*keys), get_rows_per_task(spark))
    return _find_keys_above_threshold(sample_df, keys, samples_per_task)


def find_keys_above_fair_share(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> HotKeys:
    """Return the keys whose exact row count exceeds one shuffle partition's share of ``n_rows``.

    Use this for rows that are expensive to process, where a key far below the per-task limit can cause a straggler.
    """
    spark = df.sparkSession
    threshold = min(
        max(n_rows // get_shuffle_partitions(spark), MIN_FAIR_SHARE),
        get_rows_per_task(spark),
    )
    if n_rows <= threshold:
        return HotKeys(keys)
    return _find_keys_above_threshold(df, keys, threshold)


def _find_keys_above_threshold(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> HotKeys:
    n_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys_df = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(
            F.struct(*keys).alias(_HOT_KEY_COLUMN),
            F.ceil(F.col("count") / threshold).alias("n_tasks"),
        )
    )
    # Materialize because both sides of a join must see the same sample.
    hot_keys_df, metrics = materialize_and_measure(
        hot_keys_df, n_tasks=F.sum("n_tasks")
    )
    if not metrics["n_tasks"]:
        return HotKeys(keys)
    split_counts_df = hot_keys_df.select(
        _HOT_KEY_COLUMN,
        (SPLITS_PER_TASK * F.least("n_tasks", F.lit(n_partitions))).alias(
            SPLIT_COUNT_COLUMN
        ),
    )
    return HotKeys(
        keys, split_counts_df, min(metrics["n_tasks"], SPLITS_PER_TASK * n_partitions)
    )
