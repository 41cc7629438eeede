"""Running aggregates per key: row numbers, running sums and the last non-null value.

A window function sorts all rows of a key in one task, which is fine for non-skewed keys. Rows with hot keys
are instead range-partitioned by their sort order; each range is windowed independently and then combined with
the aggregates of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.plans.lineage import materialize
from tapledger.plans.skew import detect_hot_keys

_ORIGIN = "_origin"
_RANGE = "_range"
_RANK = "_rank"
_CARRIED = "_carried"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    include_current: bool = True,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregate columns, partitioned by ``keys`` and sorted by ``order``.

    Each entry in ``sums`` becomes the running sum of its integer expression, starting from 0. Each entry in
    ``lasts`` becomes the last non-null value of its expression. An as-of join is a union of both sides
    followed by one entry in ``lasts``. ``like`` is a cheaper DataFrame to sample for hot keys.
    """
    sums, lasts = sums or {}, lasts or {}
    hot_keys = detect_hot_keys(df if like is None else like, keys)
    df = df.withColumns({**sums, **lasts})
    aggregator = _RunningAggregator(list(sums), list(lasts), include_current)
    if not hot_keys:
        return aggregator.in_one_task(df, keys, order)
    non_skewed_df = aggregator.in_one_task(hot_keys.other_rows(df), keys, order)
    return non_skewed_df.unionByName(
        aggregator.in_ranges(hot_keys.hot_rows(df), keys, order, hot_keys.n_tasks)
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key, sorted by ``order``."""
    return with_running_aggregates(
        df, keys, order, sums={"position": F.lit(1)}, like=like
    )


class _RunningAggregator:
    """Replaces the named columns with their running aggregates."""

    def __init__(
        self, sums: list[str], lasts: list[str], include_current: bool
    ) -> None:
        self.sums = sums
        self.lasts = lasts
        self.frame_end = Window.currentRow if include_current else -1

    def in_one_task(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, self.frame_end)
        )
        sums = {
            name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in self.sums
        }
        lasts = {
            name: F.last(name, ignorenulls=True).over(window) for name in self.lasts
        }
        return df.withColumns({**sums, **lasts})

    def in_ranges(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        n_ranges: int,
    ) -> DataFrame:
        # The input partition ID breaks ties, so even many identical rows are distributed. Range boundaries
        # come from a sample, so materialize the result: both uses below must see the same ranges.
        partitioned_df = materialize(
            df.withColumn(_ORIGIN, F.spark_partition_id())
            .repartitionByRange(n_ranges, *keys, *order, _ORIGIN)
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {_RANGE: F.spark_partition_id(), _RANK: F.monotonically_increasing_id()}
            )
            .drop(_ORIGIN)
        )
        range_totals_df = partitioned_df.groupBy(*keys, _RANGE).agg(
            *[F.sum(name).alias(name) for name in self.sums],
            *[
                F.max_by(name, F.when(F.col(name).isNotNull(), F.col(_RANK))).alias(
                    name
                )
                for name in self.lasts
            ],
        )
        range_key = F.struct(*keys, _RANGE)
        preceding_totals_df = (
            _RunningAggregator(self.sums, self.lasts, include_current=False)
            .in_one_task(range_totals_df, keys, [_RANGE])
            .select(
                range_key.alias("_part"),
                F.struct(*self.sums, *self.lasts).alias(_CARRIED),
            )
        )
        sums = {name: F.col(name) + F.col(_CARRIED)[name] for name in self.sums}
        lasts = {name: F.coalesce(name, F.col(_CARRIED)[name]) for name in self.lasts}
        # Adjacent ranges share at most one key, so the broadcast side has fewer rows than hot keys plus ranges.
        return (
            self.in_one_task(partitioned_df, [*keys, _RANGE], [_RANK])
            .join(F.broadcast(preceding_totals_df), range_key == F.col("_part"))
            .withColumns({**sums, **lasts})
            .select(*df.columns)
        )
