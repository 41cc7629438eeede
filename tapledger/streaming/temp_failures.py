"""Detect bursts of temporary authorisation failures over sliding windows."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger.folders import get_job_folder, matching
from tapledger.functions.times import Period, slot_number
from tapledger.operators.monitors.temp_failures import (
    BURST_WINDOW,
    BURST_THRESHOLD,
    MAX_EXCERPT_LENGTH,
    get_operator_temp_failures,
    summarise_failures,
)
from tapledger.sinks.append_once import append_rows, read_parquet_or_empty
from tapledger.sources.schemas import (
    DATE,
    DAY_PARTITION_COLUMN,
    INT,
    LONG,
    TEXT,
    record,
)
from tapledger.sources.tables import Source, read_table
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.running import StreamHandle, day_partition_glob, start
from tapledger.streaming.spans import MINUTE, SlidingWindows, slot_start

SLIDE = timedelta(minutes=10)
ALL_TIME = Period(datetime.min, datetime.max)

_FAILURE_KEY_SCHEMA = record(
    oper_id=LONG, resp_code=INT, resp_message=TEXT, resp_core=TEXT
)
_FAILURE_COUNT_SCHEMA = StructType(
    [*_FAILURE_KEY_SCHEMA, *record(minute=LONG, times=LONG, batch=LONG)]
).add(DAY_PARTITION_COLUMN, DATE)


def start_temp_failures_stream(
    auths: DataFrame,
    operators: DataFrame,
    folder: str,
    *,
    window: timedelta = BURST_WINDOW,
    slide: timedelta = SLIDE,
    threshold: int = BURST_THRESHOLD,
    every: timedelta | None = None,
) -> StreamHandle:
    """Maintain a summary of temporary failures per operator, response code and sliding window.

    The query is stateless. Each batch appends its per-minute counts to their event-date partitions, so a failure is
    stored once, late data is always counted, and nothing is rewritten. Windows are computed at read time, so
    ``window`` and ``slide`` may change between runs. ``read(period)`` returns the windows that overlap a period and
    scans only the partitions they cover.
    """
    spark = auths.sparkSession
    windows = SlidingWindows(window, slide)
    counts_path = f"{folder}/tallies"
    failures = get_operator_temp_failures(
        auths.dropna(subset=["timestmp"]), operators
    ).select(
        "oper_id",
        "resp_code",
        F.substring("resp_message", 1, MAX_EXCERPT_LENGTH).alias("resp_message"),
        "resp_core",
        slot_number("timestmp", MINUTE).cast("bigint").alias("minute"),
        F.to_date("timestmp").alias(DAY_PARTITION_COLUMN),
    )

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("times"))
        append_rows(
            counts.withColumn("batch", F.lit(batch_id).cast("bigint")).hint(
                "rebalance", DAY_PARTITION_COLUMN
            ),
            counts_path,
            [DAY_PARTITION_COLUMN],
        )

    def read_summary(period: Period = ALL_TIME) -> DataFrame:
        window_indices = windows.meeting(period.start, period.end)
        return _aggregate_by_window(
            _read_stored_counts(spark, counts_path, windows, window_indices),
            windows,
            window_indices,
            threshold,
        )

    return StreamHandle(
        start(failures.writeStream.foreachBatch(append_counts), folder, every),
        read_summary,
    )


def _read_stored_counts(
    spark: SparkSession,
    counts_path: str,
    windows: SlidingWindows,
    window_indices: range,
) -> DataFrame:
    """Read the per-minute counts from the day partitions that overlap the requested windows."""

    def overlaps_windows(day: date) -> bool:
        day_period = Period.of_days(day, day)
        day_window_indices = windows.meeting(day_period.start, day_period.end)
        return (
            day_window_indices.start < window_indices.stop
            and window_indices.start < day_window_indices.stop
        )

    days = {
        date.fromisoformat(path.rpartition("=")[2])
        for path in matching(spark, f"{counts_path}/{DAY_PARTITION_COLUMN}=*")
    }
    # Deduplicate, since a batch replayed after a restart appends identical rows.
    return read_parquet_or_empty(
        spark,
        counts_path,
        _FAILURE_COUNT_SCHEMA,
        day_partition_glob(set(filter(overlaps_windows, days))),
    ).distinct()


def _aggregate_by_window(
    counts: DataFrame, windows: SlidingWindows, window_indices: range, threshold: int
) -> DataFrame:
    """Summarise failures per window, pre-aggregating minutes that share the same windows before the explode."""
    first_index, last_index = windows.holding(F.col("minute"))
    index_bounds = {
        "first": F.greatest(first_index, F.lit(window_indices[0])),
        "last": F.least(last_index, F.lit(window_indices[-1])),
    }
    grouped = (
        counts.withColumns(index_bounds)
        .filter("first <= last")
        .groupBy(*_FAILURE_KEY_SCHEMA.names, *index_bounds)
        .agg(F.sum("times").alias("times"))
        .withColumn("span", F.explode(F.sequence(*index_bounds)))
        .groupBy("oper_id", "resp_code", "span")
    )
    window_start = slot_start("span", windows.slide)
    return summarise_failures(grouped, threshold, F.col("times")).select(
        "oper_id",
        "resp_code",
        window_start.alias("span_start"),
        (window_start + windows.window).alias("span_end"),
        "n_failures",
        "flagged",
        "messages",
        "cores",
    )


def temp_fail_stream(
    spark: SparkSession,
    source: Source,
    *,
    feeds: str | None = None,
    window: timedelta = BURST_WINDOW,
    slide: timedelta = SLIDE,
    threshold: int = BURST_THRESHOLD,
    since: datetime = ALL_TIME.start,
    until: datetime = ALL_TIME.end,
    out: str | None = None,
) -> DataFrame:
    """Monitor temporary authorisation failures, by default over two-hour windows that slide every ten minutes.

    Returns the windows that overlap the period from ``since`` to ``until``. A scheduled check can pass ``since`` to
    read only recent partitions, however long the history is.
    """
    folder = get_job_folder(spark, out, "temp_fail_stream")
    auths = read_table_stream(spark, source, "auth_tx", feeds)
    operators = read_table(spark, source, "operators")
    stream = start_temp_failures_stream(
        auths, operators, folder, window=window, slide=slide, threshold=threshold
    )
    return stream.finish(Period(since, until))
