"""Track the latest tap per terminal and detect inactive terminals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.times import timestamp_literal, descending_time_key
from tapledger.sources.tables import Source
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.running import StreamHandle, materialize_aggregate

_TERMINAL_KEY = ["oper_id", "term_id"]


def start_last_taps_stream(
    taps: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamHandle:
    """Maintain each terminal's latest tap, breaking ties by lowest tap id. The state holds one row per terminal."""
    last_taps = (
        taps.dropna(subset=[*_TERMINAL_KEY, "server_dttm"])
        .groupBy(*_TERMINAL_KEY)
        .agg(
            F.min(
                F.struct(
                    descending_time_key("server_dttm").alias("age"),
                    "tapid",
                    "server_dttm",
                )
            ).alias("tap")
        )
        .select(
            *_TERMINAL_KEY,
            F.col("tap.server_dttm").alias("last_seen_dttm"),
            F.col("tap.tapid").alias("last_tapid"),
        )
    )
    return materialize_aggregate(last_taps, _TERMINAL_KEY, folder, every)


def with_silent_flag(
    last_taps: DataFrame, clock: datetime, patience: timedelta
) -> DataFrame:
    """Add a ``silent`` flag for terminals that have been inactive for longer than ``patience`` as of ``clock``.

    The flag is computed at read time, so it can change without any new input.
    """
    return last_taps.withColumn(
        "silent", F.col("last_seen_dttm") < timestamp_literal(clock - patience)
    )


def silent_terminals_stream(
    spark: SparkSession,
    source: Source,
    *,
    feeds: str | None = None,
    clock: datetime = defaults.CLOCK,
    patience: timedelta = timedelta(hours=24),
    out: str | None = None,
) -> DataFrame:
    """Keep each terminal's latest tap up to date and flag inactive terminals."""
    folder = get_job_folder(spark, out, "silent_terminals_stream")
    last_taps = start_last_taps_stream(
        read_table_stream(spark, source, "tap", feeds), folder
    ).finish()
    return with_silent_flag(last_taps, clock, patience)
