"""Streaming counts of warnings and errors in the worker logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.log_lines import extract_level, extract_timestamp
from tapledger.functions.times import slot_number
from tapledger.sources.tables import Source
from tapledger.streaming.feeds import read_log_stream
from tapledger.streaming.running import StreamHandle, materialize_aggregate
from tapledger.streaming.spans import slot_start

WINDOW_DURATION = timedelta(minutes=5)


def start_log_levels_stream(
    lines: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamHandle:
    """Maintain line, warning and error counts and the first error time per five-minute window.

    Lines without a timestamp are dropped, but late lines are always counted. The state holds one row per window,
    regardless of input volume.
    """
    parsed = lines.select(
        extract_timestamp("line").alias("stamp"), extract_level("line").alias("level")
    )
    is_error = F.col("level") == "ERROR"
    counts = (
        parsed.dropna(subset=["stamp"])
        .groupBy(
            slot_start(slot_number("stamp", WINDOW_DURATION), WINDOW_DURATION).alias(
                "span_start"
            )
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("level") == "WARN").alias("n_warnings"),
            F.count_if(is_error).alias("n_errors"),
            F.min(F.when(is_error, F.col("stamp"))).alias("first_error_dttm"),
        )
    )
    return materialize_aggregate(counts, ["span_start"], folder, every)


def log_error_stream(
    spark: SparkSession,
    source: Source,
    *,
    logs: str | None = None,
    out: str | None = None
) -> DataFrame:
    """Stream the worker logs and count warnings and errors per five-minute window."""
    folder = get_job_folder(spark, out, "log_error_stream")
    return start_log_levels_stream(
        read_log_stream(spark, source, logs), folder
    ).finish()
