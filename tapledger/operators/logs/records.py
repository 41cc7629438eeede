"""Filter log records by time, and join error records to the authorisations they reference."""

import re
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.log_lines import extract_timestamp
from tapledger.functions.times import Period
from tapledger.notify import Notify, log_figures
from tapledger.plans.joins import lookup_join, prefilter_by_keys
from tapledger.plans.lineage import materialize
from tapledger.plans.ordered import with_running_aggregates
from tapledger.sinks.versions import new_version
from tapledger.sources.tables import Source, read_table
from tapledger.sources.text_files import read_lines


def filter_log_records(lines: DataFrame, predicate: Column) -> DataFrame:
    """Return all lines of the records whose first line satisfies ``predicate``, a condition on ``line`` and ``stamp``.

    The output has ``file``, ``line_no``, ``log_dttm``, ``line`` and ``record_no``, the number of that first line.
    Lines before a file's first timestamp belong to no record and are dropped.
    """
    is_record_start = F.col("stamp").isNotNull()
    # Drop the text of a non-matching record's first line before the shuffle; only its position is needed.
    tagged_lines = lines.withColumn("stamp", extract_timestamp("line")).select(
        "file",
        "line_no",
        F.when(~is_record_start | predicate, F.col("line")).alias("line"),
        F.when(
            is_record_start, F.struct("line_no", "stamp", predicate.alias("wanted"))
        ).alias("record"),
    )
    return (
        with_running_aggregates(
            tagged_lines, ["file"], ["line_no"], lasts={"record": F.col("record")}
        )
        .filter("record.wanted")
        .select(
            "file",
            "line_no",
            F.col("record.stamp").alias("log_dttm"),
            "line",
            F.col("record.line_no").alias("record_no"),
        )
    )


def filter_records_by_time(lines: DataFrame, period: Period) -> DataFrame:
    """Return the lines of the records logged within a period. Timestamps need not be sorted or match either bound."""
    return filter_log_records(lines, period.holds("stamp")).drop("record_no")


def join_errors_to_authorisations(lines: DataFrame, auths: DataFrame) -> DataFrame:
    """Return each error record containing ``auth=<uuid>``, with its stack trace and any matching authorisation."""
    is_record_start = F.col("line_no") == F.col("record_no")
    uuid = F.regexp_extract("line", " auth=([^ ]*)", 1)
    referenced_uuids = lines.filter(F.col("line").contains(" auth=")).select(
        uuid.alias("uuid")
    )
    errors = (
        filter_log_records(
            lines, F.col("line").contains(" ERROR ") & F.col("line").contains(" auth=")
        )
        .withColumn("trace_line", F.when(~is_record_start, F.col("line")))
        .groupBy("file", "record_no", "log_dttm")
        .agg(
            F.max(F.when(is_record_start, uuid)).alias("uuid"),
            F.expr(
                "listagg(trace_line, chr(10)) WITHIN GROUP (ORDER BY line_no)"
            ).alias("trace"),
        )
    )
    auth_lookup = auths.select(
        "uuid",
        F.lit(True).alias("found"),
        "oper_id",
        "resp_code",
        F.col("timestmp").alias("auth_dttm"),
    )
    return (
        lookup_join(
            errors,
            prefilter_by_keys(auth_lookup, referenced_uuids, ["uuid"]),
            ["uuid"],
            like=referenced_uuids,
        )
        .fillna({"found": False})
        .withColumnRenamed("record_no", "line_no")
        .select(
            "file",
            "line_no",
            "log_dttm",
            "uuid",
            "trace",
            "found",
            "oper_id",
            "resp_code",
            "auth_dttm",
        )
    )


def log_time_slice(
    spark: SparkSession,
    source: Source,
    *,
    logs: str | None = None,
    day: date = date(2025, 3, 11),
    start: time = time(8),
    end: time = time(14, 30),
    name: str = "extract",
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Extract a time range from one day's worker logs, including stack traces.

    Reads the ``worker-<day>*`` files (plain or gzipped) under ``logs``, or else their archived lines. Writes
    the extract as the next version of ``name``, so an interrupted run is safe to retry. The output is gzipped
    part files, to be read in file name order.
    """
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"{name!r} is not a plain file name")
    period = Period(datetime.combine(day, start), datetime.combine(day, end))
    extract = materialize(
        filter_records_by_time(
            read_lines(spark, source, "log", logs, f"worker-{day}"), period
        )
    )
    with new_version(
        spark, f"{get_job_folder(spark, out, 'log_time_slice')}/{name}", "extract"
    ) as folder:
        extract.orderBy("file", "line_no").select("line").write.text(
            folder.path, compression="gzip"
        )
    notify(folder=folder.path)
    return extract


def log_auth_correlation(
    spark: SparkSession, source: Source, *, logs: str | None = None
) -> DataFrame:
    """Join worker log error records, with their stack traces, to the authorisations they reference."""
    return join_errors_to_authorisations(
        read_lines(spark, source, "log", logs), read_table(spark, source, "auth_tx")
    )
