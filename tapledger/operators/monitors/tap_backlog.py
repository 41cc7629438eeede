"""Monitor for queued taps that are overdue for registration."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.times import timestamp_literal, seconds_between
from tapledger.notify import CRITICAL, OK, Notify, log_figures
from tapledger.operators.monitors.targets import (
    resolve_monitor_targets,
    get_active_tap_sections,
)
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sources.tables import Source, read_tables


def evaluate_backlogs(
    config: DataFrame, operators: DataFrame, queue: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the count and oldest timestamp of queued taps over the age limit, per section and operator.

    A backlog is critical if it exceeds ``mintaps``, which despite its name is the maximum allowed. Age
    limits are whole minutes, so the queue is pre-aggregated by age in minutes (rounded up) before it is
    joined to the sections.
    """
    age_minutes = F.ceil(seconds_between("server_dttm", timestamp_literal(as_of)) / 60)
    counts_by_age = queue.groupBy(
        F.col("oper_id").alias("queued_for"), age_minutes.alias("age_minutes")
    ).agg(F.count("*").alias("n_taps"), F.min("server_dttm").alias("oldest_dttm"))
    is_overdue = (F.col("queued_for") == F.col("oper_id")) & (
        F.col("age_minutes") > F.col("tap_age_minutes")
    )
    exceeds_threshold = F.col("n_waiting") > F.col("mintaps")
    return (
        resolve_monitor_targets(get_active_tap_sections(config), operators)
        .join(counts_by_age, is_overdue, "left")
        .groupBy("section", "oper_id", "code", "mintaps")
        .agg(
            F.coalesce(F.sum("n_taps"), F.lit(0)).alias("n_waiting"),
            F.min("oldest_dttm").alias("oldest_dttm"),
        )
        .withColumn("finding", F.when(exceeds_threshold, "backlog").otherwise("ok"))
        .withColumn("severity", F.when(exceeds_threshold, CRITICAL).otherwise(OK))
    )


def exceeds_any_age_limit(config: DataFrame, as_of: datetime) -> Column:
    """Return a predicate matching queued taps that exceed the age limit of any active section."""
    [min_age_limit] = (
        get_active_tap_sections(config).agg(F.min("tap_age_minutes")).first()
    )
    return (
        F.lit(False)
        if min_age_limit is None
        else seconds_between("server_dttm", timestamp_literal(as_of))
        > 60 * min_age_limit
    )


def notify_backlog_status(findings: DataFrame, notify: Notify) -> DataFrame:
    """Report the overall status and critical operator codes, and return the materialized findings."""
    findings, metrics = materialize_and_measure(
        findings,
        status=F.coalesce(F.max("severity"), F.lit(OK)),
        critical_codes=F.sort_array(
            F.collect_set(F.when(F.col("severity") == CRITICAL, F.col("code")))
        ),
    )
    notify(**metrics)
    return findings


def tap_backlog_monitor(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    notify: Notify = log_figures
) -> DataFrame:
    """Alert on operators that have too many taps overdue for registration."""
    findings = evaluate_backlogs(
        *read_tables(spark, source, "monitor_config", "operators", "tap_temp"), as_of
    )
    return notify_backlog_status(findings, notify).select(
        "section", "oper_id", "code", "n_waiting", "mintaps", "finding", "severity"
    )
