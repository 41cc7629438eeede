"""Monitors for yesterday's clearing and payment runs.

A missing run is the main alert condition, so every check starts from the expected runs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.payments import (
    CLEARING,
    PAYMENT,
    explode_run_kinds,
    is_single_operator,
    run_kind,
)
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import business_date
from tapledger.notify import CRITICAL, OK, WARNING, Notify, log_figures
from tapledger.operators.monitors.targets import (
    get_active_clearing_sections,
    resolve_monitor_targets,
)
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sinks.append_once import append_once
from tapledger.sources.tables import Source, read_tables

CRITICAL_LISTS = ("clearing_missing", "payment_missing", "payment_failed")
NON_CRITICAL_LISTS = (
    "clearing_to_send",
    "payment_to_send",
    "clearing_running",
    "payment_running",
)


def _with_first_runs(
    targets: DataFrame, runs: DataFrame, as_of: datetime, kind: Column
) -> DataFrame:
    """Expand each target to one row per ``kind`` and left-join the ID and lowercase stage of yesterday's first run."""
    first_runs = (
        runs.filter(F.col("business_date") == business_date(as_of))
        .groupBy("oper_id", kind.alias("kind"))
        .agg(
            F.min("cld_id").alias("cld_id"),
            F.min_by(F.lower("clearing_stage"), "cld_id").alias("stage"),
        )
    )
    return targets.withColumn("kind", explode_run_kinds()).join(
        first_runs, ["oper_id", "kind"], "left"
    )


def evaluate_runs(
    config: DataFrame, operators: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Assign a ``finding`` and ``severity`` to yesterday's clearing and payment runs for each monitored operator.

    Only directly monitored operators can have a failed payment. Stages that match no rule are ``unreported``.
    """
    stage = F.col("stage")
    is_payment = F.col("kind") == PAYMENT
    is_escalated = (stage == "tosend") & F.col("escalate_payment_tosend")
    finding = (
        F.when(stage.isNull(), "missing")
        .when(
            F.col("direct") & is_payment & ((stage == "failed") | is_escalated),
            "failed",
        )
        .when(stage == "tosend", "to_send")
        .when(stage == F.when(is_payment, "inprocess").otherwise("open"), "ok")
        .otherwise("unreported")
    )
    severity = (
        F.when(F.col("finding").isin("missing", "failed"), CRITICAL)
        .when(F.col("finding") == "to_send", WARNING)
        .otherwise(OK)
    )
    targets = resolve_monitor_targets(
        get_active_clearing_sections(config, as_of), operators
    )
    return (
        _with_first_runs(targets, runs, as_of, run_kind())
        .select(
            "section",
            "oper_id",
            "kind",
            "code",
            "direct",
            "stage",
            finding.alias("finding"),
        )
        .withColumn("severity", severity)
    )


def evaluate_runs_strict(
    config: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate runs like :func:`evaluate_runs`, but treat any unexpected stage as critical.

    Only direct targets are checked, and a run is a payment if its ``sequence`` is null.
    """
    stage = F.col("stage")
    finding = (
        F.when(stage.isNull(), "missing")
        .when(stage.isin("closed", "inprocess"), "ok")
        .when(stage == "tosend", "to_send")
        .otherwise("invalid_stage")
    )
    is_escalated = (F.col("kind") == CLEARING) & F.col("escalate_clearing_tosend")
    severity = (
        F.when(F.col("finding") == "ok", OK)
        .when((F.col("finding") != "to_send") | is_escalated, CRITICAL)
        .otherwise(WARNING)
    )
    targets = (
        get_active_clearing_sections(config, as_of)
        .withColumnRenamed("operid", "oper_id")
        .dropna(subset=["oper_id"])
    )
    kind = F.when(F.col("sequence").isNull(), PAYMENT).otherwise(CLEARING)
    return (
        _with_first_runs(targets, runs, as_of, kind)
        .withColumns({"business_date": F.lit(business_date(as_of)), "finding": finding})
        .select(
            "section",
            "kind",
            "oper_id",
            "business_date",
            "cld_id",
            "stage",
            "finding",
            severity.alias("severity"),
        )
    )


def find_runs_in_progress(
    operators: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the distinct operators and kinds of yesterday's runs still in progress, including unmonitored ones."""
    running = runs.filter(
        (F.col("business_date") == business_date(as_of))
        & isin_ignore_case("clearing_stage", "InProcess")
    )
    return (
        running.join(operators, "oper_id")
        .select("oper_id", "code", run_kind().alias("kind"))
        .distinct()
    )


def build_alert_lists(findings: DataFrame, running: DataFrame) -> DataFrame:
    """Build seven lists of operator codes, one per row, with a ``status`` based only on the critical lists.

    An escalated payment is listed both as failed and as waiting to be sent.
    """
    to_send = F.when(F.col("stage") == "tosend", "to_send")
    members = (
        findings.select(
            "code", "kind", F.explode(F.array("finding", to_send)).alias("state")
        )
        .unionByName(running.select("code", "kind", F.lit("running").alias("state")))
        .select("code", F.concat_ws("_", "kind", "state").alias("list"))
    )
    list_names = CRITICAL_LISTS + NON_CRITICAL_LISTS
    # The collected sets are bounded: at most one code per operator or section.
    alert_lists = members.agg(
        *[
            F.collect_set(F.when(F.col("list") == name, F.col("code"))).alias(name)
            for name in list_names
        ]
    )
    status = F.when(F.size(F.concat(*CRITICAL_LISTS)) > 0, CRITICAL).otherwise(OK)
    return (
        alert_lists.withColumn("status", status)
        .unpivot("status", list(list_names), "finding", "members")
        .select(
            "finding",
            F.array_join(F.sort_array("members"), ",").alias("codes"),
            F.size("members").cast("bigint").alias("n_codes"),
            "status",
        )
    )


def count_open_items_in_closed_runs(
    operators: DataFrame,
    runs: DataFrame,
    items: DataFrame,
    as_of: datetime,
    threshold: int = 1,
) -> DataFrame:
    """Count the open items in each of yesterday's closed clearing runs; ``threshold`` or more is critical."""
    closed_runs = (
        runs.filter(F.col("business_date") == business_date(as_of))
        .filter(isin_ignore_case("clearing_stage", "Closed") & (run_kind() == CLEARING))
        .join(operators.filter(is_single_operator()), "oper_id")
        .select("cld_id", "oper_id", "code", "business_date")
    )
    # Each operator has few runs per day. Collect their IDs so predicate pushdown can skip other days' items.
    run_ids = [row.cld_id for row in closed_runs.select("cld_id").collect()]
    open_item_counts = (
        items.filter(
            F.col("clearing_day_id").isin(run_ids)
            & isin_ignore_case("clearing_stage", "Open")
        )
        .groupBy(F.col("clearing_day_id").alias("cld_id"))
        .agg(F.count("*").alias("n_open"))
    )
    return (
        closed_runs.join(open_item_counts, "cld_id", "left")
        .fillna({"n_open": 0})
        .withColumn(
            "severity", F.when(F.col("n_open") >= threshold, CRITICAL).otherwise(OK)
        )
    )


def _max_severity(severity_col: str) -> Column:
    return F.coalesce(F.max(severity_col), F.lit(OK))


def clearing_run_status(
    spark: SparkSession, source: Source, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the status of yesterday's clearing and payment runs for each monitored operator."""
    return evaluate_runs(
        *read_tables(spark, source, "monitor_config", "operators", "clearing_day"),
        as_of,
    )


def clearing_monitor(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    notify: Notify = log_figures,
) -> DataFrame:
    """Check yesterday's runs for each monitored operator, and return seven alert lists with an overall status."""
    config, operators, runs = read_tables(
        spark, source, "monitor_config", "operators", "clearing_day"
    )
    alert_lists = build_alert_lists(
        evaluate_runs(config, operators, runs, as_of),
        find_runs_in_progress(operators, runs, as_of),
    )
    alert_lists, metrics = materialize_and_measure(
        alert_lists, status=_max_severity("status")
    )
    notify(**metrics)
    return alert_lists


def strict_clearing_monitor(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Check yesterday's runs against the strict rules, and append new critical findings to the alerts table.

    The check runs throughout the day, so stored findings are deduplicated per section, kind and business date.
    """
    findings = evaluate_runs_strict(
        *read_tables(spark, source, "monitor_config", "clearing_day"), as_of
    )
    findings, metrics = materialize_and_measure(
        findings, status=_max_severity("severity")
    )
    alerts_path = f"{get_job_folder(spark, out, 'strict_clearing_monitor')}/alerts"
    append_once(
        findings.filter(F.col("severity") == CRITICAL),
        alerts_path,
        ["section", "kind", "business_date", "finding"],
    )
    notify(**metrics, alerts=alerts_path)
    return findings


def open_items_monitor(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    threshold: int = 1,
    notify: Notify = log_figures,
) -> DataFrame:
    """Find clearing items left open in yesterday's closed clearing runs."""
    tables = read_tables(spark, source, "operators", "clearing_day", "clearing_item")
    runs = count_open_items_in_closed_runs(*tables, as_of, threshold)
    runs, metrics = materialize_and_measure(runs, status=_max_severity("severity"))
    notify(**metrics)
    return runs
