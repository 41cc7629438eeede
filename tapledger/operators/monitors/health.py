"""Health check that combines the clearing and tap backlog checks into one overall status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.text import join_sorted
from tapledger.functions.times import timestamp_literal
from tapledger.notify import CRITICAL, OK, Notify, log_figures
from tapledger.operators.monitors.clearing import evaluate_runs
from tapledger.operators.monitors.tap_backlog import evaluate_backlogs
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sinks.append_once import append_once
from tapledger.sources.tables import Source, read_tables

CHECKS = ("clearing", "tap_backlog")
# The overall status if any check is critical.
FAILED = 1


def find_critical_targets(
    run_findings: DataFrame, backlog_findings: DataFrame
) -> DataFrame:
    """Return one row per check and critical target, with a human-readable reason."""
    is_critical = F.col("severity") == CRITICAL
    target_cols = ["section", "oper_id", "code"]
    critical_runs = (
        run_findings.filter(is_critical)
        .groupBy(F.lit("clearing").alias("check_name"), *target_cols)
        .agg(
            join_sorted(F.collect_set(F.concat_ws(" ", "kind", "finding"))).alias(
                "detail"
            )
        )
    )
    critical_backlogs = backlog_findings.filter(is_critical).select(
        F.lit("tap_backlog").alias("check_name"),
        *target_cols,
        F.format_string("%d taps waiting, %d allowed", "n_waiting", "mintaps").alias(
            "detail"
        ),
    )
    return critical_runs.unionByName(critical_backlogs)


def summarise_health(critical_targets: DataFrame) -> DataFrame:
    """Return the critical target count and status for each check, plus an ``overall`` row."""
    counts = critical_targets.agg(
        *[F.count_if(F.col("check_name") == name).alias(name) for name in CHECKS],
        F.count("*").alias("overall"),
    )
    status = (
        F.when(F.col("n_critical") == 0, OK)
        .when(F.col("check_name") == "overall", FAILED)
        .otherwise(CRITICAL)
    )
    return counts.unpivot([], counts.columns, "check_name", "n_critical").withColumn(
        "status", status
    )


def health_check_runner(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Run the clearing and tap backlog checks, log critical findings and report the overall status."""
    table_names = ("monitor_config", "operators", "clearing_day", "tap_temp")
    config, operators, runs, queue = read_tables(spark, source, *table_names)
    critical_targets = find_critical_targets(
        evaluate_runs(config, operators, runs, as_of),
        evaluate_backlogs(config, operators, queue, as_of),
    )
    critical_targets, metrics = materialize_and_measure(
        critical_targets, n_critical=F.count("*")
    )
    error_log_path = f"{get_job_folder(spark, out, 'health_check_runner')}/error_log"
    if metrics["n_critical"]:
        log_entries = critical_targets.withColumns(
            {"as_of": timestamp_literal(as_of), "day": F.lit(as_of.date())}
        )
        dedup_keys = ["as_of", "check_name", "section", "oper_id"]
        append_once(
            log_entries,
            error_log_path,
            dedup_keys,
            split_by=["day"],
            near=f"day={as_of.date()}",
        )
    notify(status=FAILED if metrics["n_critical"] else OK, error_log=error_log_path)
    return summarise_health(critical_targets)
