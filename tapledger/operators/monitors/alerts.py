"""Monitoring checks scheduled every ten minutes, and the alerts they raise and clear.

Each run evaluates all checks due since the previous run. It reads the tap queue, recent failures and open alerts, so
its cost does not grow with the history. The run's alerts are written as a single version that also serves as its
checkpoint, so each run commits atomically.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder, matching, read_metadata, write_note
from tapledger.functions.times import EPOCH, Period, timestamp_literal, seconds_between
from tapledger.notify import CRITICAL, OK, WARNING, Notify, log_figures
from tapledger.operators.monitors.targets import (
    resolve_monitor_targets,
    get_active_tap_sections,
)
from tapledger.operators.monitors.temp_failures import (
    BURST_WINDOW,
    BURST_THRESHOLD,
    get_operator_temp_failures,
)
from tapledger.sinks.append_once import create_empty_df
from tapledger.sinks.versions import Version, list_complete_versions, new_version
from tapledger.sources.schemas import INT, LONG, TEXT, TIMESTAMP, record
from tapledger.sources.tables import Source, read_table, read_tables

CHECK_INTERVAL = timedelta(minutes=10)
SEVERITIES = {"tap_backlog": CRITICAL, "temp_fail": WARNING}

ALERT_SCHEMA = record(
    check_name=TEXT,
    section=TEXT,
    oper_id=LONG,
    resp_code=INT,
    raised_dttm=TIMESTAMP,
    cleared_dttm=TIMESTAMP,
    peak=LONG,
)
# Key columns that identify the subject of an alert.
_ALERT_KEY = ALERT_SCHEMA.names[:4]
_PROGRESS_FILE = "_progress.json"
_CHECK_INTERVAL_SECONDS = int(CHECK_INTERVAL.total_seconds())


@dataclass(frozen=True)
class CheckSchedule:
    """A schedule of ``count`` consecutive checks, indexed from 0 and starting at ``first``."""

    first: datetime
    count: int

    @property
    def last(self) -> datetime:
        """The timestamp of the last check."""
        return self.first + (self.count - 1) * CHECK_INTERVAL

    def time_of(self, check_index: Column) -> Column:
        """Return the timestamp of the check at ``check_index``."""
        return timestamp_literal(self.first) + (
            check_index * _CHECK_INTERVAL_SECONDS
        ).cast("interval second")

    def seconds_to(self, timestamp_col: str) -> Column:
        """Return the seconds elapsed from the first check to ``timestamp_col``."""
        return seconds_between(timestamp_literal(self.first), timestamp_col)


def find_failure_breaches(
    auths: DataFrame, operators: DataFrame, schedule: CheckSchedule
) -> DataFrame:
    """Return each temporary failure ``count`` above the threshold, per check, operator and response code.

    Failures that fall in the same range of checks are pre-aggregated before being exploded to one row per check.
    """
    period = Period(schedule.first - BURST_WINDOW, schedule.last)
    offset_secs = schedule.seconds_to("timestmp")
    lookback_secs = int(BURST_WINDOW.total_seconds())
    first_index = F.greatest(
        F.ceil(offset_secs / _CHECK_INTERVAL_SECONDS).cast("long"), F.lit(0)
    )
    last_index = F.least(
        F.floor((offset_secs + lookback_secs) / _CHECK_INTERVAL_SECONDS).cast("long"),
        F.lit(schedule.count - 1),
    )
    return (
        get_operator_temp_failures(auths.filter(period.holds("timestmp")), operators)
        .groupBy(
            "oper_id", "resp_code", first_index.alias("first"), last_index.alias("last")
        )
        .count()
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .groupBy(
            F.lit("temp_fail").alias("check_name"), "oper_id", "resp_code", "number"
        )
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > BURST_THRESHOLD)
    )


def find_backlog_breaches(
    config: DataFrame, operators: DataFrame, queue: DataFrame, schedule: CheckSchedule
) -> DataFrame:
    """Return each overdue tap ``count`` above the section's threshold, per check, section and operator.

    Age limits are whole minutes, so the queue is pre-aggregated into one-minute buckets. Each bucket is assigned to
    the first check at which it is overdue, and a running sum over the checks gives the backlog.
    """
    targets = resolve_monitor_targets(get_active_tap_sections(config), operators)
    minute_bucket = (
        F.floor(schedule.seconds_to("server_dttm") / 60).cast("long").alias("minute")
    )
    first_overdue_index = (
        F.floor(
            (F.col("minute") + F.col("tap_age_minutes")) * 60 / _CHECK_INTERVAL_SECONDS
        )
        + 1
    )
    newly_overdue = (
        targets.join(queue.groupBy("oper_id", minute_bucket).count(), "oper_id")
        .filter(first_overdue_index < schedule.count)
        .withColumn("number", F.greatest(first_overdue_index, F.lit(0)))
    )
    check_spine = targets.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(schedule.count - 1)))
    )
    cumulative_window = Window.partitionBy("section", "oper_id").orderBy("number")
    return (
        check_spine.unionByName(newly_overdue, allowMissingColumns=True)
        .groupBy(
            F.lit("tap_backlog").alias("check_name"),
            "section",
            "oper_id",
            "mintaps",
            "number",
        )
        .agg(F.sum("count").alias("turned_old"))
        .withColumn(
            "count", F.coalesce(F.sum("turned_old").over(cumulative_window), F.lit(0))
        )
        .filter(F.col("count") > F.col("mintaps"))
        .drop("mintaps", "turned_old")
    )


def merge_breaches_into_alerts(
    open_alerts: DataFrame, breaches: DataFrame, schedule: CheckSchedule
) -> DataFrame:
    """Merge consecutive breaches into one alert (gaps and islands). An open alert counts as a breach at index -1."""
    check_index = F.col("number")
    carried_over = open_alerts.select(
        *_ALERT_KEY,
        F.lit(-1).alias("number"),
        "raised_dttm",
        F.col("peak").alias("count"),
    )
    island_id = check_index - F.row_number().over(
        Window.partitionBy(*_ALERT_KEY).orderBy(check_index)
    )
    next_index = F.max(check_index) + 1
    return (
        breaches.withColumn("raised_dttm", schedule.time_of(check_index))
        .unionByName(carried_over)
        .withColumn("series", island_id)
        .groupBy(*_ALERT_KEY, "series")
        .agg(
            F.min("raised_dttm").alias("raised_dttm"),
            F.when(next_index < schedule.count, schedule.time_of(next_index)).alias(
                "cleared_dttm"
            ),
            F.max("count").alias("peak"),
        )
        .drop("series")
    )


def _get_latest_run(spark: SparkSession, store_path: str) -> list[Version]:
    """Return a list containing the latest run, if any. Runs are partitioned by day to keep file listings small."""
    day_paths = reversed(matching(spark, f"{store_path}/*"))
    return next(
        filter(
            None, (list_complete_versions(spark, day_path) for day_path in day_paths)
        ),
        [],
    )[-1:]


def _read_run_alerts(spark: SparkSession, runs: list[Version]) -> DataFrame:
    return (
        spark.read.schema(ALERT_SCHEMA).parquet(*[run.path for run in runs])
        if runs
        else create_empty_df(spark, ALERT_SCHEMA)
    )


def read_alert_history(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per stored alert: cleared alerts from all runs, plus open alerts from the latest run."""
    cleared = _read_run_alerts(
        spark, list_complete_versions(spark, f"{store_path}/*")
    ).filter("cleared_dttm IS NOT NULL")
    return cleared.unionByName(
        _read_run_alerts(spark, _get_latest_run(spark, store_path)).filter(
            "cleared_dttm IS NULL"
        )
    )


def _notify_alerts(alerts: DataFrame, schedule: CheckSchedule, notify: Notify) -> None:
    """Report the overall status and the alerts raised and cleared in this run.

    Collecting is safe: the row count is bounded by checks times monitored operators and codes, regardless of traffic.
    """
    alert_records = [
        row.asDict() for row in alerts.orderBy("raised_dttm", *_ALERT_KEY).collect()
    ]
    open_alerts = [alert for alert in alert_records if alert["cleared_dttm"] is None]
    notify(
        status=max(
            (SEVERITIES[alert["check_name"]] for alert in open_alerts), default=OK
        ),
        n_checks=schedule.count,
        n_open=len(open_alerts),
        raised=[
            alert for alert in alert_records if alert["raised_dttm"] >= schedule.first
        ],
        cleared=[alert for alert in alert_records if alert["cleared_dttm"] is not None],
    )


def ten_minute_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    first_check: datetime | None = None,
    history: bool = False,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Run the backlog and temporary-failure checks that are due, and report the alerts raised and cleared.

    Checks are scheduled every ten minutes up to ``as_of``. The first run for a given ``out`` starts at ``first_check``,
    by default the latest ten-minute boundary; later runs resume from the checkpoint. Open alerts are carried over, not
    raised again. Notification is at-least-once: it happens before the commit, so if it fails, the next run resends it.
    Returns the alerts that were open during this run, or the full alert history if ``history`` is set.
    """
    store_path = get_job_folder(spark, out, "ten_minute_alerts")
    previous_run = _get_latest_run(spark, store_path)
    start_time = first_check or as_of - (as_of - EPOCH) % CHECK_INTERVAL
    if previous_run:
        start_time = (
            datetime.fromisoformat(
                read_metadata(spark, f"{previous_run[0].path}/{_PROGRESS_FILE}")[
                    "last_check"
                ]
            )
            + CHECK_INTERVAL
        )
    schedule = CheckSchedule(
        start_time, max((as_of - start_time) // CHECK_INTERVAL + 1, 0)
    )
    alerts = _read_run_alerts(spark, previous_run).filter("cleared_dttm IS NULL")
    if not schedule.count:
        _notify_alerts(alerts, schedule, notify)
        return read_alert_history(spark, store_path) if history else alerts

    config, operators, queue = read_tables(
        spark, source, "monitor_config", "operators", "tap_temp"
    )
    auths = read_table(
        spark, source, "auth_tx", Period(schedule.first - BURST_WINDOW, schedule.last)
    )
    breaches = find_failure_breaches(auths, operators, schedule).unionByName(
        find_backlog_breaches(config, operators, queue, schedule),
        allowMissingColumns=True,
    )
    with new_version(spark, f"{store_path}/{schedule.last.date()}", "run") as run:
        merge_breaches_into_alerts(alerts, breaches, schedule).write.parquet(run.path)
        write_note(
            spark,
            f"{run.path}/{_PROGRESS_FILE}",
            {"last_check": schedule.last.isoformat()},
        )
        alerts = spark.read.schema(ALERT_SCHEMA).parquet(run.path)
        _notify_alerts(alerts, schedule, notify)
    return read_alert_history(spark, store_path) if history else alerts
