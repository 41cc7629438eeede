"""Monthly operator traffic and terminal activity reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.payments import (
    ADDED,
    normalized_card_token,
    is_approved,
    is_owing,
    operator_filter,
)
from tapledger.functions.times import Period
from tapledger.notify import Notify, log_figures
from tapledger.operators.lookups.transit_operators import get_registered_terminals
from tapledger.plans.lineage import materialize
from tapledger.sinks.csv_reports import write_csv_reports
from tapledger.sources.tables import Source, read_table, read_tables

_TERMINAL_KEY = ["oper_id", "term_id"]


def summarise_operator_traffic(
    operators: DataFrame,
    taps: DataFrame,
    windows: DataFrame,
    auths: DataFrame,
    denylist_log: DataFrame,
    period: Period,
) -> DataFrame:
    """Count taps, cards, windows, debts, authorisations and newly denied cards per operator."""
    metric_dfs = [
        taps.filter(period.holds("server_dttm"))
        .select("tapid", "oper_id", normalized_card_token())
        .distinct()
        .groupBy("oper_id")
        .agg(F.count("*").alias("n_taps"), F.count_distinct("token").alias("n_cards")),
        windows.filter(period.holds("open_dttm"))
        .groupBy("oper_id")
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(is_owing()).alias("n_debt_windows"),
        ),
        auths.filter(period.holds("timestmp"))
        .groupBy("oper_id")
        .agg(
            F.count("*").alias("n_auths"),
            F.count_if(~is_approved()).alias("n_failed_auths"),
        ),
        denylist_log.filter(period.holds("dttm") & (F.col("type") == ADDED))
        .groupBy("oper_id")
        .agg(F.count_distinct(F.lower("token")).alias("n_cards_denied")),
    ]
    report = operators.select("oper_id", "code")
    for metric_df in metric_dfs:
        report = report.join(metric_df, "oper_id", "left")
    return report.fillna(0)


def summarise_terminal_activity(
    taps: DataFrame, operators: DataFrame, month: date
) -> DataFrame:
    """Return each terminal's monthly tap metrics and status: ``active``, ``idle`` or ``unlisted``."""
    # Count active days with a day-of-month bitmask to avoid a second distinct aggregation.
    day_bit = F.expr("shiftleft(1L, dayofmonth(server_dttm))")
    activity = (
        taps.filter(Period.of_month(month).holds("server_dttm"))
        .dropna(subset=_TERMINAL_KEY)
        .select("tapid", *_TERMINAL_KEY, normalized_card_token(), "server_dttm")
        .distinct()
        .groupBy(*_TERMINAL_KEY)
        .agg(
            F.count("*").alias("n_taps"),
            F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("n_days"),
            F.count_distinct("token").alias("n_cards"),
            F.max("server_dttm").alias("last_tap_dttm"),
        )
    )
    registered_terminals = get_registered_terminals(operators).select(
        *_TERMINAL_KEY, F.lit(True).alias("listed")
    )
    status = (
        F.when(F.col("n_taps").isNull(), "idle")
        .when(F.col("listed"), "active")
        .otherwise("unlisted")
    )
    return (
        activity.join(registered_terminals, _TERMINAL_KEY, "full")
        .select(
            *_TERMINAL_KEY,
            status.alias("status"),
            "n_taps",
            "n_days",
            "n_cards",
            "last_tap_dttm",
        )
        .fillna(0)
    )


def monthly_operator_report(
    spark: SparkSession,
    source: Source,
    *,
    month: date = defaults.REPORT_MONTH,
    oper_ids: Sequence[int] | None = None,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Report each operator's traffic in a month. Writes one CSV report, which a rerun overwrites."""
    period = Period.of_month(month)
    first_day = month.replace(day=1)
    table_names = ("operators", "tap", "pay_window", "auth_tx", "stoplist_inc")
    tables = [
        df.filter(operator_filter(oper_ids))
        for df in read_tables(spark, source, *table_names, during=period)
    ]
    report = materialize(
        summarise_operator_traffic(*tables, period).withColumn(
            "month", F.lit(first_day)
        )
    )
    folder = get_job_folder(spark, out, "monthly_operator_report")
    write_csv_reports(
        report,
        folder,
        split_by=["month"],
        order=["oper_id"],
        covers=F.col("month") == first_day,
    )
    notify(folder=f"{folder}/month={first_day}")
    return report.drop("month")


def active_terminal_report(
    spark: SparkSession,
    source: Source,
    *,
    month: date = defaults.REPORT_MONTH,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Report which terminals were active, idle or unregistered in a month.

    Writes one CSV report per operator in the ``month`` partition, which a rerun overwrites.
    """
    taps = read_table(spark, source, "tap", Period.of_month(month))
    report = materialize(
        summarise_terminal_activity(taps, read_table(spark, source, "operators"), month)
    )
    folder = f"{get_job_folder(spark, out, 'active_terminal_report')}/month={month.replace(day=1)}"
    write_csv_reports(report, folder, split_by=["oper_id"], order=["term_id"])
    notify(folder=folder)
    return report
