"""The day closing report: run outcomes and cleared amounts for each business day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.payments import CLEARING, PAYMENT, run_kind
from tapledger.functions.times import is_in_date_range
from tapledger.notify import Notify, log_figures
from tapledger.plans.lineage import materialize
from tapledger.sinks.csv_reports import write_csv_reports
from tapledger.sources.tables import Source, read_tables

_DAY_KEY = ["oper_id", "business_date"]
_METRIC_COLUMNS = ["n_windows", "n_unpaid", "amount_to_settle", "amount_settled"]


def summarise_day_closings(
    runs: DataFrame, items: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the first runs' stages and the cleared window totals per operator, business date and currency.

    Windows are deduplicated because they usually appear in both a numbered run and the final run.
    """
    runs = runs.dropna(subset=_DAY_KEY).withColumn("kind", run_kind())
    stages = runs.groupBy(*_DAY_KEY).agg(
        *[
            F.min_by(
                F.lower("clearing_stage"),
                F.when(F.col("kind") == kind, F.col("cld_id")),
            ).alias(f"{kind}_stage")
            for kind in (CLEARING, PAYMENT)
        ]
    )
    clearing_runs = runs.filter(F.col("kind") == CLEARING).select(
        F.col("cld_id").alias("clearing_day_id"), *_DAY_KEY
    )
    cleared_windows = (
        items.select("clearing_day_id", F.col("paywindow_id").alias("pwid"))
        .join(clearing_runs, "clearing_day_id")
        .select(*_DAY_KEY, "pwid")
        .distinct()
    )
    amounts = windows.select(
        "pwid", "currency", "amount_to_settle", "amount_settled"
    ).fillna(0)
    totals = (
        cleared_windows.join(amounts, "pwid")
        .groupBy(*_DAY_KEY, "currency")
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(F.col("amount_settled") < F.col("amount_to_settle")).alias(
                "n_unpaid"
            ),
            F.sum("amount_to_settle").alias("amount_to_settle"),
            F.sum("amount_settled").alias("amount_settled"),
        )
    )
    return (
        stages.join(totals, _DAY_KEY, "left")
        .fillna(0, subset=_METRIC_COLUMNS)
        .select(
            *_DAY_KEY, "currency", "clearing_stage", "payment_stage", *_METRIC_COLUMNS
        )
    )


def day_closing_report(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Report the clearing result, payment result and settlement amounts per operator and business day.

    Writes one CSV report per business date. A rerun overwrites the dates it covers.
    """
    runs, items, windows = read_tables(
        spark, source, "clearing_day", "clearing_item", "pay_window"
    )
    date_filter = is_in_date_range("business_date", first_day, last_day)
    report = materialize(
        summarise_day_closings(runs.filter(date_filter), items, windows)
    )
    folder = get_job_folder(spark, out, "day_closing_report")
    write_csv_reports(
        report,
        folder,
        split_by=["business_date"],
        order=["oper_id", "currency"],
        covers=date_filter,
    )
    notify(folder=folder)
    return report
