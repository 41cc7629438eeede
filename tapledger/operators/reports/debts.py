"""Daily debt reports: pay windows in debt and their authorisation attempts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.payments import (
    OWING_STAGES,
    REPORTED_DEBT_STAGES,
    normalized_card_token,
    to_major_units,
    operator_filter,
)
from tapledger.functions.text import isin_ignore_case, canonicalize_case
from tapledger.functions.times import Period, timestamp_literal, descending_time_key
from tapledger.notify import Notify, log_figures
from tapledger.plans.joins import (
    MeasuredTable,
    many_to_many_join,
    lookup_join,
    prefilter_by_keys,
)
from tapledger.plans.lineage import materialize_and_count
from tapledger.sinks.csv_reports import write_csv_reports
from tapledger.sources.tables import Source, read_table, read_tables

DEBTS_SINCE = datetime(2025, 1, 25)

# Report labels expected by the operators' downstream tools.
ONE_TAP = "ONLY ONE TAP FOR PWID"
MULTIPLE_TAPS = "MULTIPLE TAPS FOR PWID"


def find_windows_in_debt(
    windows: DataFrame,
    cards: DataFrame,
    taps: DataFrame,
    since: datetime,
    stages: Sequence[str] = REPORTED_DEBT_STAGES,
) -> DataFrame:
    """Return the windows opened after ``since`` that have an amount to settle and are in one of ``stages``.

    Each window yields one row per card record matching its token. ``amount`` is in major units, ``service_date``
    is the date of the first tap in terminal time, and ``cleared_before`` indicates whether the card
    has ever paid this operator.
    """
    windows = windows.withColumn("token", normalized_card_token())
    debts = windows.filter(
        (F.col("open_dttm") > timestamp_literal(since))
        & (F.col("amount_to_settle") > 0)
        & isin_ignore_case("stage", *stages)
    ).select(
        "oper_id",
        "pwid",
        "open_dttm",
        "token",
        "currency",
        F.col("open_tap").alias("tapid"),
        F.col("brand_proc").alias("card_brand"),
        to_major_units("amount_to_settle").alias("amount"),
        canonicalize_case("stage", stages).alias("stage"),
        F.col("vs").alias("prn"),
        F.when(F.col("open_tap") == F.col("last_tap"), ONE_TAP)
        .otherwise(MULTIPLE_TAPS)
        .alias("tap_pwid"),
    )
    # Few windows are in debt. Materialize them so each join can sample them without rescanning all windows.
    debts = materialize_and_count(debts)
    opening_taps = prefilter_by_keys(taps, debts, ["tapid"])
    service_dates = opening_taps.groupBy("tapid").agg(
        F.max(F.to_date("term_dttm")).alias("service_date")
    )
    paid_windows = windows.filter(
        isin_ignore_case("stage", "Closed") & (F.col("amount_settled") > 0)
    ).select("oper_id", "token")
    payers = (
        prefilter_by_keys(paid_windows, debts, ["oper_id", "token"])
        .distinct()
        .withColumn("cleared_before", F.lit("YES"))
    )
    cards = cards.select(
        normalized_card_token(),
        F.col("id").alias("card_id"),
        "masked_pan",
        F.col("par_reader").alias("par"),
    )

    enriched = lookup_join(debts, service_dates, ["tapid"])
    enriched = lookup_join(enriched, payers, ["oper_id", "token"], like=debts)
    enriched = many_to_many_join(
        enriched, prefilter_by_keys(cards, debts, ["token"]), ["token"], like=debts
    )
    return enriched.select(
        "oper_id",
        "pwid",
        "card_id",
        "open_dttm",
        "token",
        "card_brand",
        "amount",
        "currency",
        "stage",
        "service_date",
        "prn",
        "masked_pan",
        "par",
        F.coalesce("cleared_before", F.lit("NO")).alias("cleared_before"),
        "tap_pwid",
    )


def with_total_debt(
    debts: DataFrame, oper_ids: Sequence[int] | None = None
) -> DataFrame:
    """Add ``total_debt``, the sum of an operator's rounded amounts, to the first row of its report.

    Each operator in ``oper_ids`` with no debt gets a placeholder row with a total of 0. Totals use a grouped
    aggregation, since a window function partitioned by operator would put its whole report into one task.
    """
    # Wrap the join key in a struct to make the join null-safe.
    debts = debts.withColumn("report", F.struct("oper_id"))
    sort_key = F.struct(
        descending_time_key("open_dttm").alias("age"), "pwid", "card_id"
    )
    aggregated = debts.groupBy("report").agg(
        F.sum("amount").alias("total"), F.min(sort_key).alias("first_place")
    )
    totals = MeasuredTable(aggregated)
    debts_with_total = (
        totals.join_to(debts, ["report"], "inner")
        .withColumn(
            "total_debt", F.when(sort_key == F.col("first_place"), F.col("total"))
        )
        .drop("report", "total", "first_place")
    )
    if not oper_ids:
        return debts_with_total
    requested_operators = debts.sparkSession.createDataFrame(
        [(oper_id, 0) for oper_id in set(oper_ids)], "oper_id bigint, total_debt bigint"
    )
    debt_free = requested_operators.join(
        totals.rows.select("report.oper_id"), "oper_id", "left_anti"
    )
    return debts_with_total.unionByName(debt_free, allowMissingColumns=True)


def get_debt_authorisations(
    windows: DataFrame,
    auths: DataFrame,
    cards: DataFrame,
    since: datetime,
    stages: Sequence[str] = OWING_STAGES,
) -> DataFrame:
    """Return all authorisations for windows in ``stages`` opened after ``since``. A window with none yields one row."""
    debts = materialize_and_count(
        windows.filter(F.col("open_dttm") > timestamp_literal(since))
        .filter(isin_ignore_case("stage", *stages))
        .select(
            "oper_id",
            "pwid",
            "open_dttm",
            "vs",
            normalized_card_token(),
            "brand_proc",
            "token_id",
        )
    )
    cards = cards.select(F.col("id").alias("token_id"), "masked_pan", "par_reader")
    attempts = auths.select(
        F.col("pay_window_id").alias("pwid"),
        "uuid",
        "operation",
        "amount",
        "resp_code",
        "resp_message",
        F.col("timestmp").alias("auth_dttm"),
    )
    cards = prefilter_by_keys(cards, debts, ["token_id"])
    attempts = prefilter_by_keys(attempts, debts, ["pwid"])
    return many_to_many_join(
        lookup_join(debts, cards, ["token_id"]), attempts, ["pwid"], like=debts
    ).select(
        "oper_id",
        "pwid",
        "uuid",
        "open_dttm",
        "vs",
        "token",
        "brand_proc",
        "masked_pan",
        "operation",
        "amount",
        "resp_code",
        "resp_message",
        "auth_dttm",
        "par_reader",
    )


def daily_debt_report(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    since: datetime = DEBTS_SINCE,
    report_date: date = defaults.REPORT_DATE,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Report each operator's pay windows in debt, newest first, with the total owed.

    Writes one CSV report per operator in the ``report_date`` partition. A rerun overwrites the reports it covers.
    """
    windows, cards, taps = read_tables(spark, source, "pay_window", "card_token", "tap")
    debts = materialize_and_count(
        find_windows_in_debt(
            windows.filter(operator_filter(oper_ids)), cards, taps, since
        )
    )
    report = with_total_debt(debts, oper_ids)
    folder = (
        f"{get_job_folder(spark, out, 'daily_debt_report')}/report_date={report_date}"
    )
    sort_order = [F.desc("open_dttm"), "pwid", "card_id"]
    write_csv_reports(
        report,
        folder,
        split_by=["oper_id"],
        order=sort_order,
        covers=operator_filter(oper_ids),
        like=debts,
    )
    notify(folder=folder)
    return report


def debt_auth_report(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    since: datetime = DEBTS_SINCE,
    report_date: date = defaults.REPORT_DATE,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Report every attempt made to charge the pay windows in debt, oldest window first.

    Writes one CSV report per operator in the ``report_date`` partition. A rerun overwrites the reports it covers.
    """
    windows = read_table(spark, source, "pay_window", Period.since(since)).filter(
        operator_filter(oper_ids)
    )
    auths, cards = read_tables(spark, source, "auth_tx", "card_token")
    report = materialize_and_count(
        get_debt_authorisations(windows, auths, cards, since)
    )
    folder = (
        f"{get_job_folder(spark, out, 'debt_auth_report')}/report_date={report_date}"
    )
    sort_order = ["open_dttm", "auth_dttm", "pwid", "uuid"]
    write_csv_reports(
        report,
        folder,
        split_by=["oper_id"],
        order=sort_order,
        covers=operator_filter(oper_ids),
    )
    notify(folder=folder)
    return report
