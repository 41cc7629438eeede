"""Reconciliation of the amounts booked for pay windows against the amounts actually charged."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import (
    normalized_card_token,
    is_approved,
    is_charge,
    operator_filter,
)
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import Period
from tapledger.plans.joins import MeasuredTable
from tapledger.sources.tables import Source, read_table, read_tables


def find_settlement_mismatches(windows: DataFrame, auths: DataFrame) -> DataFrame:
    """Return windows that were charged more than once, or whose approved charges differ from the amount settled."""
    charges = (
        auths.filter(is_charge() & is_approved())
        .groupBy(F.col("pay_window_id").alias("pwid"))
        .agg(F.count("*").alias("n_charges"), F.sum("amount").alias("amount_charged"))
    )
    metric_columns = ["n_charges", "amount_charged", "amount_settled"]
    finding = (
        F.when(F.col("n_charges") > 1, "charged_twice")
        .when(F.col("amount_charged") > F.col("amount_settled"), "not_booked")
        .when(F.col("amount_charged") < F.col("amount_settled"), "not_charged")
    )
    return (
        windows.select("pwid", "oper_id", "currency", "amount_settled")
        .join(charges, "pwid", "left")
        .fillna(0, subset=metric_columns)
        .select(
            "pwid", "oper_id", "currency", *metric_columns, finding.alias("finding")
        )
        .dropna(subset=["finding"])
    )


def find_unsettled_cards_by_run(
    runs: DataFrame, items: DataFrame, windows: DataFrame, period: Period
) -> DataFrame:
    """Return each clearing run's cards that have a closed window with nothing settled at the run's operator.

    Windows are matched by card only, so the match may not be the window that the run cleared.
    """
    unsettled_cards = MeasuredTable(
        windows.filter(
            period.holds("open_dttm")
            & isin_ignore_case("stage", "Closed")
            & (F.col("amount_settled") == 0)
        )
        .select("oper_id", normalized_card_token())
        .distinct()
    )
    # Few cards are unsettled, so filter the items at scan time. Deduplicating leaves one row per card and run.
    items = unsettled_cards.join_to(
        items.select(F.col("clearing_day_id").alias("cld_id"), normalized_card_token()),
        ["token"],
        "left_semi",
    )
    cards_in_runs = items.distinct().join(runs.select("cld_id", "oper_id"), "cld_id")
    return cards_in_runs.join(unsettled_cards.rows, ["oper_id", "token"]).select(
        "cld_id", "token", "oper_id"
    )


def settlement_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each pay window's settled amount with its charges, and find double charges."""
    return find_settlement_mismatches(
        *read_tables(spark, source, "pay_window", "auth_tx")
    )


def unsettled_closed_tokens(
    spark: SparkSession,
    source: Source,
    *,
    cld_id: str | None = None,
    oper_ids: Sequence[int] | None = None,
    start: datetime = datetime(2025, 2, 1),
    end: datetime = datetime(2025, 3, 2, 23, 59, 59),
) -> DataFrame:
    """List the cards that have a closed pay window with nothing settled, for one clearing run or all runs."""
    period = Period(start, end)
    runs, items = read_tables(spark, source, "clearing_day", "clearing_item")
    if cld_id is not None:
        runs = runs.filter(F.col("cld_id") == cld_id)
    windows = read_table(spark, source, "pay_window", period).filter(
        operator_filter(oper_ids)
    )
    return find_unsettled_cards_by_run(runs, items, windows, period)
