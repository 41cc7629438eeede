"""Debts from a card's first ride, a risk that operators account for separately."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import (
    CARD_CHECK_TYPES,
    REPORTED_DEBT_STAGES,
    normalized_card_token,
    operator_filter,
)
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import Period
from tapledger.plans.joins import many_to_many_join, lookup_join, prefilter_by_keys
from tapledger.plans.lineage import materialize
from tapledger.sources.tables import Source, read_tables


def get_first_taps(taps: DataFrame, period: Period) -> DataFrame:
    """Return the first tap per card and operator within ``period``, with ties broken by the lowest tap id."""
    return (
        taps.filter(period.holds("server_dttm"))
        .groupBy("oper_id", normalized_card_token())
        .agg(
            F.min(
                F.struct("server_dttm", "tapid", "par", "masked_pan", "term_id")
            ).alias("tap")
        )
        .select("oper_id", "token", "tap.*")
    )


def find_first_tap_debts(
    taps: DataFrame, windows: DataFrame, auths: DataFrame, period: Period
) -> DataFrame:
    """Return windows in debt that were opened by a card's first tap of the period, one row per charge attempt.

    Attempts are joined on operator and payment reference; their token is not part of the join key.
    """
    debts = materialize(
        windows.filter(period.holds("open_dttm"))
        .filter(isin_ignore_case("stage", *REPORTED_DEBT_STAGES))
        .select(
            "pwid",
            "oper_id",
            normalized_card_token(),
            F.col("open_tap").alias("tapid"),
            "vs",
            "amount_to_settle",
        )
    )
    attempts = auths.filter(
        period.holds("timestmp") & ~isin_ignore_case("operation", *CARD_CHECK_TYPES)
    ).select("uuid", "oper_id", "vs", "resp_code", "resp_message")
    taps = prefilter_by_keys(
        taps.withColumn("token", normalized_card_token()), debts, ["oper_id", "token"]
    )
    attempts = prefilter_by_keys(attempts, debts, ["oper_id", "vs"])
    first_tap_windows = lookup_join(
        debts, get_first_taps(taps, period), ["oper_id", "token", "tapid"], "inner"
    )
    return many_to_many_join(
        first_tap_windows, attempts, ["oper_id", "vs"], "inner", like=debts
    ).select(
        "pwid",
        "uuid",
        "oper_id",
        F.col("server_dttm").alias("first_tap_dttm"),
        "token",
        "par",
        "masked_pan",
        "term_id",
        "amount_to_settle",
        "resp_code",
        "resp_message",
    )


def first_tap_debts(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    start: datetime = datetime(2025, 2, 1),
    end: datetime = datetime(2025, 3, 11, 23, 59, 59),
) -> DataFrame:
    """Find cards whose first tap of a period opened a window that went into debt, with the charge attempts."""
    period = Period(start, end)
    tables = read_tables(spark, source, "tap", "pay_window", "auth_tx", during=period)
    return find_first_tap_debts(
        *[df.filter(operator_filter(oper_ids)) for df in tables], period
    )
