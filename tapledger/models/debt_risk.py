"""Predict which pay windows will end in debt, using only the features available when they open."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.payments import (
    CARD_CHECK_TYPES,
    OWING_STAGES,
    normalized_card_token,
    null_as_false,
    is_approved,
    is_temp_fail,
)
from tapledger.functions.text import isin_ignore_case
from tapledger.models.classifier import train_and_score
from tapledger.notify import Notify, log_figures
from tapledger.plans.joins import lookup_join
from tapledger.plans.ordered import with_running_aggregates
from tapledger.sources.tables import Source, read_tables

_OUTCOMES = ("paid_sales", "declined_sales", "declined_checks")
FEATURES = ("issuer", "brand_proc", "part_of_day", *_OUTCOMES)
_ISSUER_PREFIX_LENGTH = 6


def _get_card_auth_history(auths: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each card's authorization outcomes with their effective timestamps.

    Timestamps are clamped to no earlier than the pay window's open time, so clock skew cannot cause label leakage.
    """
    is_sale = isin_ignore_case("operation", "SALE")
    outcome = (
        F.when(is_sale & is_approved(), "paid_sales")
        .when(is_sale & ~is_approved(), "declined_sales")
        .when(
            isin_ignore_case("operation", *CARD_CHECK_TYPES) & ~is_approved(),
            "declined_checks",
        )
    )
    responses = (
        auths.filter(~null_as_false(is_temp_fail()))
        .select(
            F.col("pay_window_id").alias("pwid"),
            normalized_card_token(),
            "timestmp",
            outcome.alias("outcome"),
        )
        .dropna(subset=["token", "timestmp", "outcome"])
    )
    with_open_time = lookup_join(
        responses, windows.select("pwid", "open_dttm"), ["pwid"]
    )
    return with_open_time.select(
        "token", F.greatest("timestmp", "open_dttm").alias("dttm"), "outcome"
    )


def build_debt_examples(
    windows: DataFrame, cards: DataFrame, auths: DataFrame
) -> DataFrame:
    """Build one row of ``FEATURES`` per window with an open time. ``label`` is 1 for debt, 0 if closed, else null."""
    label = F.when(isin_ignore_case("stage", *OWING_STAGES, "DebtSettled"), 1).when(
        isin_ignore_case("stage", "Closed"), 0
    )
    open_events = windows.dropna(subset=["open_dttm"]).select(
        "pwid",
        normalized_card_token(),
        "token_id",
        "brand_proc",
        F.col("open_dttm").alias("dttm"),
        label.alias("label"),
    )
    issuers = cards.select(
        F.col("id").alias("token_id"),
        F.substring("masked_pan", 1, _ISSUER_PREFIX_LENGTH).alias("issuer"),
    )
    history = _get_card_auth_history(auths, windows)
    timeline = lookup_join(open_events, issuers, ["token_id"]).unionByName(
        history, allowMissingColumns=True
    )
    outcome_flags = {name: (F.col("outcome") == name).cast("int") for name in _OUTCOMES}
    # Sort windows first on timestamp ties so that their features include only strictly earlier responses.
    sort_keys = ["dttm", F.asc_nulls_last("pwid")]
    tokens = windows.select(normalized_card_token()).unionByName(
        auths.select(normalized_card_token())
    )
    return (
        with_running_aggregates(
            timeline, ["token"], sort_keys, sums=outcome_flags, like=tokens
        )
        .dropna(subset=["pwid"])
        .withColumns({name: F.log1p(name) for name in outcome_flags})
        .withColumn("part_of_day", F.floor(F.hour("dttm") / 3).cast("string"))
        .select("pwid", "dttm", "label", *FEATURES)
    )


def debt_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    learn_before: datetime = defaults.TRAINING_CUTOFF,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Train and save the debt risk model, and score the pay windows opened at or after the cutoff."""
    examples = build_debt_examples(
        *read_tables(spark, source, "pay_window", "card_token", "auth_tx")
    )
    labelled_examples = examples.dropna(subset=["label"])
    return train_and_score(
        labelled_examples,
        "pwid",
        FEATURES,
        learn_before,
        get_job_folder(spark, out, "debt_risk_model"),
        notify,
    )
