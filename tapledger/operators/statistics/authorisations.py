"""Compute approval rates and detect outages from bursts of temporary failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.payments import (
    normalized_card_token,
    null_as_false,
    is_approved,
    is_temp_fail,
)
from tapledger.functions.times import slot_number
from tapledger.plans.joins import MeasuredTable
from tapledger.sources.tables import Source, read_table


def compute_approval_rollup(auths: DataFrame) -> DataFrame:
    """Count outcomes per operator, brand and day (``level`` 3), with subtotals and a grand total (``level`` 0)."""
    dimensions = ["oper_id", "brand", "day"]
    outcome_conditions = {
        "n_auths": F.lit(True),
        "n_approved": is_approved(),
        "n_temp_failed": is_temp_fail() & ~null_as_false(is_approved()),
        "n_declined": ~is_approved() & ~null_as_false(is_temp_fail()),
    }
    # Pre-aggregate to the finest grain, because a rollup duplicates each input row once per level.
    return (
        auths.withColumn("day", F.to_date("timestmp"))
        .groupBy(*dimensions)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ]
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            *[F.sum(name).alias(name) for name in outcome_conditions],
        )
        .select(
            "level",
            *dimensions,
            *outcome_conditions,
            (F.col("n_approved") / F.col("n_auths")).alias("approval_rate"),
        )
    )


def find_failure_bursts(
    auths: DataFrame, max_gap: timedelta, threshold: int
) -> DataFrame:
    """Find bursts of more than ``threshold`` failures at most ``max_gap`` apart, per operator and response code.

    Failures in the same fixed time slot of length ``max_gap`` always belong to the same burst. Only the slots
    need sorting, and their count is bounded by the time range rather than the number of failures.
    """
    failures = (
        auths.filter(is_temp_fail())
        .dropna(subset=["oper_id", "timestmp"])
        .select(
            F.struct("oper_id", "resp_code").alias("series"),
            slot_number("timestmp", max_gap).alias("slot"),
            "timestmp",
            normalized_card_token(),
            "pay_window_id",
        )
    )
    series_window = Window.partitionBy("series").orderBy("slot")
    is_same_burst = null_as_false(
        F.col("earliest") - F.lag("latest").over(series_window) <= max_gap
    )
    burst_slots = (
        failures.groupBy("series", "slot")
        .agg(
            F.min("timestmp").alias("earliest"),
            F.max("timestmp").alias("latest"),
            F.count("*").alias("n"),
        )
        .withColumn("start", F.when(~is_same_burst, F.col("earliest")))
        .withColumn("started", F.max("start").over(series_window))
        .withColumn(
            "n_in_burst", F.sum("n").over(Window.partitionBy("series", "started"))
        )
        .filter(F.col("n_in_burst") > threshold)
        .select("series", "slot", "started")
    )
    return (
        MeasuredTable(burst_slots)
        .join_to(failures, ["series", "slot"], "inner")
        .groupBy("series.oper_id", "series.resp_code", "started")
        .agg(
            F.max("timestmp").alias("ended"),
            F.count("*").alias("n_failures"),
            F.count_distinct("token").alias("n_cards"),
            F.count_distinct("pay_window_id").alias("n_windows"),
        )
    )


def auth_approval_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count approvals, declines and temporary failures by operator, brand and day, with subtotals."""
    return compute_approval_rollup(read_table(spark, source, "auth_tx"))


def outage_incidents(
    spark: SparkSession,
    source: Source,
    *,
    max_gap: timedelta = timedelta(minutes=10),
    threshold: int = 10
) -> DataFrame:
    """Group all temporary authorisation failures into incidents and count the cards affected by each."""
    return find_failure_bursts(read_table(spark, source, "auth_tx"), max_gap, threshold)
