"""Estimate distinct cards over any date range from one stored HyperLogLog sketch per operator and day.

Daily distinct counts are not additive, but sketches can be merged, so the taps are read only once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.times import Period, is_in_date_range
from tapledger.notify import Notify, log_figures
from tapledger.sinks.snapshots import latest_snapshot, write_snapshot
from tapledger.sources.tables import Source, read_table

# 2**15 registers: at most 16 to 32 KiB per sketch, with a standard error of about 0.6 percent.
SKETCH_BITS = 15
ROLLING_WINDOW_DAYS = (1, 7, 30)


def build_daily_card_sketches(taps: DataFrame) -> DataFrame:
    """Build one ``sketch`` of card tokens per operator and day. Duplicate taps do not affect a sketch."""
    return (
        taps.dropna(subset=["oper_id", "token", "server_dttm"])
        .groupBy("oper_id", F.to_date("server_dttm").alias("day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64(F.lower("token")), SKETCH_BITS).alias("sketch")
        )
    )


def estimate_distinct_cards(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the number of distinct cards per operator over a date range."""
    return (
        sketches.filter(is_in_date_range("day", first_day, last_day))
        .groupBy("oper_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_cards"))
    )


def estimate_rolling_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per operator over the rolling windows ending on each day that has a sketch."""
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < n_days, F.col("sketch")))
        ).alias(f"cards_{n_days}d")
        for n_days in ROLLING_WINDOW_DAYS
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_WINDOW_DAYS) - 1)))
        )
        .groupBy("oper_id", F.date_add("day", "age").alias("day"))
        .agg(F.min("age").alias("newest"), *estimates)
        .filter(F.col("newest") == 0)
        .drop("newest")
    )


def distinct_cards_estimate(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Estimate each operator's distinct cards per day and over rolling 7-day and 30-day windows.

    Builds sketches for the given days and writes them to a new snapshot, together with the existing sketches
    for all other days. A daily run therefore only needs to read the latest taps.
    """
    period = Period.of_days(first_day, last_day)
    sketches = build_daily_card_sketches(
        read_table(spark, source, "tap", period).filter(period.holds("server_dttm"))
    )
    folder = get_job_folder(spark, out, "distinct_cards_estimate")
    if previous_snapshot := latest_snapshot(spark, folder):
        retained_sketches = read_table(spark, previous_snapshot, "card_sketch").filter(
            ~is_in_date_range("day", first_day, last_day)
        )
        sketches = sketches.unionByName(retained_sketches)
    snapshot = write_snapshot(spark, folder, {"card_sketch": sketches})
    notify(snapshot=snapshot)
    return estimate_rolling_distinct_cards(read_table(spark, snapshot, "card_sketch"))


def distinct_cards_between(
    spark: SparkSession, source: Source, *, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct cards per operator over any date range. The source must be a snapshot of the sketches."""
    return estimate_distinct_cards(
        read_table(spark, source, "card_sketch"), first_day, last_day
    )
