"""Completeness checks that taps and pay windows are included in clearing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import timestamp_literal
from tapledger.plans.joins import lookup_join
from tapledger.sources.tables import Source, read_tables

# Funnel steps from a received tap to a closed clearing run, and the tap count column for each step.
SEEN, TICKETED, IN_ITEM, IN_RUN, CLOSED = range(5)
_STEP_COUNTS = {
    SEEN: "n_taps",
    TICKETED: "n_ticketed",
    IN_ITEM: "n_in_item",
    IN_RUN: "n_in_run",
    CLOSED: "n_closed",
}


def find_miscleared_windows(
    windows: DataFrame, items: DataFrame, runs: DataFrame, opened_before: datetime
) -> DataFrame:
    """Return finished windows with a positive amount that are in no existing clearing run, or duplicated within one."""
    finished_windows = windows.filter(
        (F.col("open_dttm") < timestamp_literal(opened_before))
        & (F.col("amount_to_settle") > 0)
        & ~isin_ignore_case("stage", "Open")
    )
    clearing_counts = (
        items.join(
            runs.select("cld_id"),
            F.col("clearing_day_id") == F.col("cld_id"),
            "left_semi",
        )
        .groupBy(F.col("paywindow_id").alias("pwid"))
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct("clearing_day_id").alias("n_runs"),
        )
    )
    finding = F.when(F.col("n_items") == 0, "not_cleared").when(
        F.col("n_items") > F.col("n_runs"), "twice_in_run"
    )
    return (
        finished_windows.select("pwid", "oper_id", "open_dttm", "amount_to_settle")
        .join(clearing_counts, "pwid", "left")
        .fillna(0, subset=["n_items", "n_runs"])
        .withColumn("finding", finding)
        .dropna(subset=["finding"])
    )


def compute_clearing_funnel(
    taps: DataFrame, tickets: DataFrame, items: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the taps per operator and day that reached a ticket result, an item, a run, and a closed item and run."""
    is_closed = isin_ignore_case("clearing_stage", "Closed")
    runs = runs.select("cld_id", is_closed.alias("run_closed"))
    item_step = F.when(is_closed & F.col("run_closed"), CLOSED).when(
        F.col("cld_id").isNotNull(), IN_RUN
    )
    items = items.join(
        runs, F.col("clearing_day_id") == F.col("cld_id"), "left"
    ).select(
        F.col("cldi_id").alias("clearing_id"),
        item_step.otherwise(IN_ITEM).alias("step"),
    )
    ticket_steps = lookup_join(
        tickets.select("tap_id", "clearing_id"), items, ["clearing_id"]
    ).select(
        F.col("tap_id").alias("tapid"),
        F.coalesce("step", F.lit(TICKETED)).alias("step"),
    )
    received_taps = taps.select(
        "tapid",
        F.lit(SEEN).alias("step"),
        "oper_id",
        F.to_date("server_dttm").alias("day"),
    )
    # A single aggregation deduplicates taps and tickets and combines them without a separate join.
    max_step_per_tap = (
        received_taps.unionByName(ticket_steps, allowMissingColumns=True)
        .groupBy("tapid")
        .agg(
            *[F.max(name).alias(name) for name in ("oper_id", "day", "step")],
            F.min("step").alias("first_step")
        )
        .filter(F.col("first_step") == SEEN)
    )
    counts = [
        F.count_if(F.col("step") >= step).alias(name)
        for step, name in _STEP_COUNTS.items()
    ]
    return max_step_per_tap.groupBy("oper_id", "day").agg(*counts)


def clearing_coverage_audit(
    spark: SparkSession,
    source: Source,
    *,
    opened_before: datetime = datetime(2025, 3, 11)
) -> DataFrame:
    """Find finished pay windows that are missing from clearing or duplicated within a clearing run."""
    return find_miscleared_windows(
        *read_tables(spark, source, "pay_window", "clearing_item", "clearing_day"),
        opened_before
    )


def tap_to_clearing_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report the funnel from received taps to closed clearing runs, per operator and day."""
    return compute_clearing_funnel(
        *read_tables(
            spark, source, "tap", "ticket_result", "clearing_item", "clearing_day"
        )
    )
