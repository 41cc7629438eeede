"""Find streaks of consecutive days on which an operator's clearing runs were missing or never closed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.payments import (
    null_as_false,
    explode_run_kinds,
    is_single_operator,
    run_kind,
)
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import explode_date_range
from tapledger.sources.tables import Source, read_tables

_SERIES_KEY = ["oper_id", "kind"]


def find_incomplete_run_streaks(
    operators: DataFrame, runs: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find streaks of consecutive dates with a missing or unclosed run, per operator and run kind."""
    expected_runs = (
        operators.filter(is_single_operator())
        .select("oper_id", explode_run_kinds().alias("kind"))
        .withColumn("business_date", explode_date_range(first_day, last_day))
    )
    run_statuses = runs.groupBy(
        "oper_id", run_kind().alias("kind"), "business_date"
    ).agg(
        F.bool_and(null_as_false(isin_ignore_case("clearing_stage", "Closed"))).alias(
            "closed"
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    streak_key = F.date_sub(
        "business_date",
        F.row_number().over(Window.partitionBy(*_SERIES_KEY).orderBy("business_date")),
    )
    return (
        expected_runs.join(run_statuses, [*_SERIES_KEY, "business_date"], "left")
        .filter(~null_as_false(F.col("closed")))
        .withColumn("streak", streak_key)
        .groupBy(*_SERIES_KEY, "streak")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.count_if(F.col("closed").isNull()).alias("n_missing"),
        )
        .drop("streak")
    )


def clearing_trouble_streaks(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = defaults.FIRST_BUSINESS_DAY,
    last_day: date = defaults.LAST_BUSINESS_DAY,
) -> DataFrame:
    """Find streaks of consecutive days with missing or unclosed runs in the clearing history."""
    return find_incomplete_run_streaks(
        *read_tables(spark, source, "operators", "clearing_day"), first_day, last_day
    )
