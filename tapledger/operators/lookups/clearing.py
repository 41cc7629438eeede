"""Lookups of clearing and payment runs and their items."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import Period, is_in_date_range
from tapledger.plans.ordered import with_position
from tapledger.sources.tables import Source, read_table


def count_items(items: DataFrame, since: date) -> DataFrame:
    """Return one row with the number of items and distinct business dates on or after ``since``."""
    daily_counts = (
        items.filter(is_in_date_range("business_date", since, date.max))
        .groupBy("business_date")
        .count()
    )
    return daily_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_items"),
        F.count("*").alias("n_days"),
    )


def find_unclosed_runs(runs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the runs in a business date range whose stage is neither null nor Closed."""
    return runs.filter(
        is_in_date_range("business_date", first_day, last_day)
        & ~isin_ignore_case("clearing_stage", "Closed")
    )


def find_runs_by_id_pattern(runs: DataFrame, pattern: str) -> DataFrame:
    """Return the runs whose id matches a case-insensitive SQL ``LIKE`` pattern, sorted and numbered by id."""
    matching_runs = runs.withColumn("matches", F.col("cld_id").ilike(pattern)).filter(
        "matches"
    )
    return (
        with_position(matching_runs, ["matches"], ["cld_id"])
        .drop("matches")
        .orderBy("position")
    )


def clearing_item_count(
    spark: SparkSession, source: Source, *, since: date = date(2025, 2, 1)
) -> DataFrame:
    """Count the clearing items, and the business days they cover, since a date."""
    return count_items(
        read_table(spark, source, "clearing_item", Period.of_days(since, date.max)),
        since,
    )


def unclosed_clearing_days(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    from_days_ago: int = 14,
    to_days_ago: int = 1,
) -> DataFrame:
    """List recent clearing and payment runs that are not closed."""
    first_day, last_day = (
        as_of.date() - timedelta(days=days_ago)
        for days_ago in (from_days_ago, to_days_ago)
    )
    return find_unclosed_runs(
        read_table(spark, source, "clearing_day"), first_day, last_day
    )


def clearing_days_like(
    spark: SparkSession, source: Source, *, pattern: str
) -> DataFrame:
    """Find the runs whose id matches a pattern."""
    return find_runs_by_id_pattern(read_table(spark, source, "clearing_day"), pattern)
