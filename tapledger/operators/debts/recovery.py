"""Recovery rates and time to recovery for declined charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import (
    null_as_false,
    is_approved,
    is_charge,
    is_temp_fail,
)
from tapledger.functions.times import week_start, seconds_between
from tapledger.plans.ordered import with_position
from tapledger.sources.tables import Source, read_table

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_WEEK = 7 * 24 * _SECONDS_PER_HOUR


def find_declined_windows(auths: DataFrame) -> DataFrame:
    """Return one row per window whose first charge response was a decline, with the recovering charge, if any.

    Temporary failures do not reflect the card's status, so they are not counted as attempts.
    """
    attempts = (
        auths.filter(is_charge() & ~null_as_false(is_temp_fail()))
        .select("pay_window_id", "timestmp", "resp_code", "uuid", "oper_id")
        .dropna(subset=["pay_window_id", "timestmp", "resp_code"])
    )
    is_first_attempt = F.col("position") == 1
    return (
        with_position(attempts, ["pay_window_id"], ["timestmp", "uuid"])
        .groupBy("pay_window_id")
        .agg(
            F.max(F.when(is_first_attempt, F.col("oper_id"))).alias("oper_id"),
            F.max(F.when(is_first_attempt, F.col("resp_code"))).alias("first_code"),
            F.min("timestmp").alias("declined_dttm"),
            F.min(F.when(is_approved(), F.col("timestmp"))).alias("recovered_dttm"),
            F.min(F.when(is_approved(), F.col("position"))).alias("n_attempts"),
        )
        .filter(F.col("first_code") != 0)
    )


def summarise_recovery_cohorts(declined_windows: DataFrame) -> DataFrame:
    """Aggregate recovery metrics by operator and by the week and response code of the first decline."""
    recovery_seconds = seconds_between("declined_dttm", "recovered_dttm")
    return declined_windows.groupBy(
        "oper_id", week_start("declined_dttm").alias("week"), "first_code"
    ).agg(
        F.count("*").alias("n_windows"),
        F.count("recovered_dttm").alias("n_recovered"),
        F.count_if(recovery_seconds <= _SECONDS_PER_WEEK).alias("n_within_7_days"),
        F.avg("n_attempts").alias("mean_attempts"),
        F.avg(recovery_seconds.cast("double") / _SECONDS_PER_HOUR).alias("mean_hours"),
    )


def debt_recovery_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often and how quickly charges are recovered, by week and reason of the first decline."""
    return summarise_recovery_cohorts(
        find_declined_windows(read_table(spark, source, "auth_tx"))
    )
