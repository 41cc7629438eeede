"""Terminal clock skew audit. The deny-list audit and the service date in debt reports rely on terminal clocks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.sources.tables import Source, read_table


def find_terminals_with_clock_skew(
    taps: DataFrame, max_lead: timedelta, max_lag: timedelta
) -> DataFrame:
    """Return terminals with tap timestamps ahead of server time, or far enough behind to indicate a clock reset."""
    clock_skew = F.col("term_dttm") - F.col("server_dttm")
    is_ahead = clock_skew > max_lead
    is_reset = clock_skew < -max_lag
    return (
        taps.filter(is_ahead | is_reset)
        .select("tapid", "oper_id", "term_id", "term_dttm", "server_dttm")
        .dropna()
        .distinct()
        .groupBy("oper_id", "term_id")
        .agg(
            F.count_if(is_ahead).alias("n_ahead"),
            F.count_if(is_reset).alias("n_reset"),
            F.min("server_dttm").alias("first_dttm"),
            F.max("server_dttm").alias("last_dttm"),
        )
    )


def terminal_clock_audit(
    spark: SparkSession,
    source: Source,
    *,
    max_lead: timedelta = timedelta(minutes=1),
    max_lag: timedelta = timedelta(days=365),
) -> DataFrame:
    """Find terminals whose clock runs ahead or has been reset to its factory date."""
    return find_terminals_with_clock_skew(
        read_table(spark, source, "tap"), max_lead, max_lag
    )
