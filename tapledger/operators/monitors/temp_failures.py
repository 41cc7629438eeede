"""Monitor for bursts of temporary authorisation failures, which indicate a bank-side outage."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.payments import is_single_operator, is_temp_fail
from tapledger.functions.text import join_sorted
from tapledger.functions.times import Period
from tapledger.sources.tables import Source, read_table

BURST_THRESHOLD = 10
BURST_WINDOW = timedelta(hours=2)
# Messages included in an alert are truncated to this many characters.
MAX_EXCERPT_LENGTH = 100


def get_operator_temp_failures(auths: DataFrame, operators: DataFrame) -> DataFrame:
    """Return individual operators' temporary failures with the operator ``code``. Accepts batch or streaming input."""
    operator_codes = operators.filter(is_single_operator()).select("oper_id", "code")
    failures = auths.filter(is_temp_fail()).select(
        "oper_id", "resp_code", "resp_message", "resp_core", "timestmp"
    )
    return failures.join(operator_codes, "oper_id")


def summarise_failures(
    grouped_failures: GroupedData, threshold: int, weight: Column | None = None
) -> DataFrame:
    """Aggregate each group's failure count, messages and responding nodes, and flag counts above ``threshold``.

    ``weight`` is the number of failures each row represents, and defaults to one.
    """
    return grouped_failures.agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("n_failures"),
        join_sorted(
            F.collect_set(F.substring("resp_message", 1, MAX_EXCERPT_LENGTH))
        ).alias("messages"),
        join_sorted(F.collect_set("resp_core")).alias("cores"),
    ).withColumn("flagged", F.col("n_failures") > threshold)


def summarise_temp_failures_by_code(
    auths: DataFrame,
    operators: DataFrame,
    period: Period,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Summarise the temporary failures within ``period`` per operator and response code."""
    failures = get_operator_temp_failures(
        auths.filter(period.holds("timestmp")), operators
    )
    return summarise_failures(
        failures.groupBy("oper_id", "resp_code", "code"), threshold
    )


def temp_fail_monitor(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    lookback: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Summarise the recent temporary authorisation failures per operator and response code, and flag bursts."""
    period = Period(as_of - lookback, as_of)
    auths = read_table(spark, source, "auth_tx", period)
    return summarise_temp_failures_by_code(
        auths, read_table(spark, source, "operators"), period, threshold
    )
