"""Lookups of failed authorisations, undelivered transactions and merchant registrations."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.payments import is_approved, operator_filter
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import Period
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import Source, read_table, read_tables


def find_failed_authorisations(
    auths: DataFrame, period: Period, oper_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the authorisations in a period with a bank response other than approval."""
    return auths.filter(
        period.holds("timestmp") & ~is_approved() & operator_filter(oper_ids)
    )


def find_outbound_by_status(
    queue: DataFrame, operators: DataFrame, status: str = "unknown"
) -> DataFrame:
    """Return the outbound transactions in the given delivery status, with the operator code where known.

    Any queue columns that are not in the declared schema come first.
    """
    schema_columns = SCHEMAS["tx_to_send"].names
    extra_columns = [name for name in queue.columns if name not in schema_columns]
    output_columns = [
        name for name in schema_columns if name not in ("operator_id", "status")
    ]
    operator_codes = operators.select(F.col("oper_id").alias("operator_id"), "code")
    return (
        queue.filter(isin_ignore_case("status", status))
        .join(operator_codes, "operator_id", "left")
        .select(*extra_columns, "code", *output_columns)
    )


def count_registrations_by_month(registrations: DataFrame) -> DataFrame:
    """Count registrations per merchant and calendar month."""
    return (
        registrations.filter(F.col("created").isNotNull())
        .groupBy("merchant_code", F.trunc(F.to_date("created"), "month").alias("month"))
        .agg(F.count("reg_id").alias("n_registrations"))
    )


def count_registrations(
    registrations: DataFrame, merchant: str, period: Period
) -> DataFrame:
    """Return one row with a merchant's registration count for a period, or 0 if there are none."""
    merchant_registrations = registrations.filter(
        isin_ignore_case("merchant_code", merchant) & period.holds("created")
    )
    return merchant_registrations.agg(F.count("reg_id").alias("n_registrations"))


def recent_declines(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    as_of: datetime = defaults.AS_OF,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """List the failed authorisations in the lookback period, one day by default."""
    period = Period(as_of - lookback, as_of)
    return find_failed_authorisations(
        read_table(spark, source, "auth_tx", period), period, oper_ids
    )


def outbound_transactions(
    spark: SparkSession, source: Source, *, status: str = "unknown"
) -> DataFrame:
    """List the transactions in the outbound queue, ``tx_to_send``, that are stuck in a delivery status."""
    return find_outbound_by_status(
        *read_tables(spark, source, "tx_to_send", "operators"), status
    )


def registration_counts(
    spark: SparkSession,
    source: Source,
    *,
    merchant: str | None = None,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
) -> DataFrame:
    """Count ``registration`` rows per merchant and month, or in total for one merchant."""
    period = Period(start, end)
    registrations = read_table(spark, source, "registration")
    if merchant is not None:
        return count_registrations(registrations, merchant, period)
    return count_registrations_by_month(registrations.filter(period.holds("created")))
