"""Ageing of outstanding debt per operator."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.payments import is_owing
from tapledger.sources.tables import Source, read_table


def summarise_debts_by_age(windows: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate window count, card count and amount owed per operator, currency and age band.

    ``share`` is the band's fraction of the total owed to that operator in that currency.
    """
    amount_owed = F.coalesce("amount_to_settle", F.lit(0)) - F.coalesce(
        "amount_settled", F.lit(0)
    )
    age_days = F.datediff(F.lit(as_of_date), F.to_date("open_dttm"))
    age_band = (
        F.when(age_days <= 7, "0-7")
        .when(age_days <= 14, "8-14")
        .when(age_days <= 30, "15-30")
        .when(age_days > 30, "31+")
        .otherwise("unknown")
    )
    window_spec = Window.partitionBy("oper_id", "currency")
    return (
        windows.filter(is_owing() & (amount_owed > 0))
        .groupBy("oper_id", "currency", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("n_windows"),
            F.count_distinct(F.lower("token")).alias("n_cards"),
            F.sum(amount_owed).alias("amount_owed"),
        )
        .withColumn(
            "share", F.col("amount_owed") / F.sum("amount_owed").over(window_spec)
        )
    )


def debt_ageing(
    spark: SparkSession, source: Source, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Break down the outstanding debt owed to each operator by age band."""
    return summarise_debts_by_age(read_table(spark, source, "pay_window"), as_of.date())
