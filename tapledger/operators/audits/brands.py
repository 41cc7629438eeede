"""Validate pay windows against their operator's card prefixes and per-brand limits."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.payments import normalized_card_token, null_as_false
from tapledger.functions.text import isin_ignore_case
from tapledger.plans.joins import lookup_join
from tapledger.sources.tables import Source, read_tables


def get_brand_limits(operators: DataFrame) -> DataFrame:
    """Return ``max_amount`` and ``max_days`` per operator and ``brand_proc``, taking the minimum over duplicates."""
    return (
        operators.select("oper_id", F.inline("brand_params"))
        .groupBy("oper_id", F.col("brand").alias("brand_proc"))
        .agg(
            F.min("max_amount").alias("max_amount"), F.min("max_days").alias("max_days")
        )
    )


def find_windows_over_limit(
    windows: DataFrame, operators: DataFrame, taps: DataFrame
) -> DataFrame:
    """Return the windows whose amount, or number of days from first to last tap, exceeds their brand's limit."""
    tap_dates = taps.groupBy("tapid").agg(F.max(F.to_date("server_dttm")))
    windows = windows.select(
        "pwid", "oper_id", "brand_proc", "amount_to_settle", "open_tap", "last_tap"
    )
    enriched = windows.join(get_brand_limits(operators), ["oper_id", "brand_proc"])
    enriched = lookup_join(
        enriched, tap_dates.toDF("open_tap", "first_day"), ["open_tap"], like=windows
    )
    enriched = lookup_join(
        enriched, tap_dates.toDF("last_tap", "last_day"), ["last_tap"], like=windows
    )
    span_days = F.datediff("last_day", "first_day")
    return enriched.select(
        "pwid",
        "oper_id",
        "brand_proc",
        "amount_to_settle",
        "max_amount",
        span_days.alias("span_days"),
        "max_days",
        null_as_false(F.col("amount_to_settle") > F.col("max_amount")).alias(
            "over_amount"
        ),
        null_as_false(span_days > F.col("max_days")).alias("over_days"),
    ).filter("over_amount or over_days")


def find_overdue_open_windows(
    windows: DataFrame, operators: DataFrame, as_of_date: date, usual_max_days: int
) -> DataFrame:
    """Return the open windows older than their brand's ``max_days``, which defaults to ``usual_max_days``."""
    return (
        windows.filter(isin_ignore_case("stage", "Open"))
        .join(get_brand_limits(operators), ["oper_id", "brand_proc"], "left")
        .select(
            "pwid",
            "oper_id",
            normalized_card_token(),
            "brand_proc",
            "amount_to_settle",
            "open_dttm",
            F.datediff(F.lit(as_of_date), F.to_date("open_dttm")).alias("age_days"),
            F.coalesce("max_days", F.lit(usual_max_days)).alias("max_days"),
        )
        .filter(F.col("age_days") > F.col("max_days"))
    )


def _sort_prefixes_by_priority() -> Column:
    """Sort an operator's card prefixes by descending length, then brand, dropping entries with a null prefix or brand."""
    valid_prefixes = F.filter(
        "aid_bins", lambda entry: entry.aid_bin.isNotNull() & entry.brand.isNotNull()
    )
    ranked_prefixes = F.transform(
        valid_prefixes,
        lambda entry: F.struct(
            (-F.length(entry.aid_bin)).alias("rank"),
            entry.brand.alias("expected_brand"),
            entry.aid_bin.alias("aid_bin"),
        ),
    )
    return F.sort_array(ranked_prefixes)


def find_brand_mismatches(
    windows: DataFrame, cards: DataFrame, operators: DataFrame
) -> DataFrame:
    """Return the windows whose card matches no operator prefix, or whose longest prefix match has a different brand."""
    cards = cards.select(F.col("id").alias("token_id"), "masked_pan").dropna()
    prefixes = operators.select(
        "oper_id", _sort_prefixes_by_priority().alias("prefixes")
    )
    matches = F.filter(
        "prefixes", lambda prefix: F.col("masked_pan").startswith(prefix.aid_bin)
    )
    finding = F.when(F.col("aid_bin").isNull(), "no_prefix").when(
        ~F.col("brand_proc").eqNullSafe(F.col("expected_brand")), "wrong_brand"
    )
    columns = ["pwid", "oper_id", "masked_pan", "brand_proc"]
    return (
        lookup_join(
            windows.select("pwid", "oper_id", "token_id", "brand_proc"),
            cards,
            ["token_id"],
            "inner",
        )
        .join(prefixes, "oper_id")
        .select(*columns, F.inline_outer(F.slice(matches, 1, 1)))
        .select(*columns, "aid_bin", "expected_brand", finding.alias("finding"))
        .dropna(subset=["finding"])
    )


def brand_limit_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Find pay windows that exceed their operator's amount or duration limit for the card brand."""
    return find_windows_over_limit(
        *read_tables(spark, source, "pay_window", "operators", "tap")
    )


def overdue_open_windows(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    usual_max_days: int = 7
) -> DataFrame:
    """Find pay windows still open past their brand's maximum duration. They are not charged until closed."""
    return find_overdue_open_windows(
        *read_tables(spark, source, "pay_window", "operators"),
        as_of.date(),
        usual_max_days
    )


def card_brand_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find pay windows processed under a brand that does not match the operator's card prefix mapping."""
    return find_brand_mismatches(
        *read_tables(spark, source, "pay_window", "card_token", "operators")
    )
