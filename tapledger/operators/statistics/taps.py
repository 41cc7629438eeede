"""Tap statistics: daily volumes, heavy-hitter cards and upload delays."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.payments import normalized_card_token
from tapledger.functions.times import seconds_between
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sources.tables import Source, read_table

_DAY_KEY = ["oper_id", "day"]
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def _most_frequent(column: str) -> Column:
    """Build an aggregate that picks the non-null value with the highest ``count``, breaking ties by lowest value."""
    sort_key = F.struct((-F.col("count")).alias("rank"), column)
    return F.min(F.when(F.col(column).isNotNull(), sort_key))[column]


def compute_daily_metrics(taps: DataFrame) -> DataFrame:
    """Compute tap and card counts, busiest terminal, peak hour and week-over-week change per operator and day."""
    dimensions = ["token", "term_id", "hour"]
    week_ago_window = (
        Window.partitionBy("oper_id").orderBy(F.unix_date("day")).rangeBetween(-7, -7)
    )
    return (
        taps.dropna(subset=["oper_id", "server_dttm"])
        .select("tapid", "oper_id", normalized_card_token(), "term_id", "server_dttm")
        .distinct()
        .withColumns({"day": F.to_date("server_dttm"), "hour": F.hour("server_dttm")})
        .groupingSets(
            [[*_DAY_KEY, dimension] for dimension in dimensions], *_DAY_KEY, *dimensions
        )
        .count()
        .groupBy(*_DAY_KEY)
        .agg(
            F.sum(F.when(F.col("hour").isNotNull(), F.col("count"))).alias("n_taps"),
            F.count("token").alias("n_cards"),
            _most_frequent("term_id").alias("top_term_id"),
            _most_frequent("hour").alias("peak_hour"),
        )
        .withColumn(
            "week_change",
            F.col("n_taps")
            - F.coalesce(F.sum("n_taps").over(week_ago_window), F.lit(0)),
        )
    )


def find_heavy_hitter_cards(taps: DataFrame, min_share: float) -> DataFrame:
    """Find the card tokens that account for at least ``min_share`` of all taps.

    The counts are exact: deduplicating taps already requires a full shuffle, after which exact counting
    costs little more than a sketch would.
    """
    distinct_taps = (
        taps.dropna(subset=["token"])
        .select("tapid", normalized_card_token())
        .distinct()
    )
    tap_counts = distinct_taps.groupBy("token").agg(F.count("*").alias("est_taps"))
    tap_counts, metrics = materialize_and_measure(
        tap_counts, n_total=F.coalesce(F.sum("est_taps"), F.lit(0))
    )
    n_total = metrics["n_total"]
    return tap_counts.filter(F.col("est_taps") >= min_share * n_total).withColumn(
        "n_total", F.lit(n_total).cast("bigint")
    )


def compute_upload_delay_quantiles(taps: DataFrame) -> DataFrame:
    """Estimate quantiles of the terminal-to-server delay in seconds per operator, using a bounded-size sketch."""
    delay_seconds = seconds_between("term_dttm", "server_dttm").cast("double")
    return (
        taps.select("tapid", "oper_id", "term_dttm", "server_dttm")
        .dropna()
        .distinct()
        .groupBy("oper_id")
        .agg(
            F.count("*").alias("n_taps"),
            F.count_if(delay_seconds > 3600).alias("n_over_hour"),
            F.percentile_approx(
                delay_seconds, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def daily_tap_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily tap metrics per operator, including busiest terminal, peak hour and week-over-week change."""
    return compute_daily_metrics(read_table(spark, source, "tap"))


def heavy_cards_estimate(
    spark: SparkSession, source: Source, *, min_share: float = 0.0015
) -> DataFrame:
    """Find cards with an unusually high share of all taps, such as test, shared or misused cards."""
    return find_heavy_hitter_cards(read_table(spark, source, "tap"), min_share)


def upload_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate tap upload delay quantiles per operator, to help set the backlog check's age limit."""
    return compute_upload_delay_quantiles(read_table(spark, source, "tap"))
