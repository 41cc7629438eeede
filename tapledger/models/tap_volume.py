"""Forecast each operator's daily tap volume as a baseline for detecting drops in incoming taps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.times import Period, explode_date_range
from tapledger.notify import Notify, log_figures
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sources.tables import Source, read_table

# Weight of the global weekly seasonality prior, as a pseudo-count of taps per operator.
GLOBAL_SEASONALITY_WEIGHT = 5_000


def compute_daily_volumes(
    taps: DataFrame, operators: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct taps per operator and day as ``actual``, filling missing days with 0."""
    counts = (
        taps.filter(Period.of_days(first_day, last_day).holds("server_dttm"))
        .groupBy("oper_id", F.to_date("server_dttm").alias("day"))
        .agg(F.count_distinct("tapid").alias("actual"))
    )
    date_spine = operators.select(
        "oper_id", explode_date_range(first_day, last_day).alias("day")
    )
    return date_spine.join(counts, ["oper_id", "day"], "left").fillna({"actual": 0})


def forecast_volumes(volumes: DataFrame, last_learning_day: date) -> DataFrame:
    """Return the days after ``last_learning_day`` with a ``forecast`` based only on data up to that day.

    Each operator's training volume is distributed across weekdays by its weekly seasonality, shrunk towards the
    global seasonality because a low-volume operator's weekday shares would be mostly noise.
    """
    is_training = F.col("day") <= last_learning_day
    training_volume = F.when(is_training, F.col("actual"))
    weekday = F.weekday("day")
    global_share = F.try_divide(
        F.sum(training_volume).over(Window.partitionBy(weekday)),
        F.sum("own_total").over(Window.partitionBy("day")),
    )
    operator_weekday_window = Window.partitionBy("oper_id", weekday)
    operator_total = F.col("own_total")
    weekday_total = F.sum(training_volume).over(operator_weekday_window)
    smoothed_share = (weekday_total + GLOBAL_SEASONALITY_WEIGHT * global_share) / (
        operator_total + GLOBAL_SEASONALITY_WEIGHT
    )
    weekday_forecast = F.try_divide(
        operator_total * smoothed_share,
        F.count(training_volume).over(operator_weekday_window),
    )
    operator_window = Window.partitionBy("oper_id")
    return (
        volumes.withColumns(
            {
                "own_total": F.sum(training_volume).over(operator_window),
                "own_mean": F.avg(training_volume).over(operator_window),
            }
        )
        .withColumn("forecast", F.coalesce(weekday_forecast, "own_mean", F.lit(0.0)))
        .filter(~is_training)
        .select("oper_id", "day", "actual", "forecast")
    )


def tap_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = defaults.FIRST_BUSINESS_DAY,
    last_learning_day: date = date(2025, 3, 4),
    days_ahead: int = 7,
    notify: Notify = log_figures,
) -> DataFrame:
    """Forecast each operator's daily tap volume, for one week by default, alongside the actual counts."""
    last_day = last_learning_day + timedelta(days=days_ahead)
    taps = read_table(spark, source, "tap", Period.of_days(first_day, last_day))
    volumes = compute_daily_volumes(
        taps, read_table(spark, source, "operators"), first_day, last_day
    )
    relative_error = F.try_divide(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum("actual")
    )
    forecasts, metrics = materialize_and_measure(
        forecast_volumes(volumes, last_learning_day), relative_error=relative_error
    )
    notify(**metrics)
    return forecasts
