"""A Spark session configured for these jobs. Every job also runs on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tokens and stage names are ASCII; loading the ICU tables would add seconds to each executor's startup.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming and iterative jobs reuse more plans than the default 100 cache entries can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "tapledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and parallelism come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    # Spark's default of 200 shuffle partitions only adds overhead in local mode.
    if is_single_machine(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
