"""Purge taps that were registered but never removed from the registration queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.notify import Notify, log_figures
from tapledger.plans.joins import lookup_join, prefilter_by_keys
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sinks.snapshots import write_snapshot
from tapledger.sources.tables import Source, read_tables


def with_registered_flag(queue: DataFrame, taps: DataFrame) -> DataFrame:
    """Add a ``registered`` flag indicating whether each queued tap exists in ``taps``."""
    registered_taps = (
        prefilter_by_keys(taps.select("tapid"), queue, ["tapid"])
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    return lookup_join(queue, registered_taps, ["tapid"]).fillna({"registered": False})


def purge_registered_taps(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    notify: Notify = log_figures
) -> DataFrame:
    """Write a new snapshot of the queue without already registered taps, which trigger false backlog alerts.

    Returns the dropped and retained row counts per operator.
    """
    queue = with_registered_flag(*read_tables(spark, source, "tap_temp", "tap"))
    queue, metrics = materialize_and_measure(queue, n_changed=F.count_if("registered"))
    pending_taps = queue.filter("not registered").drop("registered")
    snapshot = write_snapshot(
        spark,
        get_job_folder(spark, out, "purge_registered_taps"),
        {"tap_temp": pending_taps},
    )
    notify(**metrics, snapshot=snapshot)
    return queue.groupBy("oper_id").agg(
        F.count_if("registered").alias("n_dropped"),
        F.count_if(~F.col("registered")).alias("n_kept"),
    )
