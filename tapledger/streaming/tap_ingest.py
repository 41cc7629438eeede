"""Ingest and deduplicate the raw tap feed, writing valid taps to a clean table and quarantining the rest."""

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder, scratch_scope
from tapledger.functions.times import slot_number
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import get_known_row_count, materialize_partitioned
from tapledger.sinks.append_once import append_rows, read_parquet_or_empty
from tapledger.sources.schemas import DAY_PARTITION_COLUMN
from tapledger.sources.tables import Source, read_table, get_table_path
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.running import StreamHandle, day_partition_glob, start

STORED = "stored"


def with_outcome(taps: DataFrame, operators: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` and day partition columns. Tokens are lower-cased only for valid taps."""
    outcome = (
        F.when(F.col("_known").isNull(), "no_operator")
        .when(F.coalesce("token", F.lit("")) == "", "no_token")
        .when(F.col("server_dttm").isNull(), "no_time")
        .otherwise(STORED)
    )
    is_valid = F.col("outcome") == STORED
    return (
        taps.join(
            operators.select("oper_id", F.lit(True).alias("_known")), "oper_id", "left"
        )
        .select(*taps.columns, outcome.alias("outcome"))
        .withColumn(
            "token", F.when(is_valid, F.lower("token")).otherwise(F.col("token"))
        )
        .withColumn(DAY_PARTITION_COLUMN, F.to_date("server_dttm"))
    )


def _materialize_distinct_taps(
    batch_df: DataFrame, epoch_hour: Column
) -> tuple[DataFrame, list[tuple[date | None, int | None]]]:
    """Materialize a batch's distinct taps, partitioned by outcome, and return them with their (day, hour) pairs."""
    observation = Observation()
    hours_metric = F.to_json(
        F.collect_set(
            F.struct(F.col(DAY_PARTITION_COLUMN).alias("day"), epoch_hour.alias("hour"))
        )
    ).alias("hours")
    taps = materialize_partitioned(
        batch_df.distinct().observe(observation, hours_metric), "outcome"
    )
    day_hours = json.loads(observation.get["hours"])
    return taps, [
        (date.fromisoformat(entry["day"]), entry["hour"]) if entry else (None, None)
        for entry in day_hours
    ]


def start_tap_ingest_stream(
    taps: DataFrame,
    operators: DataFrame,
    folder: str,
    *,
    every: timedelta | None = None,
) -> StreamHandle:
    """Write deduplicated taps to ``tap.parquet`` or ``quarantine``, so that ``folder`` can be read as a source.

    A duplicate is an exact copy, so it has the original's timestamp however late it arrives. Each batch is
    therefore deduplicated only against stored taps from the same hours, and no tap ids accumulate in Spark's state.

    Both tables are partitioned by day. Files in the clean table are sorted by terminal and have Bloom filters on
    the tap id, so lookups skip most of the data.
    """
    classified = with_outcome(taps, operators)
    clean_path = get_table_path(folder, "tap")
    quarantine_path = f"{folder}/quarantine"
    epoch_hour = slot_number("server_dttm", timedelta(hours=1))
    is_valid = F.col("outcome") == STORED

    def read_ingested_taps(
        spark: SparkSession, partition_glob: str | None = None
    ) -> DataFrame:
        clean_taps = read_parquet_or_empty(
            spark, clean_path, classified.schema, partition_glob
        ).withColumn("outcome", F.lit(STORED))
        return clean_taps.unionByName(
            read_parquet_or_empty(
                spark, quarantine_path, classified.schema, partition_glob
            )
        )

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            incoming, day_hours = _materialize_distinct_taps(batch_df, epoch_hour)
            existing = read_ingested_taps(
                batch_df.sparkSession, day_partition_glob({day for day, _ in day_hours})
            )
            # Build the IN list as SQL, since passing a long list to `isin` value by value is slow.
            hours_sql = ", ".join(
                ["NULL", *(str(hour) for day, hour in day_hours if day)]
            )
            existing_ids = (
                existing.withColumn("hour", epoch_hour)
                .filter(f"hour IS NULL OR hour IN ({hours_sql})")
                .select("tapid")
            )
            # Join only the ids. Duplicates are usually few, so they can be removed without shuffling full rows.
            duplicates = MeasuredTable(
                incoming.select("tapid").join(existing_ids, "tapid", "left_semi")
            )
            new_taps = (
                duplicates.join_to(incoming, ["tapid"], "left_anti")
                if get_known_row_count(duplicates.rows)
                else incoming
            )
            valid_taps = (
                new_taps.filter(is_valid)
                .drop("outcome")
                .hint("rebalance", DAY_PARTITION_COLUMN)
            )
            append_rows(
                valid_taps.sortWithinPartitions(
                    DAY_PARTITION_COLUMN, "term_id", "server_dttm"
                ),
                clean_path,
                [DAY_PARTITION_COLUMN],
                searched=["tapid"],
            )
            append_rows(
                new_taps.filter(~is_valid).hint("rebalance", DAY_PARTITION_COLUMN),
                quarantine_path,
                [DAY_PARTITION_COLUMN],
            )

    return StreamHandle(
        start(classified.writeStream.foreachBatch(ingest_batch), folder, every),
        lambda: read_ingested_taps(taps.sparkSession),
    )


def tap_ingest_stream(
    spark: SparkSession,
    source: Source,
    *,
    feeds: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Ingest the raw tap feed and count the taps written per outcome, operator and day."""
    folder = get_job_folder(spark, out, "tap_ingest_stream")
    taps = read_table_stream(spark, source, "tap", feeds)
    ingested = start_tap_ingest_stream(
        taps, read_table(spark, source, "operators"), folder
    ).finish()
    return ingested.groupBy(
        "outcome", "oper_id", F.col(DAY_PARTITION_COLUMN).alias("day")
    ).agg(F.count("*").alias("n_taps"))
