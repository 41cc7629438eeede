"""Match the pay window and authorisation streams to find windows with no approved charge by the deadline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.payments import is_approved, is_charge
from tapledger.functions.times import timestamp_literal
from tapledger.plans.joins import lookup_join, prefilter_by_keys
from tapledger.sinks.append_once import (
    append_rows,
    create_empty_df,
    read_parquet_or_empty,
)
from tapledger.sinks.merged_tables import UpsertTable
from tapledger.sources.schemas import DAY_PARTITION_COLUMN
from tapledger.sources.tables import Source
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.running import (
    StreamHandle,
    with_batch_cache,
    day_partition_glob,
    collect_distinct_days,
    start,
)

# A pay window must be charged within this time of opening.
DEADLINE = timedelta(days=2)

_WINDOW_COLUMNS = ["pwid", "oper_id", "open_dttm", "amount_to_settle"]


def build_charge_events(windows: DataFrame, auths: DataFrame) -> DataFrame:
    """Union payable windows and charge attempts into a single schema, and add the day partition column."""
    payable = windows.filter(
        (F.col("amount_to_settle") > 0) & F.col("open_dttm").isNotNull()
    ).select(*_WINDOW_COLUMNS)
    attempts = (
        auths.filter(is_charge())
        .dropna(subset=["pay_window_id", "timestmp"])
        .select(F.col("pay_window_id").alias("pwid"), "uuid", "timestmp", "resp_code")
    )
    events = payable.unionByName(attempts, allowMissingColumns=True)
    return events.withColumn(
        DAY_PARTITION_COLUMN, F.to_date(F.coalesce("open_dttm", "timestmp"))
    )


def classify_windows(windows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each pay window's charge attempts within the deadline, and set ``finding`` if none was approved."""
    within_deadline = F.col("timestmp").between(
        F.col("open_dttm"), F.col("open_dttm") + DEADLINE
    )
    attempts = attempts.select("pwid", "uuid", "timestmp", "resp_code")
    attempt_counts = (
        lookup_join(attempts, windows.select("pwid", "open_dttm"), ["pwid"], "inner")
        .filter(within_deadline)
        .groupBy("pwid")
        .agg(
            F.count_distinct("uuid").alias("n_attempts"),
            F.count_if(is_approved()).alias("n_approved"),
        )
    )
    finding = F.when(F.col("n_attempts").isNull(), "not_tried").when(
        F.col("n_approved") == 0, "not_approved"
    )
    return (
        windows.select(*_WINDOW_COLUMNS)
        .join(attempt_counts, "pwid", "left")
        .select(
            *_WINDOW_COLUMNS,
            F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
            finding.alias("finding"),
        )
    )


def start_charges_stream(
    windows: DataFrame, auths: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamHandle:
    """Maintain the charge status of every payable window, allowing for late and out-of-order events.

    A stream-stream join would need unbounded state for both feeds. Instead, both are appended to a journal
    partitioned by day. Each batch reclassifies only the windows it affects, and since attempts count only until
    the deadline, it reads only the partitions around its own days. A replayed batch adds duplicate rows to the
    journal, which does not change any status.
    """
    spark = windows.sparkSession
    events = build_charge_events(windows, auths)
    journal_path = f"{folder}/journal"
    empty_df = create_empty_df(spark, events.schema)
    status_table = UpsertTable(
        spark, f"{folder}/table", classify_windows(empty_df, empty_df).schema, ["pwid"]
    )
    is_window = F.col("uuid").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df)
        append_rows(
            batch_df.hint("rebalance", DAY_PARTITION_COLUMN),
            journal_path,
            [DAY_PARTITION_COLUMN],
        )

        def read_journal(days_after: int) -> DataFrame:
            partition_glob = day_partition_glob(
                days, before=DEADLINE.days, after=days_after
            )
            return prefilter_by_keys(
                read_parquet_or_empty(
                    batch_df.sparkSession, journal_path, batch_df.schema, partition_glob
                ),
                batch_df,
                ["pwid"],
            )

        affected_windows = (
            read_journal(0)
            .filter(is_window)
            .join(batch_df.select("pwid").distinct(), "pwid", "left_semi")
        )
        status_table.merge(
            classify_windows(
                affected_windows, read_journal(DEADLINE.days).filter(~is_window)
            ),
            batch_id,
        )

    return StreamHandle(
        start(
            events.writeStream.foreachBatch(with_batch_cache(process_batch)),
            folder,
            every,
        ),
        status_table.read,
    )


def uncharged_windows_stream(
    spark: SparkSession,
    source: Source,
    *,
    feeds: str | None = None,
    as_of: datetime = defaults.AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Match incoming pay windows with authorisations, and report the windows not charged within two days."""
    folder = get_job_folder(spark, out, "uncharged_windows_stream")
    windows, auths = (
        read_table_stream(spark, source, name, feeds)
        for name in ("pay_window", "auth_tx")
    )
    statuses = start_charges_stream(windows, auths, folder).finish()
    return statuses.filter(
        F.col("finding").isNotNull()
        & (F.col("open_dttm") <= timestamp_literal(as_of - DEADLINE))
    )
