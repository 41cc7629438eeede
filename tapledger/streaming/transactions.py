"""Build the transaction report incrementally from the authorisation stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.operators.reports.transaction_lines import (
    LINE_SCHEMA,
    TransactionLookups,
    card_columns,
    window_columns,
)
from tapledger.plans.concurrent import map_concurrently
from tapledger.sinks.append_once import (
    append_rows,
    read_parquet_or_empty,
    exclude_existing_keys,
)
from tapledger.sources.tables import Source, read_table
from tapledger.streaming.bucketed_copy import BucketedCopy
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.running import (
    StreamHandle,
    with_batch_cache,
    day_partition_glob,
    collect_distinct_days,
    start,
)


class BucketedLookups:
    """Bucketed copies of a source's card and pay window tables, stored under ``folder``."""

    def __init__(self, spark: SparkSession, source: Source, folder: str) -> None:
        self.spark, self.source = spark, source
        self._copies = (
            BucketedCopy(spark, source, "card_token", card_columns, "token", folder),
            BucketedCopy(spark, source, "pay_window", window_columns, "vs", folder),
        )

    def for_batch(self, batch_id: int) -> TransactionLookups:
        """The tables as they are now or, for a repeated batch, as it found them before."""
        cards, windows = map_concurrently(
            self.spark, lambda copy: copy.for_batch(batch_id), self._copies
        )
        return TransactionLookups(
            cards, windows, read_table(self.spark, self.source, "operators")
        )


def start_transactions_stream(
    auths: DataFrame, source: Source, folder: str, *, every: timedelta | None = None
) -> StreamHandle:
    """Append each authorisation's report rows to its event-date partition, however late it arrives.

    Each batch is joined to the cards, pay windows and operators in ``source`` as of its first attempt, so a running
    stream picks up new records. A batch never shuffles the full lookup tables, and reads only the buckets for its
    tokens and references.
    """
    spark, report_path = auths.sparkSession, f"{folder}/report"
    lookups = BucketedLookups(spark, source, f"{folder}/lookups")
    may_be_replay = True

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        report_rows = lookups.for_batch(batch_id).report(batch_df)
        # Only the first batch after startup can be a replay that was already fully or partially written.
        if may_be_replay:
            partition_glob = day_partition_glob(
                collect_distinct_days(batch_df, F.to_date("timestmp")),
                column="report_date",
            )
            report_rows = exclude_existing_keys(
                report_rows, report_path, ["uuid", "card_id", "pwid"], partition_glob
            )
        append_rows(
            report_rows.hint("rebalance", "report_date"), report_path, ["report_date"]
        )
        may_be_replay = False

    query = start(
        auths.writeStream.foreachBatch(with_batch_cache(append_batch)), folder, every
    )
    return StreamHandle(
        query, lambda: read_parquet_or_empty(spark, report_path, LINE_SCHEMA)
    )


def daily_transactions_stream(
    spark: SparkSession,
    source: Source,
    *,
    feeds: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Build the transaction report incrementally, adding each authorisation to the report for its event date."""
    folder = get_job_folder(spark, out, "daily_transactions_stream")
    auths = read_table_stream(spark, source, "auth_tx", feeds)
    return start_transactions_stream(auths, source, folder).finish().drop("oper_id")
