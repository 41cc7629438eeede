"""Maintain the current deny-list state of every card from the change stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.payments import ADDED
from tapledger.operators.denylist.changes import CARD_KEY, filter_valid_changes
from tapledger.sinks.merged_tables import UpsertTable
from tapledger.sources.tables import Source
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.running import StreamHandle, start


def start_denylist_stream(
    changelog_df: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamHandle:
    """Upsert each card's latest change. All state is in the stored table, so Spark keeps no per-card state."""
    changes_df = filter_valid_changes(changelog_df)
    # Removals have the higher type value, so they take precedence when timestamps tie.
    table = UpsertTable(
        changelog_df.sparkSession,
        f"{folder}/table",
        changes_df.schema,
        CARD_KEY,
        order=["dttm", "type"],
    )

    def read_state() -> DataFrame:
        is_denied = F.col("type") == ADDED
        return table.read().select(
            *CARD_KEY,
            is_denied.alias("denied"),
            F.col("dttm").alias("last_change_dttm"),
        )

    return StreamHandle(
        start(changes_df.writeStream.foreachBatch(table.merge), folder, every),
        read_state,
    )


def denylist_state_stream(
    spark: SparkSession,
    source: Source,
    *,
    feeds: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain a table of the current deny-list state of every card."""
    folder = get_job_folder(spark, out, "denylist_state_stream")
    return start_denylist_stream(
        read_table_stream(spark, source, "stoplist_inc", feeds), folder
    ).finish()
