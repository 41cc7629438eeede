"""Track the backlog of queued but unregistered taps from the queue and registration streams."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger import defaults
from tapledger.folders import get_job_folder, scratch_scope
from tapledger.notify import Notify, log_figures
from tapledger.operators.monitors.tap_backlog import (
    notify_backlog_status,
    evaluate_backlogs,
    exceeds_any_age_limit,
)
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.key_lists import spelled_out
from tapledger.plans.lineage import materialize
from tapledger.sinks.append_once import create_empty_df
from tapledger.sinks.layouts import cluster_by_range, build_bloom_filter_writer
from tapledger.sinks.versions import (
    Version,
    list_all_versions,
    is_complete,
    new_version,
    get_latest_version,
)
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import Source, read_tables
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.running import StreamHandle, start

COMPACTION_INTERVAL = 16

# An event is either a queued tap or a registration, for which only the tap id is set.
_EVENT_SCHEMA = SCHEMAS["tap_temp"]
# `in_doubt` is true for a tap not yet verified against the older segments, and null otherwise.
_PENDING_TAP_SCHEMA = StructType([*_EVENT_SCHEMA]).add("in_doubt", "boolean")


def still_waiting(events: DataFrame) -> DataFrame:
    """Return each queued tap that has no registration (a row with null ``oper_id``), with its earliest queue time."""
    registered = events.filter(F.col("oper_id").isNull()).select("tapid")
    queued = (
        events.dropna()
        .groupBy("tapid", "oper_id")
        .agg(F.min("server_dttm").alias("server_dttm"))
    )
    return queued.join(registered, "tapid", "left_anti")


class Backlog:
    """A journal of queued and registered taps, with a snapshot of the pending taps as of a high-water mark.

    The journal has one *segment* per batch, numbered by batch id and labelled with its length in batches. A read
    advances the high-water mark incrementally, matching pending taps against only the new segments. A queue event
    can arrive after its registration, so each newly pending tap is also verified once against the older segments.
    Segments are sorted by tap id and have Bloom filters. Every ``merge_every`` segments of equal length are
    compacted into a larger one, so a lookup opens few of them.

    Under heavy load, every read finds too many in-flight taps for a Bloom filter lookup. These stay unverified
    (``in_doubt``) until a read requests them, and nearly all are registered before then. A full journal scan is
    therefore needed only when many taps become overdue at once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge_every: int = COMPACTION_INTERVAL
    ) -> None:
        self.spark, self.merge_every = spark, merge_every
        self._journal = f"{folder}/journal"
        self._marks = f"{folder}/waiting"

    def record(self, events: DataFrame, batch: int) -> None:
        """Append a batch to the journal and compact segments when due. Already recorded batches are skipped."""
        if any(segment.number == batch for segment in self._batches(after=batch - 1)):
            return
        self._write_segment(events, batch, 1)
        length = 1
        while (batch + 1) % (length * self.merge_every) == 0:
            length *= self.merge_every
        if length > 1:
            self._write_segment(
                self._registered(after=batch - length, until=batch), batch, length
            )

    def waiting(self, condition: Column | None = None) -> DataFrame:
        """Return the pending taps as of the last recorded batch, optionally filtered by ``condition``.

        No journal files are read unless there is a new batch or an unverified tap matches the condition.
        """
        condition = F.lit(True) if condition is None else condition
        latest_version = get_latest_version(self.spark, self._marks)
        snapshot_versions, high_water_mark = (
            ([latest_version], latest_version.number) if latest_version else ([], -1)
        )
        new_segments = self._batches(after=high_water_mark)
        snapshot = self._read(snapshot_versions, _PENDING_TAP_SCHEMA)
        if (
            not new_segments
            and snapshot.filter(F.col("in_doubt") & condition).isEmpty()
        ):
            return snapshot.filter(condition).drop("in_doubt")
        # Verification can run several times at one high-water mark. The revision in the label orders those versions.
        revision = (
            0
            if new_segments
            else int(latest_version.label.removeprefix("waiting") or 0) + 1
        )
        last_batch_id = new_segments[-1].number if new_segments else high_water_mark
        with scratch_scope(), new_version(
            self.spark, self._marks, f"waiting{revision:08d}", last_batch_id
        ) as folder:
            pending = still_waiting(self._read(snapshot_versions + new_segments))
            if latest_version:
                verified = (
                    snapshot.filter(F.isnull("in_doubt"))
                    .select("tapid", F.lit(True).alias("sure"))
                    .distinct()
                )
                pending = pending.join(verified, "tapid", "left").withColumn(
                    "in_doubt", F.when(F.isnull("sure"), True)
                )
                pending = self._looked_up(
                    materialize(pending.drop("sure")), condition, until=high_water_mark
                )
            pending.write.parquet(folder.path)
        return (
            self.spark.read.schema(_EVENT_SCHEMA).parquet(folder.path).filter(condition)
        )

    def _looked_up(
        self, pending: DataFrame, condition: Column, until: int
    ) -> DataFrame:
        """Check unverified taps against past registrations, dropping matches and marking the rest as verified.

        Look up all unverified taps by id if there are few enough, or else only those matching ``condition``.
        If both sets are too large, check all unverified taps in one full scan.
        """
        history = self._registered(after=-1, until=until).select("tapid")
        should_verify = F.col("in_doubt")
        for candidate_filter in (should_verify, should_verify & condition):
            if (
                key_filter := spelled_out(pending.filter(candidate_filter), "tapid")
            ) is not None:
                history = history.filter(key_filter)
                should_verify = candidate_filter
                break
        registered = MeasuredTable(
            pending.filter(should_verify).select("tapid")
        ).join_to(history, ["tapid"], "left_semi")
        remaining = pending.join(registered, "tapid", "left_anti")
        return remaining.withColumn(
            "in_doubt", F.when(should_verify, None).otherwise(F.col("in_doubt"))
        )

    def _write_segment(
        self, events: DataFrame, last_batch_id: int, length: int
    ) -> None:
        with new_version(
            self.spark, self._journal, str(length), last_batch_id
        ) as folder:
            build_bloom_filter_writer(
                cluster_by_range(events.distinct(), _EVENT_SCHEMA.names), ["tapid"]
            ).save(folder.path)

    def _batches(self, after: int) -> list[Version]:
        """List the complete single-batch segments with a batch id greater than ``after``."""
        newer_segments = (
            version
            for version in list_all_versions(self.spark, self._journal)
            if version.number > after
        )
        return [
            segment
            for segment in newer_segments
            if segment.label == "1" and is_complete(self.spark, segment)
        ]

    def _registered(self, after: int, until: int) -> DataFrame:
        """Read the registrations in the batch range ``(after, until]`` from the largest segments that cover it."""
        segments = list_all_versions(self.spark, self._journal)
        selected = []
        for segment in sorted(
            segments,
            key=lambda version: (version.number, int(version.label)),
            reverse=True,
        ):
            if after < segment.number <= until and is_complete(self.spark, segment):
                selected.append(segment)
                until = segment.number - int(segment.label)
        return self._read(selected).filter(F.col("oper_id").isNull())

    def _read(
        self, versions: list[Version], schema: StructType = _EVENT_SCHEMA
    ) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )


def start_backlog_stream(
    queued: DataFrame,
    registered: DataFrame,
    folder: str,
    *,
    every: timedelta | None = None,
) -> StreamHandle:
    """Maintain a :class:`Backlog` of pending taps without using Spark's state store."""
    events = (
        queued.select(*_EVENT_SCHEMA.names)
        .dropna()
        .unionByName(registered.select("tapid"), allowMissingColumns=True)
    )
    backlog = Backlog(queued.sparkSession, folder)
    return StreamHandle(
        start(events.writeStream.foreachBatch(backlog.record), folder, every),
        backlog.waiting,
    )


def tap_backlog_stream(
    spark: SparkSession,
    source: Source,
    *,
    feeds: str | None = None,
    clock: datetime = defaults.CLOCK,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Stream queued and registered taps and alert on a backlog.

    The stored backlog is evaluated against ``clock``, so it ages and can become critical without new input.
    """
    folder = get_job_folder(spark, out, "tap_backlog_stream")
    queued, registered = (
        read_table_stream(spark, source, name, feeds) for name in ("tap_temp", "tap")
    )
    config, operators = read_tables(spark, source, "monitor_config", "operators")
    is_overdue = exceeds_any_age_limit(config, clock)
    statuses = evaluate_backlogs(
        config,
        operators,
        start_backlog_stream(queued, registered, folder).finish(is_overdue),
        clock,
    )
    return notify_backlog_status(statuses, notify).select(
        "section", "oper_id", "n_waiting", "oldest_dttm", "severity"
    )
