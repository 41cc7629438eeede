"""Helpers for starting checkpointed streaming queries and processing their micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapledger.folders import scratch_scope
from tapledger.plans.lineage import with_row_count_hint
from tapledger.sinks.merged_tables import UpsertTable
from tapledger.sources.schemas import DAY_PARTITION_COLUMN, NULL_PARTITION


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[..., DataFrame]

    def finish(self, *read_args: object) -> DataFrame:
        """Wait for the query to terminate and return ``read(*read_args)``. Query failures are raised here."""
        self.query.awaitTermination()
        return self.read(*read_args)


def start(
    writer: DataStreamWriter, folder: str, every: timedelta | None
) -> StreamingQuery:
    """Start a checkpointed query with trigger interval ``every``, or with ``availableNow`` if it is None."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def with_full_batch_consumption(
    write_batch: Callable[[DataFrame, int], bool],
) -> Callable[[DataFrame, int], None]:
    """Wrap an idempotent sink for a stateful query, so that skipped batches are still fully consumed.

    After a restart, Spark replays the last batch and commits its state only if all of its rows are read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            batch_df.write.format("noop").save(mode="append")

    return process_batch


def with_batch_cache(
    handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Cache each batch for a handler that uses it several times, then release the cache and scratch data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # count() populates the cache in parallel, whereas an initial sample would populate it file by file.
            n_rows = batch_df.persist().count()
            with scratch_scope():
                handler(with_row_count_hint(batch_df, n_rows), batch_id)
        finally:
            batch_df.unpersist()

    return process_batch


def materialize_aggregate(
    aggregate: DataFrame, keys: Sequence[str], folder: str, every: timedelta | None
) -> StreamHandle:
    """Materialize a streaming aggregate as a table. Each batch upserts only the groups that it changed.

    Intended for keys whose cardinality does not grow with input volume, such as terminals or time windows.
    """
    spark = aggregate.sparkSession
    table = UpsertTable(spark, f"{folder}/table", aggregate.schema, keys)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(
        with_full_batch_consumption(table.merge)
    )
    return StreamHandle(start(writer, folder, every), table.read)


def collect_distinct_days(
    batch_df: DataFrame, day_column: Column | str = DAY_PARTITION_COLUMN
) -> set[date | None]:
    """Collect the distinct days in a batch. The result is bounded by the date range, so it is safe to collect."""
    return {row[0] for row in batch_df.select(day_column).distinct().collect()}


def day_partition_glob(
    days: set[date | None],
    before: int = 0,
    after: int = 0,
    column: str = DAY_PARTITION_COLUMN,
) -> str:
    """Build a glob for the partitions of ``days``, plus the ``before`` preceding and ``after`` following days."""
    offsets = [timedelta(days=offset) for offset in range(-before, after + 1)]
    partition_values = {
        NULL_PARTITION if day is None else str(day + offset)
        for day in days
        for offset in offsets
    }
    return f"{column}={{{','.join(sorted(partition_values))}}}"
