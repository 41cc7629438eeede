"""Merge-on-read tables that are updated from numbered batches.

Parquet files are immutable, and rewriting a large table for every batch would be too expensive. Each batch
is therefore stored as a delta, and the deltas are merged at read time. Periodic compaction writes a full
snapshot to keep reads cheap. Each batch becomes visible to readers atomically.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapledger.folders import OwnFolder, scratch_scope
from tapledger.plans.lineage import materialize
from tapledger.sinks.append_once import create_empty_df
from tapledger.sinks.versions import (
    Version,
    new_version,
    iter_versions_newest_first,
    get_latest_version,
)

COMPACT_EVERY = 16

_BATCH = "_batch"
_FULL = "full"
_CHANGES = "changes"


class MergedTable:
    """A table merged on read by ``combine``, whose result must not change when older rows are already combined."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.compact_every = compact_every
        self._written: dict[int, OwnFolder] = {}

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self.combine(self._stored(self._in_use()))

    def merge(self, df: DataFrame, batch_id: int) -> bool:
        """Merge a batch unless the same or a later batch ID is already committed. Return whether it was merged."""
        active_versions = self._in_use()
        if active_versions and batch_id <= active_versions[-1].number:
            return False
        df = df.select(*self.schema.names)
        should_compact = len(active_versions) >= self.compact_every
        with new_version(
            self.spark, self.folder, _FULL if should_compact else _CHANGES, batch_id
        ) as folder:
            if should_compact:
                self._write_combined(df, active_versions, folder.path)
            else:
                df.write.parquet(folder.path)
        self._written[batch_id] = folder
        if should_compact:
            self._remove_own_versions(before=active_versions[0].number)
        return True

    def _write_combined(
        self, df: DataFrame, active_versions: list[Version], path: str
    ) -> None:
        """Write a compacted snapshot of the active versions and the new batch.

        The batch is materialized first because ``combine`` may read it twice, which a stateful query does not allow.
        """
        with scratch_scope():
            self.combine(
                self._stored(active_versions).unionByName(materialize(df))
            ).write.parquet(path)

    def _in_use(self) -> list[Version]:
        versions = []
        for version in iter_versions_newest_first(self.spark, self.folder):
            versions.insert(0, version)
            if version.label == _FULL:
                break
        return versions

    def _stored(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[version.path for version in versions]
        )

    def _remove_own_versions(self, before: int) -> None:
        """Delete versions this instance wrote two compactions ago. The previous generation may still have readers."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            self._written.pop(batch_id).remove()


class UpsertTable:
    """A table that keeps the latest row per key, ranked by ``order`` and then by batch ID.

    If ``order`` is set, a batch may contain several rows per key and is deduplicated before it is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self.ranked = [
            *order,
            _BATCH,
            *[name for name in schema.names if name not in [*keys, *order]],
        ]
        storage_schema = StructType([*schema, StructField(_BATCH, LongType())])
        self._table = MergedTable(
            spark, folder, storage_schema, self._winners, compact_every
        )

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._table.read().drop(_BATCH)

    def merge(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch unless the same or a later batch ID is already committed. Return whether it was merged."""
        df = df.withColumn(_BATCH, F.lit(batch_id).cast("bigint")).select(
            *self._table.schema.names
        )
        return self._table.merge(self._winners(df) if self.order else df, batch_id)

    def merge_next(self, df: DataFrame) -> None:
        """Upsert a batch using the next available batch ID."""
        latest_version = get_latest_version(self._table.spark, self._table.folder)
        self.merge(df, latest_version.number + 1 if latest_version else 0)

    def _winners(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*self.keys).agg(
            F.max(F.struct(*self.ranked)).alias("_best")
        )
        return latest_df.select(*self.keys, "_best.*").select(*df.columns)
