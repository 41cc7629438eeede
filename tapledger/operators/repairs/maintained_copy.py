"""A versioned copy of the source tables that accumulates deny-list changes and repairs.

Tables are copy-on-write: each is copied from the source as version 0 when it is first changed. Each request then
atomically commits a new version containing only the table it changed. Versions are immutable, so every earlier
version stays readable.

The deny-list log is append-only, so rows added to the source log later are merged in with the next change to it. The
other tables are not synced with the source after the initial copy.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder, read_metadata, write_note
from tapledger.functions.text import named
from tapledger.sinks.versions import Version, list_complete_versions, new_version
from tapledger.sources.tables import (
    Source,
    compute_files_digest,
    get_source_folders,
    read_table,
    get_table_path,
)

_REQUEST_FILE = "_request.json"
_APPEND_ONLY_TABLE = "stoplist_inc"
_UNCHANGED_LABEL = "unchanged"


class RequestRejectedError(ValueError):
    """Raised when a request cannot be applied. The store is left unchanged."""


@dataclass(frozen=True)
class AppliedRequest:
    """The result of a request: the version it created, that version's path and the number of changed rows."""

    version: int
    path: str
    n_changed: int


class MaintainedCopy:
    """A versioned table store in ``folder``. Each version is labelled with the table it contains."""

    def __init__(self, spark: SparkSession, source: Source, folder: str) -> None:
        self.spark = spark
        self.origin = source
        self.folder = folder

    @classmethod
    def under(
        cls, spark: SparkSession, source: Source, out: str | None
    ) -> "MaintainedCopy":
        """Return the store shared by all jobs with the same ``out``."""
        return cls(spark, source, get_job_folder(spark, out, "maintained_copy"))

    def current_version(self) -> int:
        """Return the latest version number."""
        return max(
            (
                version.number
                for version in list_complete_versions(self.spark, self.folder)
            ),
            default=0,
        )

    def source(self, version: int | None = None) -> list[str]:
        """Return a job source with the tables as of ``version``, which defaults to the latest."""
        return [
            *(v.path for v in self._newest_by_table(version).values()),
            *get_source_folders(self.origin),
        ]

    def apply(
        self,
        name: str,
        arguments: dict,
        table: str,
        transform: Callable[[DataFrame], DataFrame | None],
    ) -> AppliedRequest:
        """Apply a request to the current version idempotently.

        ``transform`` takes the table and returns it with a ``changed`` flag marking the modified rows, or None if it
        detects a no-op. Reusing a request name with different ``arguments`` raises :class:`RequestRejectedError`.
        """
        normalized_args = json.loads(json.dumps(arguments, default=str))
        for version in list_complete_versions(self.spark, self.folder):
            metadata = self._note(version)
            if metadata.get("name") == name:
                if metadata["arguments"] != normalized_args:
                    raise RequestRejectedError(
                        f"the name is taken by another request: {metadata['arguments']}"
                    )
                return AppliedRequest(
                    version.number, version.path, metadata["n_changed"]
                )

        source_files = (
            compute_files_digest(self.spark, self.origin, table)
            if table == _APPEND_ONLY_TABLE
            else None
        )
        current_df = self._table_to_change(table, source_files)
        updated_df = transform(current_df)
        observation = Observation()
        next_version = self.current_version() + 1
        with new_version(
            self.spark,
            self.folder,
            _UNCHANGED_LABEL if updated_df is None else table,
            next_version,
        ) as pending:
            if updated_df is not None:
                observed_df = updated_df.observe(
                    observation, F.count_if("changed").alias("n_changed")
                )
                observed_df.select(*map(named, current_df.columns)).write.parquet(
                    get_table_path(pending.path, table)
                )
            n_changed = 0 if updated_df is None else observation.get["n_changed"]
            metadata = {
                "name": name,
                "arguments": normalized_args,
                "n_changed": n_changed,
                "source_files": source_files,
            }
            write_note(self.spark, f"{pending.path}/{_REQUEST_FILE}", metadata)
        return AppliedRequest(next_version, pending.path, n_changed)

    def _table_to_change(self, table: str, source_files: str | None) -> DataFrame:
        latest_version = self._newest_by_table(None).get(table)
        if latest_version is None:
            with new_version(self.spark, self.folder, table, 0) as initial_version:
                read_table(self.spark, self.origin, table).write.parquet(
                    get_table_path(initial_version.path, table)
                )
                write_note(
                    self.spark,
                    f"{initial_version.path}/{_REQUEST_FILE}",
                    {"source_files": source_files},
                )
            return read_table(self.spark, initial_version.path, table)
        stored_df = read_table(self.spark, latest_version.path, table)
        if self._note(latest_version)["source_files"] == source_files:
            return stored_df
        source_df = read_table(self.spark, self.origin, table).select(
            *map(named, stored_df.columns)
        )
        return stored_df.unionByName(source_df.exceptAll(stored_df))

    def _newest_by_table(self, version: int | None) -> dict[str, Version]:
        versions = (
            v
            for v in list_complete_versions(self.spark, self.folder)
            if v.label != _UNCHANGED_LABEL
        )
        return {v.label: v for v in versions if version is None or v.number <= version}

    def _note(self, version: Version) -> dict:
        return read_metadata(self.spark, f"{version.path}/{_REQUEST_FILE}")
