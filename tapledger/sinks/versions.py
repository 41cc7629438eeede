"""Versioned folders that are committed with a marker file.

Each version is written to its own folder and then marked complete. Readers ignore folders without a marker, so
they never see a partial write. This does not rely on atomic renames, which object stores lack. A single writer
at a time is assumed.

Each marker check is a file system request, and a stream accumulates versions for years. Callers that need only the
latest few therefore list the folder names once and check the markers of just those versions.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapledger.folders import OwnFolder, exists, matching, touch

COMPLETE_MARKER = "_COMPLETE"

_VERSION_PATH_PATTERN = re.compile(r".*/(\d+)-([^/-]*)-\w+", re.DOTALL)


@dataclass(frozen=True, order=True)
class Version:
    """A version stored in a folder named ``<number>-<label>-<unique suffix>``."""

    number: int
    label: str
    path: str


def _parse_versions(paths: list[str]) -> list[Version]:
    return sorted(
        Version(int(match[1]), match[2], match[0])
        for match in map(_VERSION_PATH_PATTERN.fullmatch, paths)
        if match
    )


def list_all_versions(spark: SparkSession, store: str) -> list[Version]:
    """List all versions in a store, oldest first, without checking whether they are complete."""
    return _parse_versions(matching(spark, f"{store}/*"))


def is_complete(spark: SparkSession, version: Version) -> bool:
    """Return whether a version has its completion marker."""
    return exists(spark, f"{version.path}/{COMPLETE_MARKER}")


def list_complete_versions(spark: SparkSession, store: str) -> list[Version]:
    """List all complete versions in a store, oldest first."""
    return _parse_versions(
        [
            marker.rpartition("/")[0]
            for marker in matching(spark, f"{store}/*/{COMPLETE_MARKER}")
        ]
    )


def iter_versions_newest_first(spark: SparkSession, store: str) -> Iterator[Version]:
    """Iterate over the complete versions in a store, newest first, checking each marker lazily."""
    return (
        version
        for version in reversed(list_all_versions(spark, store))
        if is_complete(spark, version)
    )


def get_latest_version(spark: SparkSession, store: str) -> Version | None:
    """Return the latest complete version in a store, or ``None`` if there is none."""
    return next(iter_versions_newest_first(spark, store), None)


@contextmanager
def new_version(
    spark: SparkSession, store: str, label: str, number: int | None = None
) -> Iterator[OwnFolder]:
    """Yield a folder to write to and mark it complete if the block succeeds. ``number`` auto-increments by default."""
    if number is None:
        number = (
            latest.number + 1 if (latest := get_latest_version(spark, store)) else 1
        )
    folder = OwnFolder(spark.sparkContext, store, f"{number:08d}-{label}")
    try:
        yield folder
    except Exception:
        folder.remove()
        raise
    touch(spark, f"{folder.path}/{COMPLETE_MARKER}")
