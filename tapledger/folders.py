"""Utilities for the cluster's shared file system (HDFS, an object store, or a local disk in tests)."""

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tapledger.session import is_single_machine

CHECKPOINT_DIR = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "TAPLEDGER_SCRATCH_DIR"

_scoped_folders: ContextVar[list["OwnFolder"]] = ContextVar("made_in_scope")


@cache
def _get_java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


def _resolve_path(context: SparkContext, path: str):
    hadoop_path = _get_java_class(context, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    # Fetch all paths as one string to avoid several Py4J round trips per path.
    java_class = partial(_get_java_class, spark.sparkContext)
    paths = java_class("scala.Predef").genericWrapArray(
        java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )
    return sorted(paths.mkString("\0").split("\0"))


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    return fs.isFile(hadoop_path)


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Return a folder's depth below the file system root. For a file, return the depth of its parent."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).depth() - int(
        fs.getFileStatus(hadoop_path).isFile()
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    fs.createNewFile(hadoop_path)


def write_note(spark: SparkSession, path: str, metadata: dict) -> None:
    """Create a small JSON metadata file."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by :func:`write_note`."""
    fs, hadoop_path = _resolve_path(spark.sparkContext, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    fs, source_path = _resolve_path(spark.sparkContext, path)
    _, target_path = _resolve_path(spark.sparkContext, new_path)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {path} to {new_path}")


class OwnFolder:
    """A uniquely named folder managed by the library. These are the only paths the library deletes."""

    def __init__(self, context: SparkContext, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"
        self._files, self._location = _resolve_path(context, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    Uses the session's checkpoint directory. On a single machine, falls back to the ``TAPLEDGER_SCRATCH_DIR``
    environment variable and then to the session's warehouse directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return os.environ.get(SCRATCH_DIR_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


@cache
def _get_scratch_root(context: SparkContext, shared: str) -> str:
    root = OwnFolder(context, shared, "tapledger")
    root.remove_at_exit()
    return root.path


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Allocate a folder under the shared folder, deleted when the application or :func:`scratch_scope` exits."""
    folder = OwnFolder(
        spark.sparkContext,
        _get_scratch_root(spark.sparkContext, get_shared_folder(spark)),
        label,
    )
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit, so they do not accumulate during long runs."""
    created_folders: list[OwnFolder] = []
    reset_token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in created_folders:
            folder.remove()


def get_job_folder(spark: SparkSession, output_root: str | None, job_name: str) -> str:
    """Return a job's output path: its subfolder of ``output_root``, or a scratch folder for a dry run."""
    return (
        f"{output_root.rstrip('/')}/{job_name}"
        if output_root
        else create_scratch_folder(spark, job_name).path
    )
