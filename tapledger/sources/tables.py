"""Read back-office tables from a source: a folder that holds one ``<table>.parquet`` per table.

A source can also be a list of folders, in which case each table is read from the first folder that contains it.
This lets a job run on the snapshot written by a repair: ``source=[snapshot, original]``.
"""

import os
import re
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import exists, is_file
from tapledger.functions.digests import content_digest
from tapledger.functions.times import Period, is_in_date_range
from tapledger.plans.concurrent import map_concurrently
from tapledger.sources.schemas import DAY_PARTITION_COLUMN, SCHEMAS

Source = str | Sequence[str]


class MissingColumnError(ValueError):
    """Raised when a table is missing a column that its schema declares."""


class TableFile(NamedTuple):
    """A data file identified by path, size and modification time. A rewritten file counts as a different file."""

    path: str
    n_bytes: int
    modified_micros: int


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of a table within a single source folder."""
    return f"{os.fspath(folder).rstrip('/')}/{table_name}.parquet"


def get_source_folders(source: Source) -> list[str]:
    """Return the folders of a source in order of precedence."""
    return [source] if isinstance(source, (str, os.PathLike)) else list(source)


def locate_table(spark: SparkSession, source: Source, table_name: str) -> str:
    """Return the path of a table in the first source folder that contains it."""
    *overlays, base = get_source_folders(source)
    paths = (get_table_path(folder, table_name) for folder in overlays)
    return next(
        (path for path in paths if exists(spark, path)),
        get_table_path(base, table_name),
    )


def compute_files_digest(spark: SparkSession, source: Source, table_name: str) -> str:
    """Compute a digest that changes whenever a table file is added, removed or rewritten. No file is opened."""
    files_df = spark.read.load(
        locate_table(spark, source, table_name), "binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(content_digest("path", "length", "modificationTime")).first()[0]


def list_table_files(
    spark: SparkSession, source: Source, table_name: str
) -> frozenset[TableFile]:
    """List the files that :func:`read_table` would read. No file is opened."""
    files_df = spark.read.load(locate_table(spark, source, table_name), "binaryFile")
    metadata_df = files_df.select("path", "length", F.unix_micros("modificationTime"))
    return frozenset(
        TableFile(*row)
        for row in metadata_df.coalesce(spark.sparkContext.defaultParallelism).collect()
    )


def require_columns(actual_columns: Collection[str], table_name: str) -> None:
    """Raise :class:`MissingColumnError` unless the lowercase ``actual_columns`` include all declared columns."""
    if missing := [
        column for column in SCHEMAS[table_name].names if column not in actual_columns
    ]:
        raise MissingColumnError(
            f"table {table_name} lacks the required column(s): {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast and reorder columns to match the table's declared schema. Extra columns are kept at the end."""
    declared_schema = SCHEMAS[table_name]
    actual_fields = {field.name.lower(): field for field in df.schema}
    require_columns(actual_fields, table_name)
    if df.schema == declared_schema:
        return df
    cast_columns = [
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in declared_schema
    ]
    return df.select(
        *cast_columns,
        *[
            f"`{field.name}`"
            for key, field in actual_fields.items()
            if key not in declared_schema.names
        ],
    )


def _read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table's files with their stored schema, including partition columns."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A successful day-partitioned write with no rows leaves no file to infer the schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not exists(
            spark, f"{path}/_SUCCESS"
        ):
            raise
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(
    spark: SparkSession,
    source: Source,
    table_name: str,
    during: Period | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read a table and validate it against its declared schema.

    If the table is partitioned by day, ``during`` and ``days`` prune partitions to that period and those dates.
    Neither is a row-level filter: callers must still filter on the time column.
    """
    df = _read_files(spark, locate_table(spark, source, table_name), table_name)
    if DAY_PARTITION_COLUMN in df.columns:
        if during is not None:
            df = df.filter(
                is_in_date_range(
                    DAY_PARTITION_COLUMN, during.start.date(), during.end.date()
                )
            )
        if days is not None:
            df = df.filter(F.col(DAY_PARTITION_COLUMN).isin(*days))
        df = df.drop(DAY_PARTITION_COLUMN)
    return conform_to_schema(df, table_name)


def read_table_files(
    spark: SparkSession, source: Source, table_name: str, files: Collection[TableFile]
) -> DataFrame:
    """Like :func:`read_table`, but read only ``files`` from :func:`list_table_files`, ignoring any added since."""
    if not files:
        return read_table(spark, source, table_name).limit(0)
    table_path = locate_table(spark, source, table_name)
    reader = (
        spark.read
        if is_file(spark, table_path)
        else spark.read.option("basePath", table_path)
    )
    # Escape special characters because the reader treats each path as a glob pattern.
    paths = sorted(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files)
    return conform_to_schema(
        reader.parquet(*paths).drop(DAY_PARTITION_COLUMN), table_name
    )


def read_tables(
    spark: SparkSession, source: Source, *table_names: str, during: Period | None = None
) -> list[DataFrame]:
    """Read several tables, listing their files concurrently. See :func:`read_table` for ``during``."""
    return map_concurrently(
        spark,
        lambda table_name: read_table(spark, source, table_name, during),
        table_names,
    )
