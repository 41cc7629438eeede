"""Append-only tables with idempotent writes."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger.folders import matching
from tapledger.sinks.layouts import build_bloom_filter_writer


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType, near: str | None = None
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet.

    ``near`` is a glob pattern for the partition folders to read. Other partitions are not listed, so the cost
    does not grow with the table.
    """
    paths = matching(spark, folder if near is None else f"{folder}/{near}")
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .parquet(*paths)
        .select(*schema.names)
    )


def append_rows(
    df: DataFrame,
    folder: str,
    split_by: Sequence[str] = (),
    searched: Sequence[str] = (),
) -> None:
    """Append to a Parquet table, ignoring files staged by killed writes. The ``searched`` columns get Bloom filters.

    By default all writes share one staging directory, so a successful write also commits any files that a
    killed write left there. A unique attempt ID gives each write its own staging directory.
    """
    writer = build_bloom_filter_writer(df, searched) if searched else df.write
    writer = writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.partitionBy(*split_by).parquet(folder, mode="append")


def append_once(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    *,
    split_by: Sequence[str] = (),
    near: str | None = None,
) -> None:
    """Append the rows whose ``keys`` are not already in the table, using null-safe equality.

    Rerunning a partial write completes it. ``near`` is a partition glob, as in :func:`read_parquet_or_empty`, and
    must cover every existing row that could match a new one.
    """
    append_rows(exclude_existing_keys(df, folder, keys, near), folder, split_by)


def exclude_existing_keys(
    df: DataFrame, folder: str, keys: Sequence[str], near: str | None = None
) -> DataFrame:
    """Return the rows whose ``keys`` are not in the table at ``folder``, which has the same schema as ``df``."""
    existing_df = read_parquet_or_empty(
        df.sparkSession, folder, df.schema, near
    ).select(F.struct(*keys).alias("_stored"))
    return df.join(existing_df, F.struct(*keys) == F.col("_stored"), "left_anti")
