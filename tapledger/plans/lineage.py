"""Materialization of intermediate results to avoid recomputing them."""

import json
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tapledger.folders import OwnFolder, create_scratch_folder

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def materialize(df: DataFrame, folder: OwnFolder | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared storage and read it back.

    Unlike a cache, the copy survives executor loss and does not need to be unpersisted. It also gives the optimizer
    the actual data size instead of an estimate.
    """
    spark = df.sparkSession
    path = (folder or create_scratch_folder(spark, "rows")).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, folder: OwnFolder | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute small ``aggregates`` in the same pass, returning them as JSON values.

    The row count is also recorded, so the plan helpers do not need to sample the materialized copy for its size.
    """
    observation = Observation()
    metrics_struct = F.struct(
        F.count("*").alias("_rows"),
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    materialized_df = materialize(
        df.observe(
            observation,
            F.to_json(metrics_struct, {"ignoreNullFields": "false"}).alias("figures"),
        ),
        folder,
    )
    metrics = json.loads(observation.get["figures"])
    _row_counts[materialized_df] = metrics.pop("_rows")
    return materialized_df, metrics


def materialize_and_count(df: DataFrame) -> DataFrame:
    """Run :func:`materialize` and record the row count, for a DataFrame that several plan helpers will inspect."""
    return materialize_and_measure(df)[0]


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``df`` partitioned by a low-cardinality column, so that filters on it can prune partitions."""
    spark = df.sparkSession
    path = create_scratch_folder(spark, "rows").path
    df.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def with_row_count_hint(df: DataFrame, n_rows: int | None) -> DataFrame:
    """Record a row count from an earlier pass, if any, so the plan helpers do not need to scan ``df`` for it.

    The hint only affects how work is partitioned, so a slightly inaccurate count does not change results.
    """
    if n_rows is not None:
        _row_counts[df] = n_rows
    return df


def get_known_row_count(df: DataFrame) -> int | None:
    """Return the row count recorded during materialization or by a hint, or None if unknown."""
    return _row_counts.get(df)
