"""A table bucketed by its join key at write time, for repeated joins with many small batches.

The table is never reshuffled: each batch is partitioned to match its buckets instead. A join reads only the buckets
that contain the batch's keys and, if there are few keys, only the matching row groups. Hot keys, which have too many
rows for one bucket, are stored separately.

Rows can be appended as additional *layers*: sibling folders with the same bucketing that are read in a single scan.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_qualified_path, read_metadata, write_note
from tapledger.plans.joins import many_to_many_join, prefilter_by_keys, salted_join
from tapledger.plans.key_lists import (
    DEFAULT_MAX_PUSHDOWN_KEYS,
    MAX_PUSHDOWN_KEYS,
    push_down_key_filter,
    spelled_out,
)
from tapledger.plans.lineage import materialize, with_row_count_hint
from tapledger.plans.skew import (
    SPLIT_COUNT_COLUMN,
    HotKeys,
    detect_hot_keys,
    get_rows_per_task,
)
from tapledger.sinks.layouts import build_bloom_filter_writer

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Relative error of a batch's approximate key count. It can be coarse, as it is only compared with twice the limit.
_KEY_COUNT_ERROR = 0.1

_METADATA_FILE = "_buckets.json"
# Spark names bucket files part-<task>-<job>_<bucket>.<suffixes>.
_BUCKET_ID_EXPR = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketing needs a catalog entry only during planning."""
    table_name = f"tapledger_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_buckets_path(spark: SparkSession, *layers: str) -> str:
    """Return the path of the bucket files, as a glob pattern if there are multiple layers.

    The path is fully qualified because the catalog resolves relative paths against its warehouse directory.
    """
    parents, names = zip(
        *(get_qualified_path(spark, layer).rsplit("/", 1) for layer in layers)
    )
    if len(set(parents)) > 1:
        raise ValueError("the layers of a table lie in one folder")
    pattern = names[0] if len(names) == 1 else f"{{{','.join(names)}}}"
    return f"{parents[0]}/{pattern}/buckets"


def read_bucket_count(spark: SparkSession, folder: str) -> int:
    """Read the bucket count of a folder written by :func:`write_buckets`."""
    return read_metadata(spark, f"{folder}/{_METADATA_FILE}")["n_buckets"]


def write_buckets(
    df: DataFrame, key: str, folder: str, n_buckets: int | None = None
) -> None:
    """Write the rows with a non-null ``key`` to a new folder that :class:`BucketedTable` can read.

    By default each bucket is sized for about one task. Additional layers must use the bucket count of the first
    (see :func:`read_bucket_count`).
    """
    spark = df.sparkSession
    df = df.dropna(subset=[key])
    n_rows = df.count()
    if n_buckets is None:
        n_buckets = min(
            max(
                n_rows // get_rows_per_task(spark),
                spark.sparkContext.defaultParallelism,
            ),
            MAX_BUCKETS,
        )
    if hot_keys := detect_hot_keys(with_row_count_hint(df, n_rows), [key]):
        hot_keys.table.write.parquet(f"{folder}/hot_keys")
        hot_keys.hot_rows(df).write.parquet(f"{folder}/hot_rows")
        df = hot_keys.other_rows(df)
    with _temp_table_name(spark) as table_name:
        writer = (
            build_bloom_filter_writer(df.repartition(n_buckets, key), [key])
            .bucketBy(n_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, path=_get_buckets_path(spark, folder))
    metadata = {
        "key": key,
        "columns": df.schema.toNullable().toDDL(),
        "n_buckets": n_buckets,
        "hot_tasks": hot_keys.n_tasks,
    }
    write_note(spark, f"{folder}/{_METADATA_FILE}", {**metadata, "n_rows": n_rows})


class BucketedTable:
    """A bucketed table made up of one or more ``layers`` written by :func:`write_buckets`."""

    def __init__(self, spark: SparkSession, *layers: str) -> None:
        layer_metadata = {
            layer: read_metadata(spark, f"{layer}/{_METADATA_FILE}") for layer in layers
        }
        table_specs = {
            (meta["key"], meta["n_buckets"], meta["columns"])
            for meta in layer_metadata.values()
        }
        if len(table_specs) != 1:
            raise ValueError(
                "the layers of a table have the same key, buckets and columns"
            )
        self.key, self.n_buckets, schema_ddl = table_specs.pop()
        self._is_layered = len(layers) > 1
        # If any layer's metadata has no row count, the table size is estimated by sampling instead.
        row_counts = [meta.get("n_rows") for meta in layer_metadata.values()]
        self._n_rows = None if None in row_counts else sum(row_counts)
        with _temp_table_name(spark) as table_name:
            storage_ddl = f"USING parquet CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS LOCATION :path"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) {storage_ddl}",
                {"path": _get_buckets_path(spark, *layers)},
            )
            self._buckets = spark.table(table_name)
        self._hot = HotKeys([self.key])
        if hot_tasks := {
            layer: meta["hot_tasks"]
            for layer, meta in layer_metadata.items()
            if meta["hot_tasks"]
        }:
            keys_df = spark.read.parquet(*[f"{layer}/hot_keys" for layer in hot_tasks])
            if len(hot_tasks) > 1:
                keys_df = keys_df.groupBy(
                    *keys_df.drop(SPLIT_COUNT_COLUMN).columns
                ).agg(F.max(SPLIT_COUNT_COLUMN).alias(SPLIT_COUNT_COLUMN))
            self._hot = HotKeys([self.key], keys_df, sum(hot_tasks.values()))
            self._hot_rows = spark.read.parquet(
                *[f"{layer}/hot_rows" for layer in hot_tasks]
            )

    def join_to(self, df: DataFrame, like: DataFrame) -> DataFrame:
        """Left join ``df`` to this table. ``like`` is a DataFrame with the same keys that is cheap to sample.

        Keys that are hot on either side would overload their bucket's task, so they use a salted join instead.
        """
        on, joined_dfs = [self.key], []
        batch_hot_keys = detect_hot_keys(like, on)
        has_stored_hot_keys = bool(self._hot) and not self._hot.hot_rows(like).isEmpty()
        if batch_hot_keys or has_stored_hot_keys:
            df = materialize(df)
        if has_stored_hot_keys:
            right_df = self._hot_partners(self._hot.hot_rows(like))
            joined_dfs.append(
                many_to_many_join(
                    self._hot.hot_rows(df),
                    right_df,
                    on,
                    like=like,
                    hot_partners=self._hot,
                )
            )
            df = self._hot.other_rows(df)
        if batch_hot_keys:
            right_df = batch_hot_keys.hot_rows(
                self._near(batch_hot_keys.hot_rows(like))
            )
            joined_dfs.append(
                salted_join(
                    batch_hot_keys.hot_rows(df), right_df, on, "left", batch_hot_keys
                )
            )
            df = batch_hot_keys.other_rows(df)
        return reduce(
            DataFrame.unionByName, joined_dfs, df.join(self._near(like), on, "left")
        )

    def _hot_partners(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows for the hot keys in ``batch_df``. A key that is hot in one layer may be bucketed in another."""
        hot_df = push_down_key_filter(self._hot_rows, batch_df, self.key)
        return (
            hot_df.unionByName(self._hot.hot_rows(self._near(batch_df)))
            if self._is_layered
            else hot_df
        )

    def _near(self, batch_df: DataFrame) -> DataFrame:
        """Return the bucketed rows whose key is in ``batch_df``, pruning as many other rows as the scan allows.

        Spark prunes buckets only for literal key filters. Larger key sets still map to at most
        ``MAX_BUCKETS`` buckets, so those buckets are selected by file name.
        """
        keys_df = batch_df.select(
            F.col(self.key).cast(self._buckets.schema[self.key].dataType)
        ).dropna()
        bucket_stats = (
            keys_df.groupBy(F.pmod(F.hash(self.key), self.n_buckets).alias("number"))
            .agg(
                F.count("*").alias("n_rows"),
                F.approx_count_distinct(self.key, _KEY_COUNT_ERROR).alias("n_keys"),
            )
            .collect()
        )
        # Collecting the distinct keys shuffles all of them, so skip it if they clearly exceed the limit.
        max_keys = int(
            batch_df.sparkSession.conf.get(
                MAX_PUSHDOWN_KEYS, str(DEFAULT_MAX_PUSHDOWN_KEYS)
            )
        )
        try_pushdown = sum(bucket.n_keys for bucket in bucket_stats) <= 2 * max_keys
        if try_pushdown and (key_filter := spelled_out(batch_df, self.key)) is not None:
            return self._buckets.filter(key_filter)
        pruned_df = self._buckets
        if len(bucket_stats) < self.n_buckets:
            pruned_df = pruned_df.filter(
                f"{_BUCKET_ID_EXPR} IN ({', '.join(str(bucket.number) for bucket in bucket_stats)})"
            )
        n_scan_rows = (
            None
            if self._n_rows is None
            else self._n_rows * len(bucket_stats) // self.n_buckets
        )
        n_batch_rows = sum(bucket.n_rows for bucket in bucket_stats)
        return prefilter_by_keys(
            with_row_count_hint(pruned_df, n_scan_rows),
            with_row_count_hint(keys_df, n_batch_rows),
            [self.key],
        )
