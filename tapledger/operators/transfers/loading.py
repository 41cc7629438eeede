"""Load raw fact tables into cleaned tables partitioned by day, and upsert changes into the stored pay windows."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import exists, get_job_folder, matching, touch
from tapledger.functions.payments import (
    CLEARING_STAGES,
    WINDOW_STAGES,
    normalized_card_token,
)
from tapledger.functions.text import canonicalize_case
from tapledger.notify import OK, WARNING, Notify, log_figures
from tapledger.plans.concurrent import map_concurrently
from tapledger.sinks.append_once import read_parquet_or_empty
from tapledger.sinks.layouts import cluster_by_range, build_bloom_filter_writer
from tapledger.sinks.merged_tables import UpsertTable
from tapledger.sinks.replacing import overwrite_partitions
from tapledger.sources.schemas import (
    DAY_PARTITION_COLUMN,
    KEY_COLUMNS,
    TABLES_WITH_DUPLICATES,
    TIME_COLUMNS,
)
from tapledger.sources.tables import Source, read_table, read_tables, get_table_path

_STAGE_NAMES = {
    "pay_window": {"stage": WINDOW_STAGES},
    "clearing_item": {"clearing_stage": CLEARING_STAGES},
}
# Sort order within a day. Taps are looked up by terminal; the timestamp spreads a busy terminal over several tasks.
_SORT_COLUMNS = {name: [key] for name, key in KEY_COLUMNS.items()} | {
    "tap": ["term_id", "server_dttm", "tapid"],
    "stoplist_inc": ["dttm", "token"],
    "ticket_result": ["tap_id", "clearing_id"],
}
# Id columns used for point lookups.
_BLOOM_FILTER_COLUMNS = {
    "tap": ["tapid"],
    "ticket_result": ["tap_id"],
    "clearing_item": ["cldi_id"],
}


def clean_fact_table(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Drop exact duplicates, lowercase the tokens and normalise the case of known stage names."""
    stage_columns = {
        column: canonicalize_case(column, names)
        for column, names in _STAGE_NAMES.get(table_name, {}).items()
    }
    return raw_df.distinct().withColumns(
        stage_columns
        | ({"token": normalized_card_token()} if "token" in raw_df.columns else {})
    )


def _clean_and_cluster_by_day(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Clean, range-partition and sort the rows, so small days produce few files and large days span many tasks."""
    sort_columns = [DAY_PARTITION_COLUMN, *_SORT_COLUMNS[table_name]]
    if table_name in TABLES_WITH_DUPLICATES:
        return cluster_by_range(clean_fact_table(raw_df, table_name), sort_columns)
    # Duplicates are rare here and need not be dropped first, so one shuffle covers partitioning and deduplication.
    return clean_fact_table(
        raw_df.repartitionByRange(*sort_columns), table_name
    ).sortWithinPartitions(*sort_columns)


def _count_rows_by_day(df: DataFrame) -> dict[date | None, int]:
    return dict(df.groupBy(DAY_PARTITION_COLUMN).count().collect())


def _merge_with_stored_rows(
    new_df: DataFrame, stored_df: DataFrame, table_name: str
) -> DataFrame:
    """Upsert new rows into the stored rows of the same days, matching by key, or on all columns if there is no key."""
    affected_days = new_df.select(F.col(DAY_PARTITION_COLUMN).alias("_day")).distinct()
    stored_df = stored_df.join(
        affected_days,
        F.col(DAY_PARTITION_COLUMN).eqNullSafe(F.col("_day")),
        "left_semi",
    )
    retained_df = (
        stored_df.join(new_df, KEY_COLUMNS[table_name], "left_anti")
        if table_name in KEY_COLUMNS
        else stored_df.exceptAll(new_df)
    )
    return cluster_by_range(
        new_df.unionByName(retained_df),
        [DAY_PARTITION_COLUMN, *_SORT_COLUMNS[table_name]],
    )


def _store(
    raw_df: DataFrame, table_name: str, path: str, merge: bool
) -> list[date | None]:
    """Overwrite the table's day partitions present in the input, and return the days whose row count decreased."""
    spark, output_df, counts_before = (
        raw_df.sparkSession,
        _clean_and_cluster_by_day(raw_df, table_name),
        {},
    )
    if exists(spark, path):
        stored_df = read_parquet_or_empty(spark, path, raw_df.schema)
        counts_before = _count_rows_by_day(stored_df)
        output_df = (
            _merge_with_stored_rows(
                clean_fact_table(raw_df, table_name), stored_df, table_name
            )
            if merge
            else output_df
        )
    overwrite_partitions(
        spark,
        build_bloom_filter_writer(output_df, _BLOOM_FILTER_COLUMNS.get(table_name, [])),
        path,
        [DAY_PARTITION_COLUMN],
    )
    counts_after = (
        _count_rows_by_day(read_parquet_or_empty(spark, path, raw_df.schema))
        if counts_before
        else {}
    )
    return sorted(
        (day for day in counts_before if counts_after.get(day, 0) < counts_before[day]),
        key=str,
    )


def _reconcile_daily_counts(raw_df: DataFrame, table_name: str, path: str) -> DataFrame:
    """Compare source and stored row counts per day."""
    spark = raw_df.sparkSession
    token = F.col("token") if "token" in raw_df.columns else F.lit(None)
    source_counts = raw_df.groupBy(F.col(DAY_PARTITION_COLUMN).alias("day")).agg(
        F.count("*").alias("n_read")
    )
    stored_counts = (
        read_parquet_or_empty(spark, path, raw_df.schema)
        .groupBy(DAY_PARTITION_COLUMN)
        .agg(F.count("*").alias("n_stored"), F.count_distinct(token).alias("n_tokens"))
    )
    return (
        source_counts.join(
            stored_counts, F.col("day").eqNullSafe(F.col(DAY_PARTITION_COLUMN)), "left"
        )
        .select(
            F.lit(table_name).alias("table_name"),
            "day",
            "n_read",
            "n_stored",
            "n_tokens",
        )
        .fillna(0)
    )


def load_fare_tables(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = tuple(TIME_COLUMNS),
    merge: bool = False,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Load the raw fact tables into cleaned tables partitioned by day, and return daily row counts.

    Nothing is written unless every table has its declared columns. A rerun overwrites the day partitions in its input
    and warns if any lose rows. With ``merge``, it upserts into those partitions instead, which suits late-arriving
    rows. The output folder is itself a valid source, with partition pruning for jobs that cover a period.

    The file layout is optimised for lookups: each day's taps are sorted by terminal, and tap and clearing item ids have
    Bloom filters. ``tables`` may also include ``ticket_result``, which has no timestamp and goes in the null partition.
    """
    raw_tables = dict(zip(tables, read_tables(spark, source, *tables)))
    raw_tables = {
        name: df.withColumn(
            DAY_PARTITION_COLUMN, F.to_date(TIME_COLUMNS.get(name, F.lit(None)))
        )
        for name, df in raw_tables.items()
    }
    folder = get_job_folder(spark, out, "load_fare_tables")

    def load_table(name: str) -> tuple[list, DataFrame]:
        path = get_table_path(folder, name)
        return _store(raw_tables[name], name, path, merge), _reconcile_daily_counts(
            raw_tables[name], name, path
        )

    shrunk_days_per_table, daily_counts = zip(
        *map_concurrently(spark, load_table, raw_tables)
    )
    shrunk_days = {
        name: days for name, days in zip(raw_tables, shrunk_days_per_table) if days
    }
    notify(
        status=WARNING if shrunk_days else OK, shrunk_days=shrunk_days, folder=folder
    )
    return reduce(DataFrame.unionByName, daily_counts)


def _get_merge_marker_path(folder: str, batch_name: str) -> str:
    return f"{folder}/_merged/{hashlib.sha256(batch_name.encode()).hexdigest()}"


def upsert_windows(
    base_df: DataFrame, batches: Iterable[tuple[str, DataFrame]], folder: str
) -> DataFrame:
    """Write a table of pay windows, upsert named batches of changes into it and return the result.

    Each change has the columns of ``base_df``, including ``pwid`` and ``changed_dttm``, plus a ``change_id``.
    The latest change per window replaces the whole row, with ties broken by highest id, so merging is idempotent
    and independent of batch order. Later calls with the same folder skip batch names that were already merged.
    """
    spark = base_df.sparkSession
    initial_df = base_df.withColumn("change_id", F.lit(None).cast("string"))
    table = UpsertTable(
        spark, folder, initial_df.schema, ["pwid"], order=["changed_dttm", "change_id"]
    )
    table.merge(initial_df, 0)
    for batch_name, changes in batches:
        if not exists(spark, _get_merge_marker_path(folder, batch_name)):
            table.merge_next(changes)
            touch(spark, _get_merge_marker_path(folder, batch_name))
    return table.read().drop("change_id")


def merge_window_changes(
    spark: SparkSession, source: Source, *, changes: str, out: str | None = None
) -> DataFrame:
    """Upsert new batches of changes into a stored copy of the pay windows.

    Each entry in the ``changes`` folder is one Parquet batch of full rows plus ``changed_dttm`` and
    ``change_id``. Batches are tracked by name, so they may arrive in any order and be deleted once merged.
    """
    base_df = read_table(spark, source, "pay_window").withColumn(
        "changed_dttm", F.lit(None).cast("timestamp_ntz")
    )
    folder = get_job_folder(spark, out, "merge_window_changes")
    batch_paths = {
        path.rpartition("/")[2]: path for path in matching(spark, f"{changes}/[^_.]*")
    }
    pending_names = (
        name
        for name in batch_paths
        if not exists(spark, _get_merge_marker_path(folder, name))
    )
    return upsert_windows(
        base_df,
        ((name, spark.read.parquet(batch_paths[name])) for name in pending_names),
        folder,
    )
