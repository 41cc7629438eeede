"""Helpers for building input and comparing results."""

import csv
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tapledger.plans.joins import BROADCAST_BYTES
from tapledger.plans.key_lists import MAX_PUSHDOWN_KEYS
from tapledger.plans.skew import ROWS_PER_TASK
from tapledger.sources.schemas import SCHEMAS

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Force large-scale query plans on small tables: hot keys are split and no table is broadcast.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK: "12",
    BROADCAST_BYTES: "0",
    MAX_PUSHDOWN_KEYS: "3",
    **NO_AUTOMATIC_BROADCAST,
}


def at(text: str) -> datetime:
    """Parse ``MM-DD`` with an optional time of day as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a back-office table's schema. Omitted columns are null."""
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[table_name].names
    )
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a back-office table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.pop(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_job(
    job: Callable, spark: SparkSession, source, **parameters
) -> tuple[DataFrame, dict]:
    """Run a job and return its result with the metrics it reported through ``notify``."""
    metrics: dict = {}
    return job(spark, source, notify=metrics.update, **parameters), metrics


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_scanned(df: DataFrame, table_name: str) -> int:
    """Run a query and count the rows output by one table's Parquet scans after data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    table_scans = [
        scan
        for scan in scans
        if f"/{table_name}.parquet" in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the rows read from files across all of its Spark jobs."""
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def get_latest_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return map(stages.apply, range(stages.size()))

    baseline_id = next((stage.stageId() for stage in get_latest_stages()), -1)
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(lambda s: s.stageId() > baseline_id, get_latest_stages())
    )


def snapshot_file_states(
    folder: str | Path, pattern: str
) -> dict[Path, tuple[int, int]]:
    """Return the inode and modification time of each matching file, to detect later changes."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in Path(folder).glob(pattern)
    }


def corrupt_parquet_files(folder: str | Path, pattern: str) -> None:
    """Overwrite a test's own Parquet files with invalid bytes so that any query that opens one fails."""
    paths = list(Path(folder).glob(pattern))
    assert paths, f"nothing matches {pattern}"
    for path in paths:
        path.write_bytes(b"corrupted on purpose")


def collect_in_order(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, preserving the DataFrame's order."""
    rows = df.select(*columns or df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def values(df: DataFrame, *columns: str) -> list:
    """Like :func:`collect_in_order`, but sorted, with nulls first."""
    return collect_in_order(df.orderBy(*columns or df.columns), *columns)


def read_csv_rows(folder: str | Path) -> list[dict]:
    """Read a report's CSV files in filename order, as an external consumer would."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def run_duckdb_query(source: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _counted(rows: list) -> Counter:
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_sql(df: DataFrame, source: str | Path, sql: str) -> int:
    """Assert that ``df`` matches DuckDB's result on the columns the SQL selects, and return the row count."""
    columns, expected_rows = run_duckdb_query(source, sql)
    actual = _counted(df.select(*columns).collect())
    expected = _counted(expected_rows)
    assert (
        not actual - expected and not expected - actual
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
    return len(expected_rows)
