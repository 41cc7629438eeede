"""Streaming file sources for feeds (landing folders). Without a feed, a stream replays the stored history."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tapledger.folders import get_folder_depth, is_file
from tapledger.functions.text import decode_url_path
from tapledger.sources.schemas import NULL_PARTITION, SCHEMAS
from tapledger.sources.tables import Source, locate_table, require_columns
from tapledger.sources.text_files import relative_path

# Split the initial backlog into about this many micro-batches, so that an interruption loses little work.
CATCH_UP_BATCHES = 3
# Caps the micro-batch size after a long outage.
MAX_FILES_PER_BATCH = 10_000

# Per-type defaults for a column that is missing from a file. Null would be indistinguishable from a stored null.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\u0000absent\u0000'",
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "date": "DATE '0001-01-07'",
    "timestamp": "TIMESTAMP '0001-01-07 00:00:00.000007Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-07 00:00:00.000007'",
}


def read_table_stream(
    spark: SparkSession, source: Source, table_name: str, feeds: str | None = None
) -> DataFrame:
    """Stream Parquet files from ``<feeds>/<table_name>`` or, if ``feeds`` is omitted, from the table in ``source``.

    Each file is validated against the declared schema individually. A column may come from a ``<column>=<value>``
    partition folder, and the feed may start empty or change its layout at any time. If the initial files are missing
    a column, the stream fails at startup. If a later file is missing a column that the query uses, the query fails
    with an error naming both. That batch is not committed, so fix the file in place and restart.
    """
    path = (
        locate_table(spark, source, table_name)
        if feeds is None
        else f"{feeds}/{table_name}"
    )
    initial_files, stored_fields = _list_input_files(spark, path), {
        field.name: field for field in SCHEMAS[table_name]
    }
    if initial_files:
        inferred_fields = {
            field.name.lower(): field
            for field in spark.read.parquet(path, recursiveFileLookup=True).schema
        }
        require_columns(
            {*inferred_fields, *re.findall(r"/(\w+)=", "".join(initial_files).lower())},
            table_name,
        )
        stored_fields = {
            column: inferred_fields.get(column, field)
            for column, field in stored_fields.items()
        }
    stream_df = _arriving(
        spark,
        path,
        len(initial_files),
        "parquet",
        StructType([*map(_with_missing_sentinel, stored_fields.values())]),
    )
    file_path = relative_path("_metadata.file_path", get_folder_depth(spark, path))
    return stream_df.select(
        *[
            _resolve_column(stored_fields[field.name], field, file_path).alias(
                field.name
            )
            for field in SCHEMAS[table_name]
        ]
    )


def read_log_stream(
    spark: SparkSession, source: Source, logs_path: str | None = None
) -> DataFrame:
    """Stream each ``line`` of the log files under ``logs_path`` or, if it is omitted, of the archived logs."""
    if logs_path is None:
        return (
            read_table_stream(spark, source, "file_lines")
            .filter(F.col("folder") == "log")
            .select("line")
        )
    return _arriving(
        spark, logs_path, len(_list_input_files(spark, logs_path)), "text", lineSep="\n"
    ).toDF("line")


def _list_input_files(spark: SparkSession, path: str) -> list[str]:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).inputFiles()


def _arriving(
    spark: SparkSession,
    path: str,
    n_initial_files: int,
    file_format: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Recursively stream files of any age. By default, Spark skips files over a week older than the newest one."""
    files_per_batch = (
        max(round(n_initial_files / CATCH_UP_BATCHES), 1)
        if n_initial_files
        else MAX_FILES_PER_BATCH
    )
    if is_file(spark, path):
        # The file source treats a plain path as a folder, so use a glob pattern to match a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    options |= {
        "maxFilesPerTrigger": min(files_per_batch, MAX_FILES_PER_BATCH),
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup=True, **options
    )


def _with_missing_sentinel(field: StructField) -> StructField:
    sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
    return StructField(
        field.name,
        field.dataType,
        metadata={"EXISTS_DEFAULT": sentinel} if sentinel else None,
    )


def _resolve_column(
    stored_field: StructField, declared_field: StructField, file_path: Column
) -> Column:
    """Resolve a column from the file, falling back to its partition path. Fail the query if it is in neither."""
    value = F.col(stored_field.name)
    sentinel = _MISSING_COLUMN_SENTINELS.get(stored_field.dataType.simpleString())
    if sentinel is None:
        return value.cast(declared_field.dataType)
    encoded_value = F.regexp_extract(
        file_path, rf"(?i)(?:^|/){declared_field.name}=([^/]+)/", 1
    )
    missing_error = F.raise_error(
        F.concat(
            F.lit("file "),
            file_path,
            F.lit(f" lacks the required column {declared_field.name}"),
        )
    )
    partition_value = F.when(encoded_value == "", missing_error).when(
        encoded_value != NULL_PARTITION, decode_url_path(encoded_value)
    )
    return F.when(
        value == F.expr(sentinel), partition_value.cast(declared_field.dataType)
    ).otherwise(value.cast(declared_field.dataType))
