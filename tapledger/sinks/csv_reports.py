"""CSV reports that round-trip losslessly and are overwritten on rerun."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger.folders import get_qualified_path, matching
from tapledger.plans.skew import detect_hot_keys, get_shuffle_partitions
from tapledger.sinks.replacing import overwrite_partitions

# RFC 4180 quoting. Spark's defaults would escape with a backslash, trim values and drop microseconds.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# On a local or mounted disk, Hadoop would write a hidden checksum file next to each of the many small reports.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_csv_reports(
    df: DataFrame,
    folder: str,
    *,
    split_by: Sequence[str],
    order: Sequence[Column | str],
    covers: Column | None = None,
    near: str = "*=*",
    like: DataFrame | None = None,
    separator: str = ",",
    header: bool = True,
) -> None:
    """Write one report per value of ``split_by``, each in its own partition folder and sorted by ``order``.

    A report is normally a single file. If any report is too large for one task, the rows are range-partitioned
    instead, and reading a report's files in name order preserves the sort order.

    ``covers`` is a predicate on ``split_by`` that selects the existing reports this run replaces, even if it has
    no rows for them; the default is all. Only subfolders matching the glob pattern ``near`` are searched.
    ``df``, or ``like`` if given, is sampled first, so materialize it if it is expensive to compute.
    """
    spark = df.sparkSession
    if detect_hot_keys(df if like is None else like, split_by):
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(spark), *split_by, *order
        )
    else:
        partitioned_df = df.repartition(get_shuffle_partitions(spark), *split_by)
    options = {**CSV_FORMAT, "sep": separator, "header": header}
    if get_qualified_path(spark, folder).startswith("file:"):
        options |= _NO_CHECKSUM_FILES
    writer = (
        partitioned_df.sortWithinPartitions(*split_by, *order)
        .write.format("csv")
        .options(**options)
    )
    overwrite_partitions(
        spark,
        writer,
        folder,
        split_by,
        _find_existing_reports(df, folder, split_by, covers, near),
    )


def _find_existing_reports(
    df: DataFrame,
    folder: str,
    split_by: Sequence[str],
    covers: Column | None,
    near: str,
) -> list[str]:
    """Return the folders of the existing reports that a run replaces. Only file paths are read."""
    subfolders = matching(df.sparkSession, f"{folder}/{near}")
    if not subfolders:
        return []
    files_df = df.sparkSession.read.load(
        subfolders, "binaryFile", pathGlobFilter="*.csv", basePath=folder
    )
    if not set(split_by) <= set(files_df.columns):
        return []
    if covers is not None:
        typed_columns = {
            name: F.col(name).cast(df.schema[name].dataType) for name in split_by
        }
        files_df = files_df.withColumns(typed_columns).filter(covers)
    return [
        row[0]
        for row in files_df.select(F.regexp_replace("path", "/[^/]*$", ""))
        .distinct()
        .collect()
    ]


def read_csv_reports(
    spark: SparkSession, folder: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read CSV reports. An unquoted empty field is null, and a quoted empty field is an empty string."""
    reader = spark.read.schema(schema).options(**CSV_FORMAT)
    return reader.csv(folder, sep=separator, multiLine=True, nullValue="\x00null\x00")
