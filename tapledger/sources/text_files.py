"""Read key lists and worker logs as numbered lines.

Lines come from text files or from ``file_lines``, the table in which those files are archived. Both
provide the columns ``file``, ``line_no``, ``oper_id`` and ``line``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.folders import get_folder_depth, matching
from tapledger.functions.text import trim_to_null, decode_url_path
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize
from tapledger.sources.tables import Source, read_table

_OPERATOR_FOLDER_PATTERN = r"/oper_id=(-?\d+)/"
_PART_FILE_PATTERN = r"(?:file=)?([^/]+)/part-[^/]*$"


def _scan_lines(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Read every line of the files under a path, using line feed as the only line separator."""
    paths = matching(spark, f"{path}/{{{prefix},file={prefix}}}*") if prefix else path
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def relative_path(uri_column: str, depth: int) -> Column:
    """Convert a file URI to a decoded path without its scheme, host and first ``depth`` folders."""
    return decode_url_path(
        F.regexp_replace(uri_column, rf"^[^/]*(//[^/]*)?/([^/]*/){{{depth}}}", "")
    )


def read_text_lines(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """Read and number the lines of the plain or gzipped text files under ``path``.

    ``file`` is relative to ``path`` and must start with ``prefix``. A file inside a folder named
    ``oper_id=<id>`` was submitted for that operator. Gzip is not splittable, so a large file can instead be
    supplied as a folder ``<name>`` or ``file=<name>`` of consecutive ``part-*`` files.

    The lines are not shuffled: a task reads each file block in order, so a line's number is its position in
    the block plus the line count of the preceding blocks.
    """
    lines_df = materialize(
        _scan_lines(spark, path, prefix).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    cumulative_window = Window.partitionBy("file").orderBy("path", "block")
    line_offset = F.sum("n_lines").over(cumulative_window) - F.col("n_lines")
    blocks_df = (
        lines_df.groupBy("path", "block")
        .agg(F.count("*").alias("n_lines"), F.min("place").alias("first_place"))
        .withColumn(
            "file",
            F.regexp_replace(
                relative_path("path", get_folder_depth(spark, path)),
                _PART_FILE_PATTERN,
                "$1",
            ),
        )
        .select(
            "path",
            "block",
            "file",
            (line_offset - F.col("first_place") + 1).alias("shift"),
            F.regexp_extract("path", _OPERATOR_FOLDER_PATTERN, 1)
            .try_cast("bigint")
            .alias("oper_id"),
        )
    )
    joined_df = MeasuredTable(blocks_df).join_to(lines_df, ["path", "block"], "inner")
    return joined_df.select(
        "file", (F.col("place") + F.col("shift")).alias("line_no"), "oper_id", "line"
    )


def read_lines(
    spark: SparkSession,
    source: Source,
    folder: str,
    input_path: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Read the lines of the text files under ``input_path`` or, if it is omitted, those archived for ``folder``.

    Only files whose name starts with ``prefix`` are read.
    """
    if input_path is not None:
        return read_text_lines(spark, input_path, f"{prefix}*")
    archived_df = read_table(spark, source, "file_lines").filter(
        F.col("folder") == folder
    )
    return archived_df.filter(F.col("file").startswith(prefix)).select(
        "file", "line_no", "oper_id", "line"
    )


def read_keys(
    spark: SparkSession,
    source: Source,
    folder: str,
    input_path: str | None,
    keys: Sequence[str] | None,
) -> DataFrame:
    """Return the inline ``keys`` as a ``line`` column, falling back to :func:`read_lines` if ``keys`` is ``None``."""
    if keys is None:
        return read_lines(spark, source, folder, input_path).select("line")
    if input_path is not None:
        raise ValueError("give keys inline or in files, not both")
    return spark.range(1).select(
        F.explode(F.lit(list(keys)).cast("array<string>")).alias("line")
    )


def parse_keys(lines_df: DataFrame, output_column: str) -> DataFrame:
    """Parse one key per line, trimming whitespace and dropping blank lines and duplicates."""
    return (
        lines_df.select(trim_to_null("line").alias(output_column)).dropna().distinct()
    )


def parse_tokens(lines_df: DataFrame, *, per_operator: bool = False) -> DataFrame:
    """Parse distinct lowercase tokens. With ``per_operator``, include the operator each was submitted for."""
    operator_columns = ["oper_id"] if per_operator else []
    return (
        lines_df.select(*operator_columns, F.lower(trim_to_null("line")).alias("token"))
        .dropna(subset=["token"])
        .distinct()
    )
