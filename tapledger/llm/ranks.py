"""Distributed ranking and adjacent-row lookups over the whole corpus or a few large groups, such as languages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import (
    get_known_row_count,
    materialize,
    materialize_and_count,
)
from tapledger.plans.skew import get_rows_per_task, get_shuffle_partitions


def ranked(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``rank`` per group and the group's ``size``, along with the largest group size.

    Rows are always range-partitioned to avoid sorting a whole group in one task. A rank is the row's position in its
    partition plus the group's row count in earlier partitions. ``group_col`` must be non-null; wrap nulls in a struct.
    """
    spark = df.sparkSession
    # Break ties by input partition id so that large numbers of identical rows do not cause skew.
    df = materialize_and_count(df.withColumn("origin", F.spark_partition_id()))
    n_rows = get_known_row_count(df)
    n_partitions = max(
        min(get_shuffle_partitions(spark), n_rows),
        n_rows // get_rows_per_task(spark) + 1,
    )
    partitioned = materialize(
        df.repartitionByRange(n_partitions, group_col, *order_cols, "origin")
        .sortWithinPartitions(group_col, *order_cols)
        .withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
        .drop("origin")
    )
    group_window = Window.partitionBy(group_col)
    n_preceding = F.sum("n_rows").over(group_window.orderBy("range")) - F.col("n_rows")
    offsets = MeasuredTable(
        partitioned.groupBy(group_col, "range")
        .agg(F.count("*").alias("n_rows"), F.min("place").alias("first_place"))
        .withColumns(
            {
                "shift": n_preceding - F.col("first_place"),
                "size": F.sum("n_rows").over(group_window),
            }
        )
        .drop("n_rows", "first_place")
    )
    ranked_df = offsets.join_to(partitioned, [group_col, "range"], "inner").withColumn(
        "rank", F.col("place") + F.col("shift")
    )
    return (
        ranked_df.drop("range", "place", "shift"),
        offsets.rows.agg(F.max("size")).first()[0] or 0,
    )


def with_next_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next_<name>`` columns from the next lower ``doc_id``. The lowest id wraps around to the highest."""
    window = Window.partitionBy("range").orderBy(F.desc("borrowed"), "doc_id")
    next_cols = {f"next_{name}": F.lag(name).over(window) for name in columns}
    return (
        _partition_with_overlap(docs)
        .withColumns(next_cols)
        .filter("NOT borrowed")
        .drop("range", "borrowed")
    )


def _partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Assign documents to id ranges and copy each range's last document into the next, wrapping around at the end."""
    n_ranges = 8 * get_shuffle_partitions(docs.sparkSession)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    quantiles, max_id = docs.agg(
        F.percentile_approx("doc_id", probabilities), F.max("doc_id")
    ).first()
    upper_bounds = F.lit(sorted({*(quantiles or []), max_id or 0})).cast("array<long>")

    source_range = F.size(F.filter(upper_bounds, lambda bound: bound < F.col("doc_id")))
    overlap_flags = F.when(
        F.array_contains(upper_bounds, F.col("doc_id")), F.lit([False, True])
    ).otherwise(F.lit([False]))
    target_range = (source_range + F.col("borrowed").cast("int")) % F.size(upper_bounds)
    return docs.withColumn("borrowed", F.explode(overlap_flags)).withColumn(
        "range", target_range
    )
