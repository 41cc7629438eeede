"""Non-destructive partition overwrites.

A report may already have been sent to an operator, and a reload may turn out to be wrong. Partitions replaced
by a rerun are therefore archived under ``_replaced``, which readers of the folder ignore.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrameWriter, SparkSession

from tapledger.folders import OwnFolder, exists, matching, move


def _get_path_suffix(path: str, depth: int) -> str:
    return "/".join(path.split("/")[-depth:])


def overwrite_partitions(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    split_by: Sequence[str],
    outdated: Sequence[str] = (),
) -> None:
    """Write data partitioned by ``split_by``, replacing existing partitions with the same values.

    ``outdated`` lists additional partition folders to archive. Existing partitions stay in place until all new
    ones are staged. If the swap is interrupted, rerun to recover.
    """
    writer = writer.partitionBy(*split_by)
    if not exists(spark, folder):
        writer.save(folder)
        return

    staging = OwnFolder(spark.sparkContext, folder, "_incoming")
    archive_path = OwnFolder(
        spark.sparkContext, f"{folder}/_replaced", f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    ).path
    try:
        writer.save(staging.path)
        depth = len(split_by)
        stale_partitions = {_get_path_suffix(path, depth) for path in outdated}

        def swap_partition(partition: str) -> None:
            """Swap the whole partition folder if nothing in it must be kept, otherwise recurse into its subfolders."""
            leaf_glob = "/*=*" * (depth - partition.count("/") - 1)
            target_path = f"{folder}/{partition}"
            staged_path = f"{staging.path}/{partition}"
            if leaf_glob and not stale_partitions.issuperset(
                _get_path_suffix(path, depth)
                for path in matching(spark, target_path + leaf_glob)
            ):
                swap_child_partitions(f"{partition}/")
                return
            if exists(spark, target_path):
                move(spark, target_path, f"{archive_path}/{partition}")
            if exists(spark, staged_path):
                move(spark, staged_path, target_path)

        def swap_child_partitions(parent: str) -> None:
            names = {
                _get_path_suffix(path, 1)
                for path in matching(spark, f"{staging.path}/{parent}*=*")
            }
            names |= {
                path.removeprefix(parent).split("/")[0]
                for path in stale_partitions
                if path.startswith(parent)
            }
            for name in sorted(names):
                swap_partition(parent + name)

        swap_child_partitions("")
    finally:
        staging.remove()
