"""Parquet layouts that enable data skipping for lookups.

A scan skips a row group if the filter value is outside its min/max range, which sorting narrows, or is absent from its
Bloom filter. Bloom filters also work for random IDs, whose range in each day's files spans nearly all values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

ROW_GROUP_BYTES = "spark.tapledger.rowGroupBytes"
# An eighth of Parquet's default: lookups read little data, and full scans still get long sequential reads.
DEFAULT_ROW_GROUP_BYTES = 16 * 1024 * 1024

_BLOOM_FILTER_OPTIONS = {
    # A row group is read if any key in a list might be in it, so the per-key false positive rate must be low.
    "parquet.bloom.filter.fpp": "0.00001",
    # Number of candidate sizes, each half the previous one. Each filter uses the smallest that fits its row group.
    "parquet.bloom.filter.candidates.number": "12",
    "parquet.bloom.filter.enabled": "true",
}


def cluster_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``order``. Its last column should split up any skewed values of the others."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def build_bloom_filter_writer(
    df: DataFrame, id_columns: Sequence[str]
) -> DataFrameWriter:
    """Build a Parquet writer with small row groups and a Bloom filter on each of the ``id_columns``."""
    row_group_bytes = df.sparkSession.conf.get(
        ROW_GROUP_BYTES, str(DEFAULT_ROW_GROUP_BYTES)
    )
    options = {
        f"{option}#{column}": value
        for option, value in _BLOOM_FILTER_OPTIONS.items()
        for column in id_columns
    }
    options |= {
        "parquet.block.size": row_group_bytes,
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return df.write.format("parquet").options(**options)
