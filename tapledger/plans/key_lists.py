"""Predicate pushdown for short key lists.

A join, even a broadcast join, reads every row of the large table. Filtering on literal keys instead lets the
scan prune buckets and skip row groups using their min/max statistics and Bloom filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PUSHDOWN_KEYS = "spark.tapledger.pushedKeys"
# Each key is checked against each row group, and longer lists leave few row groups to skip.
DEFAULT_MAX_PUSHDOWN_KEYS = 1000


def spelled_out(keys_df: DataFrame, key: str) -> Column | None:
    """Return an IN predicate for the distinct non-null ``key`` values in ``keys_df``, or None if there are too many."""
    max_keys = int(
        keys_df.sparkSession.conf.get(MAX_PUSHDOWN_KEYS, str(DEFAULT_MAX_PUSHDOWN_KEYS))
    )
    values = [
        value for (value,) in keys_df.select(key).dropna().distinct().take(max_keys + 1)
    ]
    return None if len(values) > max_keys else _build_in_predicate(key, values)


def push_down_key_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the ``key`` values in ``keys_df``, or return it unfiltered if there are too many distinct ones.

    This is only an optimization, so the caller must still perform the join.
    """
    key_filter = spelled_out(keys_df, key)
    return df if key_filter is None else df.filter(key_filter)


def _build_in_predicate(key: str, values: list) -> Column:
    """Build a ``key IN (values)`` predicate.

    ``isin`` makes a JVM call per value, so strings go in one SQL expression instead, hex-encoded to avoid escaping.
    """
    if not values or not isinstance(values[0], str):
        return F.col(key).isin(values)
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"`{key}` IN ({literals})")
