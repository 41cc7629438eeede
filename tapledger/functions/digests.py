"""Hashes and checksums for detecting row changes without storing or sorting the rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import as_column


def _hash_halves(columns: tuple[Column | str, ...]) -> list[Column]:
    # Spark's hash skips nulls, so include null flags to distinguish (x, null) from (null, x).
    hash_inputs = [
        expr for column in map(as_column, columns) for expr in (column, column.isNull())
    ]
    return [F.xxhash64(F.lit(salt), *hash_inputs) for salt in (0, 1)]


def row_hash(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the given columns for use as a row fingerprint."""
    return F.array(*_hash_halves(columns))


def content_digest(*columns: Column | str) -> Column:
    """Aggregate rows into an order-independent checksum string that is sensitive to duplicates.

    Summing the row hashes allows partial aggregation before the shuffle, regardless of group size.
    """
    return F.concat_ws(
        ":",
        F.count("*"),
        *[F.sum(half.cast("decimal(20, 0)")) for half in _hash_halves(columns)]
    )
