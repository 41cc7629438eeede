"""String comparison and normalization. The back office is case-insensitive, while Spark is case-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode whitespace. The lookbehind keeps matching linear on long runs of interior whitespace.
_EDGE_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to handle dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def isin_ignore_case(column: Column | str, *values: str) -> Column:
    """Return whether the column matches any of the values, ignoring case. Null input yields null."""
    return F.lower(column).isin([value.lower() for value in values])


def canonicalize_case(column: Column | str, canonical_names: Sequence[str]) -> Column:
    """Map case-insensitive matches to their canonical name, leaving other values unchanged."""
    lowercased = F.lower(column)
    return F.coalesce(
        *[F.when(lowercased == name.lower(), name) for name in canonical_names], column
    )


def trim_to_null(column: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return F.nullif(F.regexp_replace(column, _EDGE_WHITESPACE_PATTERN, ""), F.lit(""))


def decode_url_path(column: Column) -> Column:
    """Percent-decode a path segment, preserving plus signs."""
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))


def join_sorted(column: Column | str) -> Column:
    """Sort a string array and join it with commas, returning null for an empty array."""
    return F.when(F.size(column) > 0, F.array_join(F.sort_array(column), ","))
