"""Expressions for parsing worker log lines: ``YYYY-MM-DD HH:MM:SS[.fff] LEVEL [thread] message``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_TIMESTAMP_LENGTH = 19


def extract_timestamp(line: Column | str) -> Column:
    """Return the line's leading timestamp truncated to seconds, or null if it is missing or invalid."""
    prefix = F.substring(line, 1, _TIMESTAMP_LENGTH)
    return F.when(prefix.rlike(_TIMESTAMP_PATTERN), prefix.try_cast("timestamp_ntz"))


def extract_level(line: Column | str) -> Column:
    """Return the log level (third field) of a timestamped line, or null if it is missing."""
    return F.get(F.split(line, " ", 4), 2)


def extract_message(line: Column | str) -> Column:
    """Return the text after the log level of a timestamped line, or null if there is none."""
    return F.get(F.split(line, " ", 4), 3)
