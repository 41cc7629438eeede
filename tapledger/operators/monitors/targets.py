"""Resolve the operators to monitor from the sections of ``monitor_config``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only this exact string enables a check.
ENABLED = "True"


def get_active_clearing_sections(config: DataFrame, as_of: datetime) -> DataFrame:
    """Return the sections whose clearing check is enabled and whose active hours contain ``as_of``.

    Both bounds are exclusive, and active hours never span midnight.
    """
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    hour = (as_of - midnight).total_seconds() / 3600
    in_active_hours = (F.col("from_hour") < hour) & (F.col("to_hour") > hour)
    return config.filter((F.col("clearing_enabled") == ENABLED) & in_active_hours)


def get_active_tap_sections(config: DataFrame) -> DataFrame:
    """Return the sections whose tap backlog check is enabled. Active hours do not apply to this check."""
    return config.filter(F.col("tap_enabled") == ENABLED)


def resolve_monitor_targets(sections: DataFrame, operators: DataFrame) -> DataFrame:
    """Return one row per section and monitored operator: the settings plus ``oper_id``, ``code`` and ``direct``.

    A section with ``operid`` monitors that operator directly, even if it does not exist, and uses the section name
    as the code. Any other section monitors all operators of its ``opertype``, using their own codes.
    """
    is_direct = F.col("operid").isNotNull()
    matches_type = ~is_direct & (F.col("opertype") == F.col("type"))
    return (
        sections.join(operators.select("oper_id", "code", "type"), matches_type, "left")
        .select(
            *sections.columns,
            F.coalesce("operid", "oper_id").alias("oper_id"),
            F.when(is_direct, F.col("section")).otherwise(F.col("code")).alias("code"),
            is_direct.alias("direct"),
        )
        .filter(F.col("oper_id").isNotNull())
    )
