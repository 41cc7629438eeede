"""Lookups of transit operators and their terminals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import resolve_code_or_id, matches_operator
from tapledger.sources.tables import Source, read_table
from tapledger.sources.text_files import parse_keys, read_keys


def find_operators(
    operators: DataFrame,
    *,
    oper_id: int | None = None,
    name: str | None = None,
    operator_type: int | None = None,
    entity_type: str | None = None,
) -> DataFrame:
    """Return one row per operator and matching criterion, named in ``matched_by``. Matching is case-insensitive."""
    criteria = {
        "id": F.col("oper_id") == oper_id,
        "name": F.lower("name") == F.lower(F.lit(name)),
        "type": F.col("type") == operator_type,
        "entity_type": F.lower("entity_type") == F.lower(F.lit(entity_type)),
    }
    matched_by = F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in criteria.items()])
    )
    return operators.select(
        F.explode(matched_by).alias("matched_by"),
        "oper_id",
        "code",
        "name",
        "type",
        "entity_type",
        "kafka_send_status",
    )


def get_registered_terminals(operators: DataFrame, *operator_columns: str) -> DataFrame:
    """Return one row per operator and terminal id, with the given operator columns and the last contact time."""
    return (
        operators.select("oper_id", *operator_columns, F.inline("terminals"))
        .filter(F.col("id").isNotNull())
        .groupBy("oper_id", F.col("id").alias("term_id"), *operator_columns)
        .agg(F.max("last_call_dttm").alias("last_call_dttm"))
    )


def operator_lookup(
    spark: SparkSession,
    source: Source,
    *,
    oper_id: int | None = None,
    name: str | None = None,
    operator_type: int | None = None,
    entity_type: str | None = None,
) -> DataFrame:
    """Find operators by id, name, type or entity type."""
    operators = read_table(spark, source, "operators")
    return find_operators(
        operators,
        oper_id=oper_id,
        name=name,
        operator_type=operator_type,
        entity_type=entity_type,
    )


def operator_terminal_lookup(
    spark: SparkSession,
    source: Source,
    *,
    term_id: str,
    code: str | None = None,
    oper_id: int | None = None,
) -> DataFrame:
    """Show an operator with one of its terminals. The result is empty if the terminal is not registered to it."""
    operator = read_table(spark, source, "operators").filter(
        matches_operator(resolve_code_or_id(code, oper_id))
    )
    return get_registered_terminals(
        operator, "code", "name", "type", "entity_type"
    ).filter(F.col("term_id") == term_id)


def terminal_last_call(
    spark: SparkSession,
    source: Source,
    *,
    lists: str | None = None,
    term_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Show the requested terminals with their operator and last contact time."""
    requested_ids = parse_keys(
        read_keys(spark, source, "terminal_lookup", lists, term_ids), "term_id"
    )
    terminals = get_registered_terminals(
        read_table(spark, source, "operators"), "code", "name"
    )
    return terminals.join(requested_ids, "term_id", "left_semi").select(
        *terminals.columns
    )
