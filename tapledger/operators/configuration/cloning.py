"""Clone one operator's configuration to another."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.payments import resolve_code_or_id, matches_operator
from tapledger.notify import CRITICAL, OK, Notify, log_figures
from tapledger.sinks.snapshots import write_snapshot
from tapledger.sources.schemas import BRAND_LIMITS
from tapledger.sources.tables import Source, read_table

# Maps each configuration list to the key and value fields of its entries.
CONFIG_LIST_FIELDS = {
    "properties": ("property_key", "value"),
    "brand_params": ("brand", "engine"),
    "aid_bins": ("aid_bin", "brand"),
}


class InvalidCloneError(ValueError):
    """Raised when a clone request does not identify two distinct operators."""


def validate_clone(
    operators: DataFrame, original: str | int, target: str | int
) -> dict[str, dict[str, int]]:
    """Validate a clone request and return the number of entries it would delete and insert per list.

    Each operator is identified by code or id. Raises :class:`InvalidCloneError` if the request is invalid.
    """
    sizes = [
        F.coalesce(F.array_size(name), F.lit(0)).alias(name)
        for name in CONFIG_LIST_FIELDS
    ]
    flagged_operators = operators.select(
        matches_operator(original).alias("original"),
        matches_operator(target).alias("target"),
        *sizes,
    )
    rows = flagged_operators.filter("original OR target").collect()
    if any(row.original and row.target for row in rows):
        raise InvalidCloneError(f"{target} cannot be a copy of itself")
    original_rows = [row for row in rows if row.original]
    target_rows = [row for row in rows if row.target]
    for operator, matches in ((original, original_rows), (target, target_rows)):
        if len(matches) != 1:
            raise InvalidCloneError(f"{operator} names {len(matches)} operators")
    return {
        name: {"deleted": target_rows[0][name], "inserted": original_rows[0][name]}
        for name in CONFIG_LIST_FIELDS
    }


def clone_configuration(
    operators: DataFrame, original: str | int, target: str | int
) -> DataFrame:
    """Return all operators, with the type and configuration lists of ``target`` replaced by those of ``original``.

    See :func:`validate_clone`.
    """
    config_columns = ["type", *CONFIG_LIST_FIELDS]
    template = (
        operators.filter(matches_operator(original))
        .select(F.struct(*config_columns))
        .scalar()
    )
    is_target = matches_operator(target)
    updates = {
        name: F.when(is_target, F.col("_template")[name]).otherwise(F.col(name))
        for name in config_columns
    }
    return (
        operators.withColumn("_template", template)
        .withColumns(updates)
        .drop("_template")
    )


def explode_configuration_entries(operators: DataFrame) -> DataFrame:
    """Explode each operator's three configuration lists into one row per entry."""
    entry_dfs = [
        operators.select(
            "oper_id", "type", F.lit(name).alias("list_name"), F.inline(name)
        ).withColumnsRenamed({key: "entry_key", value: "entry_value"})
        for name, (key, value) in CONFIG_LIST_FIELDS.items()
    ]
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entry_dfs
    )
    return entries.select(
        "oper_id", "type", "list_name", "entry_key", "entry_value", *BRAND_LIMITS.names
    )


def clone_operator_config(
    spark: SparkSession,
    source: Source,
    *,
    from_code: str | None = None,
    to_code: str | None = None,
    from_id: int | None = None,
    to_id: int | None = None,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Copy one operator's type, properties, brand limits and card prefixes to another, and write a new snapshot.

    Each operator is identified by code or id. Returns the resulting configuration of all operators. A rejected
    request writes nothing and leaves the configuration unchanged.
    """
    original = resolve_code_or_id(from_code, from_id)
    target = resolve_code_or_id(to_code, to_id)
    operators = read_table(spark, source, "operators")
    try:
        entry_counts = validate_clone(operators, original, target)
    except InvalidCloneError as error:
        notify(status=CRITICAL, refused=str(error))
        return explode_configuration_entries(operators)
    updated_operators = clone_configuration(operators, original, target)
    snapshot = write_snapshot(
        spark,
        get_job_folder(spark, out, "clone_operator_config"),
        {"operators": updated_operators},
    )
    notify(status=OK, entries=entry_counts, snapshot=snapshot)
    return explode_configuration_entries(read_table(spark, snapshot, "operators"))
