"""Flatten operator properties, card prefixes and brand limits into settings that can be compared."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.payments import resolve_code_or_id, matches_operator
from tapledger.sources.schemas import BRAND_LIMITS
from tapledger.sources.tables import Source, read_table


def _build_setting_struct(value: Column, *name_parts: Column | str) -> Column:
    return F.struct(
        F.concat(*map(F.lit, name_parts)).alias("setting"),
        value.cast("string").alias("value"),
    )


def flatten_operator_settings(
    operators: DataFrame, *operator_columns: str
) -> DataFrame:
    """Return one row per operator and ``setting`` with its string ``value``, taking the maximum of any duplicates."""
    fields = ["engine", *BRAND_LIMITS.names]
    properties = F.transform(
        "properties",
        lambda entry: _build_setting_struct(
            entry.value, "property:", entry.property_key
        ),
    )
    prefixes = F.transform(
        "aid_bins",
        lambda entry: _build_setting_struct(entry.brand, "aid_bin:", entry.aid_bin),
    )
    limits = F.transform(
        "brand_params",
        lambda entry: F.array(
            *[
                _build_setting_struct(entry[field], "brand:", entry.brand, f":{field}")
                for field in fields
            ]
        ),
    )
    entries = F.flatten(
        F.array_compact(F.array(properties, prefixes, F.flatten(limits)))
    )
    return (
        operators.select("oper_id", *operator_columns, F.inline(entries))
        .filter(F.col("setting").isNotNull())
        .groupBy("oper_id", *operator_columns, "setting")
        .agg(F.max("value").alias("value"))
    )


def compare_operator_settings(
    operators: DataFrame, operator_a: str | int, operator_b: str | int
) -> DataFrame:
    """Compare all settings of two operators, identified by code or id. A duplicate code resolves to the lowest id."""
    settings_a, settings_b = (
        flatten_operator_settings(
            operators.filter(matches_operator(operator)).orderBy("oper_id").limit(1)
        ).select("setting", F.col("value").alias(value_column))
        for value_column, operator in (("value_a", operator_a), ("value_b", operator_b))
    )
    return settings_a.join(settings_b, "setting", "full").withColumn(
        "differs", ~F.col("value_a").eqNullSafe(F.col("value_b"))
    )


def find_outlier_settings(operators: DataFrame) -> DataFrame:
    """Return settings that are missing or differ from the value used by over half of the operators of that type."""
    typed_operators = operators.dropna(subset=["type"]).withColumn(
        "n_peers", F.count("*").over(Window.partitionBy("type"))
    )
    settings = flatten_operator_settings(typed_operators, "type", "n_peers").dropna(
        subset=["value"]
    )
    majority_values = (
        settings.groupBy(
            "type", "n_peers", "setting", F.col("value").alias("usual_value")
        )
        .agg(F.count("*").alias("n_agreeing"))
        .filter(F.col("n_agreeing") * 2 > F.col("n_peers"))
    )
    return (
        operators.select("oper_id", "type")
        .join(majority_values, "type")
        .join(
            settings.select("oper_id", "setting", "value"),
            ["oper_id", "setting"],
            "left",
        )
        .filter(~F.col("value").eqNullSafe(F.col("usual_value")))
        .select("oper_id", "setting", "type", "value", "usual_value", "n_agreeing")
    )


def compare_operators(
    spark: SparkSession,
    source: Source,
    *,
    code_a: str | None = None,
    code_b: str | None = None,
    id_a: int | None = None,
    id_b: int | None = None,
) -> DataFrame:
    """Compare the configuration of two operators, each identified by code or id, side by side."""
    operators = read_table(spark, source, "operators")
    return compare_operator_settings(
        operators, resolve_code_or_id(code_a, id_a), resolve_code_or_id(code_b, id_b)
    )


def config_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find the settings in which an operator differs from the majority of operators of its type."""
    return find_outlier_settings(read_table(spark, source, "operators"))
