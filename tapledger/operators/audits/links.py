"""Referential integrity checks. The back office enforces no foreign keys, but report joins rely on them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.sources.tables import Source, read_tables

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "tap.oper_id": "operators.oper_id",
    "pay_window.token_id": "card_token.id",
    "pay_window.open_tap": "tap.tapid",
    "pay_window.last_tap": "tap.tapid",
    "ticket_result.tap_id": "tap.tapid",
    "auth_tx.pay_window_id": "pay_window.pwid",
    "clearing_item.paywindow_id": "pay_window.pwid",
    "ticket_result.clearing_id": "clearing_item.cldi_id",
    "clearing_item.clearing_day_id": "clearing_day.cld_id",
}


def check_referential_integrity(
    parent_keys: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the total rows, null rows, orphaned rows and distinct missing keys for each named foreign key.

    Each input DataFrame must have a single column. All foreign keys are checked in one aggregation, so the
    parent keys are shuffled only once and hot keys are partially aggregated before the shuffle.
    """
    tagged_dfs = [
        df.toDF("key").withColumn("side", F.lit(side))
        for side, df in enumerate([parent_keys, *foreign_keys.values()])
    ]
    key_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("key")
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"n{side}")
                for side in range(len(tagged_dfs))
            ]
        )
    )
    is_null = F.col("key").isNull()
    is_missing = ~is_null & (F.col("n0") == 0)
    metrics = [
        F.struct(
            F.lit(fk_name).alias("link"),
            F.sum(f"n{side}").alias("n_rows"),
            F.sum(F.when(is_null, F.col(f"n{side}"))).alias("n_null"),
            F.sum(F.when(is_missing, F.col(f"n{side}"))).alias("n_broken"),
            F.count_if(is_missing & (F.col(f"n{side}") > 0)).alias("n_missing_keys"),
        )
        for side, fk_name in enumerate(foreign_keys, start=1)
    ]
    return (
        key_counts.agg(F.array(*metrics).alias("links"))
        .select(F.inline("links"))
        .fillna(0)
    )


def _select_qualified_column(
    tables: Mapping[str, DataFrame], qualified_column: str
) -> DataFrame:
    table, column = qualified_column.split(".")
    return tables[table].select(column)


def broken_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphaned rows for each foreign key that the reports rely on."""
    table_names = {
        column.split(".")[0]
        for column_pair in FOREIGN_KEYS.items()
        for column in column_pair
    }
    tables = dict(zip(table_names, read_tables(spark, source, *table_names)))
    # Only these two tables lack a unique key, so deduplicate them before counting.
    child_tables = tables | {
        "tap": tables["tap"].select("tapid", "oper_id").distinct(),
        "ticket_result": tables["ticket_result"].distinct(),
    }
    audits = [
        check_referential_integrity(
            _select_qualified_column(tables, parent_key),
            {
                fk: _select_qualified_column(child_tables, fk)
                for fk in FOREIGN_KEYS
                if FOREIGN_KEYS[fk] == parent_key
            },
        )
        for parent_key in dict.fromkeys(FOREIGN_KEYS.values())
    ]
    return reduce(DataFrame.unionByName, audits)
