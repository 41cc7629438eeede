"""Ad hoc Spark SQL queries over views that mirror the live database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import exists
from tapledger.sources.database import DATABASE_NAMES, OPERATOR_LISTS
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import Source, locate_table, read_tables


def register_views(spark: SparkSession, source: Source) -> list[str]:
    """Register a temporary view for each table in a source, and return the view names.

    The views match the database's table names, child tables and case-insensitive collation.
    """
    table_names = [
        name for name in SCHEMAS if exists(spark, locate_table(spark, source, name))
    ]
    tables = dict(zip(table_names, read_tables(spark, source, *table_names)))
    views = {
        DATABASE_NAMES.get(name, name): df.drop(*OPERATOR_LISTS)
        for name, df in tables.items()
    }
    if "operators" in tables:
        for array_column, (view, foreign_key) in OPERATOR_LISTS.items():
            views[view] = tables["operators"].select(
                F.col("oper_id").alias(foreign_key), F.inline(array_column)
            )
    for view, df in views.items():
        collated_columns = {
            name: F.collate(f"`{name}`", "UTF8_LCASE")
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        df.withColumns(collated_columns).createOrReplaceTempView(view)
    return sorted(views)


def run_sql(spark: SparkSession, source: Source, *, statement: str) -> DataFrame:
    """Run a Spark SQL query using the database's table names and case-insensitive string comparison."""
    register_views(spark, source)
    return spark.sql(statement)
