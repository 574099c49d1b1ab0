"""The typed purchase table in the session catalog. Rows come in as loads, see ``sources.loads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.schemas import purchase_table_ddl_columns


def _location_clause(location: str | None) -> str:
    if not location:
        return ""
    return " LOCATION '" + location.replace("'", "\\'") + "'"


def create_purchase_table(
    spark: SparkSession, table: str, location: str | None = None, using: str = "parquet"
) -> None:
    """Create the typed purchase table unless it exists; an existing one is left untouched.

    The table also reads the folders inside its own, where loads are stored.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({purchase_table_ddl_columns()}) "
        f"USING {using} OPTIONS (recursiveFileLookup 'true'){_location_clause(location)}"
    )


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per table column, in table order: col_name, data_type (declared SQL type)."""
    rows = spark.sql(f"DESCRIBE TABLE {table}")
    return rows.filter(~F.col("col_name").startswith("#") & (F.col("col_name") != "")).select(
        "col_name", "data_type"
    )


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog knows about the table: Location, Provider, Storage Properties and more."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    start = next(i for i, r in enumerate(rows) if r.col_name == "# Detailed Table Information")
    return {r.col_name: r.data_type for r in rows[start + 1 :]}


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """The whole table; the scan splits files into bounded partitions."""
    return spark.table(table)
