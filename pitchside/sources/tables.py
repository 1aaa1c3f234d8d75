"""Reading stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None, where: str | None = None) -> DataFrame:
    """Scan a stored table, optionally projecting columns and filtering with SQL text."""
    df = spark.read.parquet(table_path(base_dir, name))
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def scan_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL text against views registered in the session."""
    return spark.sql(query)
