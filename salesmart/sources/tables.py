"""Read the landed source tables with their declared schemas.

A tables folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
The declared schema fixes every type up front, so no job pays for inference and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import SOURCE_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``tables_dir`` with its declared schema."""
    schema = SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
