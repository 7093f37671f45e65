"""Relational sources read through JDBC, split into parallel key ranges.

The id condition of an incremental load is a Column predicate: Spark pushes it into
the database query itself, with the mark rendered as a typed literal by the database
dialect, never spliced into hand-written SQL. The read is split into
``num_partitions`` id ranges between the mark and the current largest id, each range
fetched by its own task; the split only shapes the parallelism, not the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The whole database table as a DataFrame (single connection)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None):
    """(min, max) of ``key`` computed by the database."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return (row[0], row[1]) if row is not None else (None, None)


def range_read_options(key: str, lo, hi, mark, num_partitions: int) -> dict[str, str]:
    """JDBC options that split a read above ``mark`` into ``num_partitions`` key ranges.

    ``lo`` and ``hi`` are the table's smallest and largest key. No options (a single
    connection) when the table is empty or holds nothing above the mark.
    """
    if lo is None or hi is None:
        return {}
    lower = lo if mark is None else max(lo, mark + 1)
    if hi < lower:
        return {}
    return {
        "partitionColumn": key,
        "lowerBound": str(lower),
        "upperBound": str(hi + 1),
        "numPartitions": str(max(1, min(num_partitions, hi + 1 - lower))),
    }


def jdbc_scan_above(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    mark,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``key > mark`` (all rows when ``mark`` is None), read in parallel ranges."""
    lo, hi = jdbc_key_bounds(spark, url, table, key, properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    for k, v in range_read_options(key, lo, hi, mark, num_partitions).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df if mark is None else df.filter(F.col(key) > F.lit(mark))
