"""The date-partitioned Parquet lake: ``<root>/<table>/year=YYYY/month=MM/day=DD``.

* ``land_snapshot`` writes a whole table as the snapshot of a run date and replaces
  only that date's folder, so a rerun never doubles rows, a rerun without rows leaves an
  empty snapshot, and other dates stay untouched.
* ``append_partition`` appends to a run date's partition (incremental loads).
* ``read_lake`` reads every partition; partition values stay zero-padded text.
* ``read_snapshot_as_of`` reads exactly one snapshot, the latest on or before a date,
  with a partition filter, so only that partition's files are scanned.
* ``high_water_mark`` finds the largest key already loaded.

Writes keep the tasks' own partitioning: every task writes its share into the run
date's folder, so landing a large table stays parallel.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import date_parts, parse_run_date
from salesmart.operators.sales import stamp_partition
from salesmart.schemas import PARTITION_COLUMNS

def table_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def lake_schema(schema: T.StructType) -> T.StructType:
    """``schema`` plus the text partition columns."""
    return T.StructType(list(schema.fields) + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS])


def land_snapshot(df: DataFrame, root: str, table: str, run_date: str | dt.date) -> str:
    """Write ``df`` as the run date's snapshot of ``table``; replaces only that partition."""
    path = table_location(root, table)
    replace_partition(stamp_partition(df, run_date), path, run_date)
    return path


def partition_path(path: str, run_date: str | dt.date) -> str:
    """The folder of one dated partition."""
    return "/".join([path, *(f"{c}={v}" for c, v in zip(PARTITION_COLUMNS, date_parts(run_date), strict=True))])


def replace_partition(df: DataFrame, path: str, run_date: str | dt.date) -> None:
    """Make the run date's rows of ``df`` the whole content of that partition, even if there are none."""
    own = df.filter(partition_filter(run_date)).drop(*PARTITION_COLUMNS)
    own.write.mode("overwrite").parquet(partition_path(path, run_date))


def append_partition(df: DataFrame, root: str, table: str, run_date: str | dt.date) -> str:
    """Append ``df`` to the run date's partition of ``table`` (never replacing it)."""
    parse_run_date(run_date)
    path = table_location(root, table)
    stamp_partition(df, run_date).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)
    return path


def lake_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def drop_partition_columns(df: DataFrame) -> DataFrame:
    """The rows of a lake read without the ``year``, ``month``, ``day`` partition columns."""
    return df.drop(*PARTITION_COLUMNS)


def read_lake(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every partition of a lake table, read with ``schema`` and text partition columns."""
    return spark.read.schema(lake_schema(schema)).parquet(path)


def latest_snapshot_date(spark: SparkSession, path: str, as_of: str | dt.date) -> dt.date | None:
    """The latest snapshot date on or before ``as_of``, or None; only folder names are read."""
    cutoff = parse_run_date(as_of)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([path, *(f"{c}=*" for c in PARTITION_COLUMNS)]))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    days = []
    for status in found:
        values = [part.partition("=")[2] for part in status.getPath().toString().split("/")[-len(PARTITION_COLUMNS) :]]
        if all(v.isdigit() for v in values):
            days.append(dt.date(*map(int, values)))
    return max((day for day in days if day <= cutoff), default=None)


def partition_filter(run_date: str | dt.date):
    y, m, d = date_parts(run_date)
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, run_date: str | dt.date) -> DataFrame:
    """The rows of one dated partition (partition columns kept)."""
    return read_lake(spark, path, schema).filter(partition_filter(run_date))


def read_snapshot_as_of(spark: SparkSession, path: str, schema: T.StructType, as_of: str | dt.date) -> DataFrame:
    """Exactly the latest snapshot on or before ``as_of``, partition columns removed; empty if none."""
    chosen = latest_snapshot_date(spark, path, as_of)
    if chosen is None:
        return spark.createDataFrame([], schema)
    return drop_partition_columns(read_partition(spark, path, schema, chosen))


def largest_in_statistics(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row with the largest ``key`` as ``m``, taken from the statistics in the files' footers.

    The settings that let Spark answer from footers hold in a session of their own.
    """
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return footers.read.parquet(path).agg(F.max(key).alias("m"))


def high_water_mark(spark: SparkSession, path: str, key: str = "id"):
    """The largest ``key`` in the lake table, or None when the table is missing or empty.

    The stored rows are read only if some file has no statistics for ``key``, as when all of its keys are null.
    """
    if not lake_exists(spark, path):
        return None
    try:
        return largest_in_statistics(spark, path, key).first()["m"]
    except (PySparkException, Py4JJavaError):
        return spark.read.parquet(path).agg(F.max(key).alias("m")).first()["m"]
