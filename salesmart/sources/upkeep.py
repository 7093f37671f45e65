"""Change stored lake partitions without losing rows: whole replacements, and merging of small files.

Files of a lake are never edited. ``replace_partitions`` writes the new content of some
partitions beside the table first, in a folder that readers skip, and compares its row counts.
Only then Spark exchanges the partitions, each in one step after all its files are complete.
A run that is stopped before leaves the table as it was. If one is stopped in the moment
between removing an old partition and moving the new one in, ``restore_partitions`` puts the
new content in place; both jobs below begin with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folders whose names begin with an underscore are no part of a table.
STAGED = "_replacement-"
RESTORED = "_RESTORED"

#: Files of a partition are merged if there are several of less than this on average ...
SMALL_FILE_BYTES = 64 * 1024 * 1024
#: ... into as many as have this size.
MERGED_FILE_BYTES = 2 * SMALL_FILE_BYTES


def _folder(spark: SparkSession, path: str):
    """The Hadoop path and the file system that it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def in_partitions(partitions: Sequence[Sequence], by: Sequence[str]) -> Column:
    """Whether a row lies in one of the partitions, given by their values; the scan skips all others."""
    each = [reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) if v is None else F.col(c) == v for c, v in zip(by, values, strict=True)]) for values in partitions]
    return reduce(Column.__or__, each, F.lit(False))


def partition_counts(rows: DataFrame, by: Sequence[str]) -> dict[tuple, int]:
    return {tuple(r)[:-1]: r[-1] for r in rows.groupBy(*by).agg(F.count(F.lit(1))).collect()}


def exchange(spark: SparkSession, staged: str, path: str, schema: T.StructType, by: Sequence[str], partitions: Sequence[Sequence] | None = None) -> None:
    """Put the staged partitions, or some of them, in place of those of the same name."""
    rows = spark.read.schema(schema).parquet(staged)
    rows = rows if partitions is None else rows.where(in_partitions(partitions, by))
    writer = rows.withColumn("_file", F.input_file_name()).repartition("_file").drop("_file").write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def restore_partitions(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str]) -> None:
    """Complete the exchange of a run that was stopped: add the partitions that are missing since then."""
    folder, files = _folder(spark, path)
    for status in files.globStatus(_folder(spark, f"{path}/{STAGED}*")[0]) or []:
        staged = status.getPath().toString()
        complete, marker = (_folder(spark, f"{staged}/{name}")[0] for name in ("_SUCCESS", RESTORED))
        if files.exists(complete) and not files.exists(marker):
            there = partition_counts(spark.read.schema(schema).parquet(path), by)
            missing = [p for p in partition_counts(spark.read.schema(schema).parquet(staged), by) if p not in there]
            if missing:
                exchange(spark, staged, path, schema, by, missing)
            files.create(marker).close()


def replace_partitions(rows: DataFrame, path: str, schema: T.StructType, by: Sequence[str], expected: dict[tuple, int]) -> None:
    """Make ``rows`` the content of their partitions of the table at ``path``; all others stay.

    ``rows`` may be read from the same table. Nothing is replaced unless the files written hold
    the ``expected`` number of rows in each partition, where 0 leaves an empty one.
    """
    spark = rows.sparkSession
    staged = f"{path}/{STAGED}{uuid.uuid4().hex[:12]}"
    rows.select(*schema.names).write.partitionBy(*by).parquet(staged)
    written = partition_counts(spark.read.schema(schema).parquet(staged), by)
    if written != {p: n for p, n in expected.items() if n}:
        raise RuntimeError(f"{staged} holds other row counts than expected; {path} is unchanged")
    exchange(spark, staged, path, schema, by)
    kept = T.StructType([f for f in schema if f.name not in by])
    for partition in (p for p, n in expected.items() if not n):
        own = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(by, partition, strict=True))
        spark.createDataFrame([], kept).write.mode("overwrite").parquet(f"{path}/{own}")
    folder, files = _folder(spark, staged)
    files.delete(folder, True)


def data_files(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str]) -> DataFrame:
    """``files`` and ``bytes`` of each partition; the files are listed, not read."""
    kinds = {f.name: f.dataType for f in schema}
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    # The folder's name is taken as it is written: readers would guess a type from it.
    values = [F.regexp_extract("path", f"/{c}=([^/]*)/", 1) for c in by]
    texts = [F.when(v != "__HIVE_DEFAULT_PARTITION__", F.url_decode(v)).cast(kinds[c]).alias(c) for v, c in zip(values, by, strict=True)]
    return listed.select(*texts, "length").groupBy(*by).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str]) -> list[tuple]:
    """Merge the small files of each partition that has several; returns the partitions rewritten.

    A partition with one file, or with large ones, isn't touched, so running again rewrites nothing.
    """
    restore_partitions(spark, path, schema, by)
    small = data_files(spark, path, schema, by).where((F.col("files") > 1) & (F.col("bytes") < F.col("files") * SMALL_FILE_BYTES))
    pieces = {tuple(r)[:-2]: max(1, r["bytes"] // MERGED_FILE_BYTES) for r in small.collect()}
    if not pieces:
        return []
    rows = spark.read.schema(schema).parquet(path).where(in_partitions(list(pieces), by))
    of = F.lit(1)
    for partition, n in pieces.items():
        if n > 1:
            of = F.when(in_partitions([partition], by), F.lit(n)).otherwise(of)
    spread = rows.repartition(sum(pieces.values()), *by, F.pmod(F.xxhash64(*rows.columns), of))
    replace_partitions(spread, path, schema, by, partition_counts(rows, by))
    return sorted(pieces, key=str)
