"""The history of orders: every version with the time span in which it was valid.

The stored table is a log that only grows. Each load appends the versions that its entries
open, so a night costs one pass over the versions of the orders it touches, and no stored file
is written anew. Where a version ends follows from the next one, and is worked out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import ORDER_ENTRIES
from salesmart.sources.lake import lake_exists

COMPARED = ("user_id", "total", "currency", "payment", "created_at")

#: ``entry_seq`` is that of the entry which opened the version.
VERSIONS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("version", T.IntegerType()), T.StructField("entry_seq", T.LongType())]
    + [ORDER_ENTRIES[c] for c in COMPARED]
    + [T.StructField("valid_from", T.TimestampNTZType())]
)


def new_versions(entries: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The versions that ``entries`` open after the ``stored`` ones.

    An entry opens a version unless it equals the order's entry before it. Copies of an entry
    count once. Entries up to the one that opened the order's last stored version are known.
    """
    entries = entries.dropDuplicates(["entry_seq"]).withColumn("state", F.struct(*COMPARED))
    if stored is None:
        last = F.lit(None).cast(T.StructType([VERSIONS["version"], VERSIONS["entry_seq"], T.StructField("state", entries.schema["state"].dataType)]))
        known = entries.withColumn("last", last)
    else:
        touched = stored.join(entries.select("id").distinct(), "id", "left_semi")
        last = F.struct("version", "entry_seq", F.struct(*COMPARED).alias("state"))
        known = entries.join(touched.groupBy("id").agg(F.max_by(last, "version").alias("last")), "id", "left")
        known = known.where(F.col("last").isNull() | (F.col("entry_seq") > F.col("last.entry_seq")))
    in_order = Window.partitionBy("id").orderBy("entry_seq")
    before = F.coalesce(F.lag("state").over(in_order), F.col("last.state"))
    opened = known.withColumn("opens", (~F.col("state").eqNullSafe(before)).cast("int"))
    version = F.coalesce("last.version", F.lit(0)) + F.sum("opens").over(in_order)
    numbered = opened.withColumn("version", version.cast("int")).where("opens = 1")
    return numbered.withColumnRenamed("landed_at", "valid_from").select(*VERSIONS.names)


def extend_history(entries: DataFrame, path: str) -> None:
    """Append the versions of one or more nights' ``entries`` to the history at ``path``.

    Nights have to be loaded in the order in which they landed. Loading one again adds nothing.
    """
    spark = entries.sparkSession
    stored = spark.read.schema(VERSIONS).parquet(path) if lake_exists(spark, path) else None
    new_versions(entries, stored).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions with ``valid_from``, ``valid_to`` (null for the last) and ``is_current``."""
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    rows = spark.read.schema(VERSIONS).parquet(path).withColumn("valid_to", following)
    return rows.select("id", "version", *COMPARED, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
