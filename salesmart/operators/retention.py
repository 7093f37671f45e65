"""Data retention: erase the personal data of shoppers who stopped buying from every stored snapshot.

An erased shopper keeps its row, id and sign-up time, so orders stay countable; its names and
email become null and its addresses are deleted. ``erased`` is stored beside the data, which
tells erased shoppers from those who never gave a name, and is missing in older files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import literal_of_type
from salesmart.schemas import PARTITION_COLUMNS, SHOPPER_ADDRESSES, SHOPPERS
from salesmart.sources.lake import lake_schema
from salesmart.sources.upkeep import partition_counts, replace_partitions, restore_partitions, in_partitions

PERSONAL = ("username", "firstname", "lastname", "email")
STORED_SHOPPERS = T.StructType([*SHOPPERS.fields, T.StructField("erased", T.BooleanType())])


def dormant_shoppers(shoppers: DataFrame, orders: DataFrame, since: str) -> DataFrame:
    """Ids of shoppers who signed up before ``since`` and have no order from then on.

    An order without a date counts as recent.
    """
    start = literal_of_type(since, orders.schema["created_at"].dataType)
    recent = orders.where(F.col("created_at").isNull() | (F.col("created_at") >= start)).select(F.col("user_id").alias("id"))
    return shoppers.where(F.col("created_at") < start).select("id").distinct().join(recent.distinct(), "id", "left_anti")


def erase_shoppers(spark: SparkSession, shoppers_path: str, addresses_path: str, dormant: DataFrame) -> int:
    """Erase the ``dormant`` shoppers (``id``) from all snapshots of both tables.

    Only snapshots that still hold data of theirs are written anew; returns their number, so a
    second run returns 0. ``dormant`` must not depend on the files of the two tables.
    """
    by, changed = list(PARTITION_COLUMNS), 0
    schema = lake_schema(STORED_SHOPPERS)
    restore_partitions(spark, shoppers_path, schema, by)
    stored = spark.read.schema(schema).parquet(shoppers_path)
    named = F.coalesce(*(F.col(c) for c in PERSONAL)).isNotNull() | ~F.coalesce("erased", F.lit(False))
    due = [tuple(r) for r in stored.where(named).join(dormant, "id", "left_semi").select(*by).distinct().collect()]
    if due:
        own = stored.where(in_partitions(due, by))
        marked = own.join(dormant.withColumn("gone", F.lit(True)), "id", "left")
        gone = F.coalesce("gone", F.lit(False))
        kept = {c: F.when(~gone, F.col(c)) for c in PERSONAL}
        erased = marked.withColumns(kept | {"erased": gone | F.coalesce("erased", F.lit(False))})
        replace_partitions(erased, shoppers_path, schema, by, partition_counts(own, by))
        changed += len(due)

    schema = lake_schema(SHOPPER_ADDRESSES)
    restore_partitions(spark, addresses_path, schema, by)
    stored = spark.read.schema(schema).parquet(addresses_path)
    theirs = dormant.select(F.col("id").alias("user_id"))
    due = partition_counts(stored.join(theirs, "user_id", "left_semi"), by)
    if due:
        own = stored.where(in_partitions(list(due), by))
        expected = {p: n - due[p] for p, n in partition_counts(own, by).items()}
        replace_partitions(own.join(theirs, "user_id", "left_anti"), addresses_path, schema, by, expected)
        changed += len(due)
    return changed


def shoppers_with_addresses(shoppers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Stored shoppers with the number of their stored addresses, exact copies counted once."""
    counted = addresses.distinct().groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("addresses"))
    joined = shoppers.join(counted, "id", "left")
    return joined.select(*SHOPPERS.names, F.coalesce("erased", F.lit(False)).alias("erased"), F.coalesce("addresses", F.lit(0)).alias("addresses"))
