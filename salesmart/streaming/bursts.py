"""Buyers who place several orders in quick succession, from the order stream.

All orders of a buyer on one calendar day belong to one burst, as they are less than a day
apart. So the stream only keeps, per buyer, order and day, the first and last time, in a keyed
table; late orders update it like any other. Bursts are runs of a buyer's days, worked out from
that table: no buyer's orders ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["user_id", "id", "day"]
#: The longest pause within a burst.
PAUSE = "INTERVAL 24 HOURS"


def buyer_days(orders: DataFrame) -> DataFrame:
    """``first_at`` and ``last_at`` per buyer, order and day; rows without a buyer or a time are ignored."""
    known = orders.where("user_id is not null and created_at is not null and id is not null")
    return known.groupBy("user_id", "id", F.to_date("created_at").alias("day")).agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


def bursts(days: DataFrame) -> DataFrame:
    """Runs of a buyer's orders with pauses of at most ``PAUSE`` that have two different orders or more."""
    in_order = Window.partitionBy("user_id").orderBy("day")
    daily = days.groupBy("user_id", "day").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    begins = F.coalesce(F.col("first_at") > F.lag("last_at").over(in_order) + F.expr(PAUSE), F.lit(True))
    numbered = daily.withColumn("begins", begins.cast("int")).select("user_id", "day", F.sum("begins").over(in_order).alias("burst"))
    found = days.join(numbered, ["user_id", "day"]).groupBy("user_id", "burst").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.count_distinct("id").alias("orders")
    )
    return found.where("orders > 1").drop("burst")
