"""Which vehicles are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_bounded, deal

#: Orders of more vehicles are compared in blocks of about so many, each a task's work of its own.
BLOCK_VEHICLES = 500
#: So many pairs are as much work for a task as a row of a table, since they are only counted.
PAIRS_PER_ROW = 6
#: Orders of up to so many vehicles make no more pairs than that for each of their rows.
SMALL_ORDER = 2 * PAIRS_PER_ROW + 1


def order_contents(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distinct ``order_id`` and ``vehicle`` of the lines that name a listed vehicle, dealt by order."""
    known = broadcast_if_bounded(vehicles.select(F.col("id").alias("vehicle")))
    contents = lines.where("order_id is not null").select("order_id", F.col("product_id").alias("vehicle"))
    return deal(contents.join(known, "vehicle", "left_semi"), lines.count(), "order_id").distinct()


def pair_counts(contents: DataFrame) -> DataFrame:
    """``vehicle``, ``partner`` and in how many orders both are (``together``), smaller vehicle first.

    Orders of few vehicles, as most are, are paired where they lie; only larger ones are dealt
    again. Pairs are counted where they arise, before the counts are shuffled.
    """
    order = Window.partitionBy("order_id").orderBy("vehicle")  # as in pairs_in_place, so that vehicles are sorted once
    size = F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    small = F.col("size") <= SMALL_ORDER
    sized = contents.withColumn("size", size)
    found = pairs_in_place(sized.where(small)).union(pairs_in_blocks(sized.where(~small)))
    return found.groupBy("vehicle", "partner").agg(F.count(F.lit(1)).alias("together"))


def pairs_in_place(orders: DataFrame) -> DataFrame:
    """Each two vehicles of an order, smaller first, without dealing the orders again."""
    following = Window.partitionBy("order_id").orderBy("vehicle").rowsBetween(1, Window.unboundedFollowing)
    return orders.select("vehicle", F.collect_list("vehicle").over(following).alias("larger")).select("vehicle", F.explode("larger").alias("partner"))


def pairs_in_blocks(orders: DataFrame) -> DataFrame:
    """Each two vehicles of an order, smaller first, for orders of many vehicles with their ``size``.

    Each two blocks of an order's vehicles meet separately, as does each block with itself. So the
    order's pairs are spread over tasks, whose number grows with that of all pairs.
    """
    pairs = orders.agg(F.sum((F.col("size") - 1) / 2)).first()[0] or 0
    blocks = F.ceil(F.col("size") / BLOCK_VEHICLES).cast("int")
    own = F.pmod(F.xxhash64("vehicle"), blocks).cast("int")
    met = orders.select("order_id", "vehicle", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    met = met.select("order_id", "vehicle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("other") - F.col("own")).alias("ahead"))
    met = deal(met, pairs / PAIRS_PER_ROW, "order_id", "low", "high", merge=False)
    # Both sides are dealt alike, so that Spark shuffles them once. Two vehicles of one block meet only where it meets itself.
    pair = met.alias("a").join(met.alias("b"), ["order_id", "low", "high"]).where("a.vehicle < b.vehicle and a.ahead + b.ahead = 0")
    return pair.select("a.vehicle", F.col("b.vehicle").alias("partner"))


def also_bought(lines: DataFrame, vehicles: DataFrame, top: int = 5) -> DataFrame:
    """Per vehicle, the ``top`` others most often in the same order, ties by smaller id."""
    contents = order_contents(lines, vehicles)
    orders = contents.groupBy("vehicle").agg(F.count(F.lit(1)).alias("orders"))
    both = F.array(F.struct("vehicle", "partner"), F.struct(F.col("partner").alias("vehicle"), F.col("vehicle").alias("partner")))
    pairs = pair_counts(contents).select("together", F.inline(both))
    best = Window.partitionBy("vehicle").orderBy(F.desc("together"), "partner")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(orders, "vehicle").select(
        F.col("vehicle").alias("vehicle_id"), "rank", F.col("partner").alias("partner_id"),
        F.col("together").alias("orders_together"), (F.col("together") / F.col("orders")).alias("share"),
    )
