"""Approximate aggregates with stated error bounds, built on mergeable sketches.

* Distinct counts use Theta sketches: partial sketches are built per task and merged
  after the shuffle, so a group's state is bounded by the sketch size however many
  rows it holds. A Theta sketch with ``2**lg`` nominal entries is exact while a group
  has fewer distinct values than that, and beyond it has a relative standard error of
  about ``1 / sqrt(2**lg)``.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary) with a rank
  accuracy of ``1 / accuracy``.
* Heavy hitters are counted exactly: a partial per-vehicle count before the shuffle
  already bounds the shuffle by the number of distinct vehicles per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import email_key

# 2**14 entries: exact up to 16,384 distinct values, about 0.8% relative standard error beyond,
# so a 5% bound is over six standard errors away even across many thousands of groups.
DISTINCT_LG_ENTRIES = 14
# 2**16 entries for a single global count: about 0.4% relative standard error.
GLOBAL_DISTINCT_LG_ENTRIES = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_entries: int = DISTINCT_LG_ENTRIES):
    """An aggregate estimating the number of distinct non-null values of ``column`` as DOUBLE."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries)).cast(T.DoubleType())


def daily_active_buyers(orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers per order day."""
    o = orders.filter(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    return o.groupBy(F.to_date("created_at").alias("order_date")).agg(approx_distinct("user_id").alias("buyers"))


def distinct_buyers_per_vehicle(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimated distinct shoppers who ordered each vehicle (lines joined to their orders)."""
    o = orders.filter(F.col("user_id").isNotNull()).select(F.col("id").alias("order_id"), "user_id")
    l = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return l.join(o, "order_id", "inner").groupBy("product_id").agg(approx_distinct("user_id").alias("buyers"))


def distinct_emails(shoppers: DataFrame) -> DataFrame:
    """Estimated number of distinct email keys (trimmed, lower-cased; nulls skipped)."""
    keyed = shoppers.select(email_key(F.col("email")).alias("email_key"))
    return keyed.agg(approx_distinct("email_key", GLOBAL_DISTINCT_LG_ENTRIES).alias("distinct_emails"))


def order_total_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per unified payment method."""
    from salesmart.functions.text import payment_method

    o = orders.filter(F.col("total").isNotNull())
    q = F.percentile_approx(F.col("total").cast(T.DoubleType()), [0.5, 0.9, 0.99], accuracy)
    agg = o.groupBy(payment_method(F.col("payment")).alias("payment")).agg(q.alias("q"))
    return agg.select(
        "payment",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def top_vehicle_shares(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Vehicles holding at least ``min_share`` of all order lines (null product ids ignored)."""
    counts = lines.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    shares = counts.select("product_id", (F.col("n") / total).cast(T.DoubleType()).alias("share"))
    return shares.filter(F.col("share") >= F.lit(min_share))
