"""Join helpers.

Broadcasting is only safe for a side whose size is bounded. ``broadcast_if_bounded``
proves the bound at run time with a count and otherwise leaves the join to
Spark's sort-merge join, which AQE may still turn into a broadcast once real sizes are
known. It is meant for sides that are small by design (the vehicle catalogue, stock rows, the pair
configuration, calendars); sides that grow with the data are left to AQE instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are broadcast (a projected catalogue of that size is
# tens of MB); above it the join shuffles.
DEFAULT_BROADCAST_ROWS = 1_000_000

#: Rows that one task sorts or sums before a table is dealt to more tasks.
TASK_ROWS = 500_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def deal(df: DataFrame, rows: float, *keys: str, merge: bool = True) -> DataFrame:
    """``df``, whose work is that of ``rows`` rows, repartitioned by ``keys`` so that a task's share stays bounded.

    A small table is left to the session's number of partitions, which Spark may merge. A larger
    one gets a fixed number that grows with it, since merged partitions would hold too much. So
    does a small one without ``merge``, for rows that make more work than their bytes show.
    """
    tasks = math.ceil(rows / TASK_ROWS)
    if merge and tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner one-to-many join of orders (``id``) to their lines (``order_id``).

    The order columns are repeated on every line; unmatched and null keys vanish.
    Both sides are large, so this is a shuffle join on the order id; AQE splits an
    order id that holds an outsized share of the lines.
    """
    o = orders.withColumnRenamed("id", "order_id")
    return lines.join(o, "order_id", "inner")


def join_products(lines: DataFrame, vehicles: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner many-to-one join of lines (``product_id``) to the vehicle catalogue (``id``)."""
    v = broadcast_if_bounded(vehicles.withColumnRenamed("id", "product_id"), max_rows)
    return lines.join(v, "product_id", "inner")


def join_inventory(products: DataFrame, stock: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner many-to-one join of vehicles (``inventory_id``) to stock rows; brings ``inv_quantity``."""
    s = broadcast_if_bounded(
        stock.select(F.col("id").alias("inventory_id"), F.col("quantity").alias("inv_quantity")), max_rows
    )
    return products.join(s, "inventory_id", "inner")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy per-row work when the scan is too narrow.

    A source landed as a few large files is scanned by a few tasks; a round-robin
    repartition then lets every core share expensive per-row work such as parsing JSON
    bodies. Sources with enough partitions, and streams, are returned unchanged.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
