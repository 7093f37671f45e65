"""What a dealer does with orders: hand out stock, export documents and forecast demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import literal_of_type, parse_run_date
from salesmart.operators.analytics import distinct_lines_by_order
from salesmart.operators.joins import broadcast_if_bounded
from salesmart.operators.keys import with_prior_sum


def allocate_stock(lines: DataFrame, orders: DataFrame, vehicles: DataFrame, stock: DataFrame) -> DataFrame:
    """Serve order lines from their stock row by rising order id, then line id, until it is empty.

    A line gets what the lines before it have left of the stock, at most what it asks for.
    """
    on_hand = stock.select(F.col("id").alias("inventory_id"), F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).alias("stock"))
    shelves = vehicles.select(F.col("id").alias("product_id"), "inventory_id").join(broadcast_if_bounded(on_hand), "inventory_id")
    asked = lines.where("quantity > 0").dropDuplicates(["id"]).select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity")
    asked = asked.join(orders.select(F.col("id").alias("order_id")).distinct(), "order_id", "left_semi").join(broadcast_if_bounded(shelves), "product_id")
    queued = with_prior_sum(asked, "inventory_id", ["order_id", "line_id"], "quantity", "before")
    filled = F.greatest(F.lit(0), F.least(F.col("quantity").cast("long"), F.col("stock") - F.col("before"))).cast("int")
    return queued.select("line_id", "order_id", "inventory_id", "quantity", filled.alias("filled"), (F.col("quantity") - filled).alias("missing"))


BUYER = ("id", "username", "firstname", "lastname", "email")


def order_documents(entries: DataFrame, lines: DataFrame, vehicles: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One nested document per order, as last entered, with its buyer and its lines by rising id.

    Lines are dealt by order once, before they get the vehicles' labels.
    """
    latest = entries.groupBy("id").agg(F.max_by(F.struct("user_id", "created_at", "total", "currency", "payment"), "entry_seq").alias("e"))
    orders = latest.select(F.col("id").alias("order_id"), "e.*")
    labels = vehicles.select(F.col("id").alias("product_id"), F.col("Make").alias("make"), F.col("Model").alias("model"), F.col("Category").alias("category"))
    line = F.struct(F.col("id").alias("line_id"), "product_id", "make", "model", "category", "quantity", "price")
    named = distinct_lines_by_order(lines.where("order_id is not null")).join(broadcast_if_bounded(labels), "product_id", "left")
    listed = named.groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    buyers = shoppers.select(F.col("id").alias("user_id"), F.struct(*BUYER).alias("buyer"))
    joined = orders.join(buyers, "user_id", "left").join(listed, "order_id", "left")
    none = F.array().cast(listed.schema["lines"].dataType)
    return joined.select("order_id", "created_at", "total", "currency", "payment", "buyer", F.coalesce("lines", none).alias("lines"))


#: Keeps the microseconds that the default format of JSON files cuts off.
EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_documents(documents: DataFrame, path: str) -> None:
    """Write documents as gzipped JSON Lines, null fields included; their field names would fill most of a plain file."""
    documents.write.options(**EXACT_TIMES).option("ignoreNullFields", False).json(path, compression="gzip")


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Documents as exported; a line that isn't one fails the read."""
    return spark.read.schema(schema).options(**EXACT_TIMES).option("mode", "FAILFAST").json(path)


#: After so many quarters, a quarter's sales count half as much. The last one is a plain average.
HALF_LIVES = (2.0, 4.0, 8.0, 1e9)
#: Quarters that were forecast from those before them to choose among the half-lives.
TRIED = 4


def weighted_average(units: Column, until: Column | int, half_life: float) -> Column:
    """The average of the first ``until`` quarters, recent ones counting more, never below 0."""
    weights = F.transform(F.sequence(F.lit(1), F.lit(until)), lambda i: F.pow(F.lit(2.0), (i - F.lit(until)) / half_life))
    total = F.aggregate(F.zip_with(F.slice(units, 1, until), weights, lambda u, w: u * w), F.lit(0.0), lambda a, b: a + b)
    return F.greatest(F.lit(0.0), total / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def forecast_demand(orders: DataFrame, lines: DataFrame, vehicles: DataFrame, first: str | dt.date, quarter: str | dt.date) -> DataFrame:
    """``product_id``, the units expected in the quarter that begins on ``quarter``, and those ``sold`` in it.

    The forecast is an average of the quarters from ``first`` on. How much recent ones count is
    chosen by the error over the last ``TRIED`` quarters before; sales from ``quarter`` on have
    no part in it. An order counts by its earliest time, returns count as negative units.
    """
    first, quarter = parse_run_date(first), parse_run_date(quarter)
    known = (quarter.year - first.year) * 4 + (quarter.month - first.month) // 3
    times = orders.groupBy(F.col("id").alias("order_id")).agg(F.min("created_at").alias("at"))
    times = times.where(F.col("at") >= literal_of_type(first.isoformat(), orders.schema["created_at"].dataType))
    number = ((F.year("at") - first.year) * 4 + F.quarter("at") - (first.month + 2) // 3).alias("q")
    sold = lines.dropDuplicates(["id"]).join(times.select("order_id", number).where(F.col("q") <= known), "order_id")
    sold = sold.groupBy("product_id", "q").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    by_vehicle = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("q", "units"))).alias("m"))
    quarters = F.transform(F.sequence(F.lit(0), F.lit(known)), lambda q: F.coalesce(F.try_element_at("m", q), F.lit(0)))
    series = vehicles.select(F.col("id").alias("product_id")).join(by_vehicle, "product_id", "left").select("product_id", quarters.alias("units")).persist()

    errors = [
        F.sum(sum((F.abs(weighted_average(F.col("units"), q, life) - F.col("units")[q]) for q in range(known - TRIED, known)), F.lit(0.0)))
        for life in HALF_LIVES
    ]
    found = series.agg(*errors).first()
    best = min(zip(found, HALF_LIVES, strict=True))[1] if found[0] is not None else HALF_LIVES[-1]
    return series.select("product_id", weighted_average(F.col("units"), known, best).alias("forecast"), F.col("units")[known].cast("long").alias("sold"))
