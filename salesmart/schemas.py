"""Declared schemas of the source tables and of the tables the jobs produce.

Every source is read with its declared schema, never with inference, so ids stay
64-bit, postcodes and partition values stay text, and money stays DECIMAL(10,2).
Creation times carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

CAR_ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total", MONEY),
        T.StructField("payment", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
    ]
)

VEHICLES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("inventory_id", T.LongType()),
    ]
)

STOCK_LEVELS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("created_at", T.DateType()),
    ]
)

SHOPPERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SHOPPER_ADDRESSES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

FX_PAIRS = T.StructType(
    [
        T.StructField("base", T.StringType()),
        T.StructField("with_pairs", T.StringType()),
    ]
)

FX_PAYLOADS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("base", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RATE_MAP = T.MapType(T.StringType(), T.DoubleType())

RATE_RECORDS = T.StructType(
    [
        T.StructField("base", T.StringType()),
        T.StructField("rates", RATE_MAP),
        T.StructField("last_update", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

ORDER_ENTRIES = T.StructType(
    [
        T.StructField("entry_seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("payment", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SOURCE_TABLES: dict[str, T.StructType] = {
    "car_orders": CAR_ORDERS,
    "order_lines": ORDER_LINES,
    "vehicles": VEHICLES,
    "stock_levels": STOCK_LEVELS,
    "shoppers": SHOPPERS,
    "shopper_addresses": SHOPPER_ADDRESSES,
    "fx_pairs": FX_PAIRS,
    "fx_payloads": FX_PAYLOADS,
    "rate_records": RATE_RECORDS,
    "order_entries": ORDER_ENTRIES,
}

# The six quote currencies of the daily rate table, in the table's column order.
RATE_CURRENCIES = ("EUR", "USD", "NZD", "GBP", "JPY", "CAD")

RATE_TABLE = T.StructType(
    [T.StructField("base", T.StringType()), T.StructField("last_update", T.DateType())]
    + [T.StructField(c.lower(), T.DoubleType()) for c in RATE_CURRENCIES]
)

REPORT = T.StructType(
    [
        T.StructField("Make", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Sales", T.LongType()),
        T.StructField("Revenue", MONEY_SUM),
        T.StructField("LeftOver", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

PARTITION_COLUMNS = ("year", "month", "day")
