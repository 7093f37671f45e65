"""Repeatable synthetic source tables of any size.

Every value is derived from ``xxhash64(seed, column, id)``, so a table depends only on
its size, seed and parameters, never on how Spark splits the work, and ids run from 1
to n. Tables use the source schemas, so generated data runs through every job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import CAR_ORDERS, ORDER_LINES, SHOPPER_ADDRESSES, SHOPPERS, STOCK_LEVELS, VEHICLES

# Small vocabularies for the generated text columns.
PAYMENTS = ("credit", "debit", "cash")
MAKES = ("Acme", "Bolt", "Corsa", "Dyna", "Elan", "Fjord", "Gale")
MODELS = ("Swift", "Haul", "Tiny", "Ridge", "Metro", "Coast", "Spark", "Vista")
CATEGORIES = ("Sedan", "SUV", "Hatchback", "Coupe", "Pickup")
FIRST_NAMES = ("Ana", "Ben", "Chloé", "Dev", "Eun", "Femi", "Gert", "Hana")
LAST_NAMES = ("Alves", "Brandt", "Chen", "D'Souza", "Eriksen", "Fofana", "García", "Hill")
CITIES = ("Lyon", "Porto", "Graz", "Turku", "Gent", "Cork", "Brno", "Split")
COUNTRIES = ("France", "Portugal", "Austria", "Finland", "Belgium", "Ireland", "Czechia", "Croatia")
STREETS = ("Main St", "High St", "Station Rd", "Mill Lane", "Church St", "Park Ave")


def _h(seed: int, column: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(column), F.col("id"))


def uniform_int(seed: int, column: str, lo: int, hi: int) -> Column:
    """An integer in ``[lo, hi]`` fixed by (seed, column, id)."""
    return (F.lit(lo) + F.pmod(_h(seed, column), F.lit(hi - lo + 1))).cast(T.LongType())


def pick(seed: int, column: str, values) -> Column:
    """One of ``values`` fixed by (seed, column, id)."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (uniform_int(seed, column, 1, len(values))).cast("int"))


def cents(seed: int, column: str, lo: int, hi: int) -> Column:
    """A money amount between ``lo`` and ``hi`` (whole units) with two decimals."""
    return (uniform_int(seed, column, lo * 100, hi * 100) / F.lit(100)).cast(T.DecimalType(10, 2))


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").cast(T.LongType()).alias("id"))


def _day_before(as_of: dt.date, seed: int, column: str, max_days: int) -> Column:
    return F.date_sub(F.lit(as_of), uniform_int(seed, column, 0, max_days).cast("int"))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _hot(seed: int, column: str, share: float, hot_value: int, other: Column) -> Column:
    """``hot_value`` for a ``share`` of the ids (fixed by seed and id), ``other`` for the rest."""
    if share <= 0:
        return other
    cut = int(round(share * 1_000_000))
    return F.when(uniform_int(seed, f"{column}_hot", 0, 999_999) < F.lit(cut), F.lit(hot_value).cast(T.LongType())).otherwise(other)


def generate_orders(
    spark: SparkSession,
    n: int,
    n_users: int,
    seed: int = 1,
    as_of: dt.date = dt.date(2023, 12, 31),
    hot_user_share: float = 0.0,
) -> DataFrame:
    """Orders: user 1..n_users, total 10,000-100,000, three payment kinds, a time this century.

    ``hot_user_share`` of the orders go to user 1 (a fleet buyer), to exercise skew.
    """
    start = dt.date(2000, 1, 1)
    span = (as_of - start).days
    seconds = uniform_int(seed, "created_at_s", 0, 86_399)
    created = F.timestamp_seconds(
        F.unix_timestamp(F.date_sub(F.lit(as_of), uniform_int(seed, "created_at", 0, span).cast("int"))) + seconds
    )
    df = _ids(spark, n).select(
        "id",
        _hot(seed, "user_id", hot_user_share, 1, uniform_int(seed, "user_id", 1, n_users)).alias("user_id"),
        cents(seed, "total", 10_000, 100_000).alias("total"),
        pick(seed, "payment", PAYMENTS).alias("payment"),
        F.to_timestamp_ntz(F.date_format(created, "yyyy-MM-dd HH:mm:ss")).alias("created_at"),
    )
    return _conform(df, CAR_ORDERS)


def generate_order_lines(
    spark: SparkSession, n: int, n_orders: int, n_products: int, seed: int = 2, hot_product_share: float = 0.0
) -> DataFrame:
    """Order lines: order 1..n_orders, vehicle 1..n_products, quantity 1-10, price 10,000-100,000.

    ``hot_product_share`` of the lines name vehicle 1, to exercise skew.
    """
    df = _ids(spark, n).select(
        "id",
        uniform_int(seed, "order_id", 1, n_orders).alias("order_id"),
        _hot(seed, "product_id", hot_product_share, 1, uniform_int(seed, "product_id", 1, n_products)).alias("product_id"),
        uniform_int(seed, "quantity", 1, 10).alias("quantity"),
        cents(seed, "price", 10_000, 100_000).alias("price"),
    )
    return _conform(df, ORDER_LINES)


def generate_vehicles(spark: SparkSession, n: int, n_inventories: int, seed: int = 3, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Vehicles: model year 2000-2023, make, model, category, price, a two-line description, stock row."""
    make, model = pick(seed, "Make", MAKES), pick(seed, "Model", MODELS)
    category = pick(seed, "Category", CATEGORIES)
    df = _ids(spark, n).select(
        "id",
        uniform_int(seed, "Year", 2000, 2023).alias("Year"),
        make.alias("Make"),
        model.alias("Model"),
        category.alias("Category"),
        cents(seed, "price", 5_000, 999_999).alias("price"),
        F.concat(make, F.lit(" "), model, F.lit(", a "), F.lower(category), F.lit("\n\"as new\""), F.lit("\r\nserviced")).alias(
            "description"
        ),
        _day_before(as_of, seed, "created_at", 8_000).alias("created_at"),
        uniform_int(seed, "inventory_id", 1, n_inventories).alias("inventory_id"),
    )
    return _conform(df, VEHICLES)


def generate_stock_levels(spark: SparkSession, n: int, seed: int = 4, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Stock rows: units on hand 1-10 and a date."""
    df = _ids(spark, n).select(
        "id",
        uniform_int(seed, "quantity", 1, 10).alias("quantity"),
        _day_before(as_of, seed, "created_at", 8_000).alias("created_at"),
    )
    return _conform(df, STOCK_LEVELS)


def generate_shoppers(spark: SparkSession, n: int, seed: int = 5, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Shoppers: user name, names, an email made unique by the id, sign-up time in the year before ``as_of``."""
    first, last = pick(seed, "firstname", FIRST_NAMES), pick(seed, "lastname", LAST_NAMES)
    user = F.concat(F.lower(F.regexp_replace(first, "[^A-Za-z]", "")), F.col("id").cast("string"))
    created = F.timestamp_seconds(
        F.unix_timestamp(F.lit(as_of)) - uniform_int(seed, "created_at", 0, 365 * 86_400)
    )
    df = _ids(spark, n).select(
        "id",
        user.alias("username"),
        first.alias("firstname"),
        last.alias("lastname"),
        F.concat(user, F.lit("@example.com")).alias("email"),
        F.to_timestamp_ntz(F.date_format(created, "yyyy-MM-dd HH:mm:ss")).alias("created_at"),
    )
    return _conform(df, SHOPPERS)


def generate_shopper_addresses(spark: SparkSession, n: int, n_users: int, seed: int = 6) -> DataFrame:
    """Addresses: shopper 1..n_users (with repeats), a two-line address, city, zero-padded postcode, country."""
    df = _ids(spark, n).select(
        "id",
        uniform_int(seed, "user_id", 1, n_users).alias("user_id"),
        F.concat(
            uniform_int(seed, "number", 1, 999).cast("string"), F.lit(" "), pick(seed, "street", STREETS),
            F.lit("\n"), F.lit("Floor "), uniform_int(seed, "floor", 0, 9).cast("string"),
        ).alias("address"),
        pick(seed, "city", CITIES).alias("city"),
        F.lpad(uniform_int(seed, "postcode", 1, 99_999).cast("string"), 5, "0").alias("postcode"),
        pick(seed, "country", COUNTRIES).alias("country"),
    )
    return _conform(df, SHOPPER_ADDRESSES)


def generate_sales_tables(
    spark: SparkSession,
    orders: int,
    lines_per_order: int = 4,
    seed: int = 7,
    n_products: int | None = None,
    hot_share: float = 0.0,
) -> dict[str, DataFrame]:
    """A consistent set of the six sales tables sized by the number of orders.

    ``hot_share`` sends that share of all lines to vehicle 1 and of all orders to user 1.
    """
    n_users = max(1, orders // 10)
    n_products = n_products or max(1, orders // 20)
    n_stock = max(1, n_products * 2 // 3)
    return {
        "car_orders": generate_orders(spark, orders, n_users, seed, hot_user_share=hot_share),
        "order_lines": generate_order_lines(
            spark, orders * lines_per_order, orders, n_products, seed + 1, hot_product_share=hot_share
        ),
        "vehicles": generate_vehicles(spark, n_products, n_stock, seed + 2),
        "stock_levels": generate_stock_levels(spark, n_stock, seed + 3),
        "shoppers": generate_shoppers(spark, n_users, seed + 4),
        "shopper_addresses": generate_shopper_addresses(spark, n_users * 3 // 2, n_users, seed + 5),
    }


def write_sales_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write generated tables as ``<folder>/<table>.parquet``, the layout the jobs read."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")
