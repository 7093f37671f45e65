"""Analytic reports over orders, order lines, vehicles, stock rows and shoppers.

Counting rules shared by these reports:

* ``distinct_orders``: an order row repeated exactly counts once; two rows with the
  same id but different contents (a later correction) both count.
* ``distinct_lines``: order-line rows with equal ids are exact copies, so one row
  per line id is kept; de-duplicating on the id alone is a narrower shuffle key than
  all columns.

Plan shape: per-vehicle or per-shopper figures are summed with partial aggregates
before they meet the catalogue or the shopper table, so a hot vehicle or the fleet
buyer never concentrates raw rows in one task; the vehicle catalogue and stock rows
are broadcast only after a capped count proves them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import month_text
from salesmart.functions.text import payment_method, trim_blanks
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, deal, row_count_at_most
from salesmart.operators.keys import canonical_by_email, with_prior_max

# Vehicle categories given their own column in the monthly pivot, as (column, Category value).
PIVOT_CATEGORIES = (
    ("sedan", "Sedan"),
    ("suv", "SUV"),
    ("hatchback", "Hatchback"),
    ("coupe", "Coupe"),
    ("pickup", "Pickup"),
    ("van", "Van"),
    ("wagon", "Wagon"),
)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with exact repeated rows once; differing versions of an id all stay."""
    return orders.dropDuplicates()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per order-line id (rows sharing an id are exact copies)."""
    return lines.dropDuplicates(["id"])


def distinct_lines_by_order(lines: DataFrame) -> DataFrame:
    """``distinct_lines``, already dealt by order id, so a join on it needs no second shuffle.

    The number of tasks grows with the lines, so that each has about as many to sort and sum.
    """
    return deal(lines, lines.count(), "order_id").dropDuplicates(["id", "order_id"])


def _sum_long(c: str) -> Column:
    return F.sum(c).cast(T.LongType())


def lines_with_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order line with its order's columns repeated; rows count as given."""
    o = orders.select(F.col("id").alias("order_id"), "user_id", "total", "payment", "created_at")
    joined = lines.join(o, "order_id", "inner")
    return joined.select(
        F.col("id").alias("line_id"),
        "order_id",
        "product_id",
        "quantity",
        "price",
        "user_id",
        "total",
        "payment",
        "created_at",
    )


def vehicle_stock(vehicles: DataFrame, stock: DataFrame) -> DataFrame:
    """Each vehicle with the units on hand of its stock row; unmatched vehicles drop."""
    s = broadcast_if_bounded(stock.select(F.col("id").alias("inventory_id"), F.col("quantity").alias("stock_quantity")))
    v = vehicles.select("id", "Make", "Model", "Category", "inventory_id")
    return v.join(s, "inventory_id", "inner").select(
        "id", "Make", "Model", "Category", "inventory_id", "stock_quantity"
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Orders and revenue per unified payment method (trimmed, lower-cased; null its own group)."""
    o = distinct_orders(orders)
    return o.groupBy(payment_method(F.col("payment")).alias("payment")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar day of creation; rows without a creation time drop."""
    o = distinct_orders(orders).filter(F.col("created_at").isNotNull())
    return o.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )


def monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Revenue per month with the change against the calendar month just before.

    The previous month is found by a join on the month one calendar month earlier,
    not by the preceding row, so a month without orders breaks the chain.
    """
    o = distinct_orders(orders).filter(F.col("created_at").isNotNull())
    monthly = o.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month_start")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(T.DoubleType()).alias("revenue")
    )
    prev = monthly.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(prev, "month_start", "left")
    change = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return joined.select(
        month_text(F.col("month_start")).alias("month"), "revenue", "prev_revenue", change.alias("change")
    )


def _lines_per_product(lines: DataFrame) -> DataFrame:
    """Distinct lines summed per product: line count and units (null when all quantities are null)."""
    return (
        distinct_lines(lines)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )


def _with_vehicles(per_product: DataFrame, vehicles: DataFrame, *cols: str) -> DataFrame:
    v = broadcast_if_bounded(vehicles.select(F.col("id").alias("product_id"), *cols))
    return per_product.join(v, "product_id", "inner")


def sales_by_make_category_rollup(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Lines and units per (Make, Category), per Make (Category null) and in total (both null).

    ``level`` is 2, 1 and 0 for those three kinds of row.
    """
    per = _with_vehicles(_lines_per_product(lines), vehicles, "Make", "Category")
    rolled = per.rollup("Make", "Category").agg(
        F.sum("lines").cast(T.LongType()).alias("lines"),
        _sum_long("units").alias("units"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast(T.IntegerType())
    return rolled.select("Make", "Category", level.alias("level"), "lines", "units")


def category_units_by_month(
    orders: DataFrame, lines: DataFrame, vehicles: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Units per order month, one column per listed category (0 when none).

    Lines of other categories still make their month appear. A catalogue of more than
    ``max_rows`` vehicles is too large to broadcast; it meets one row per vehicle and month,
    so the lines of a hot vehicle never gather in one task.
    """
    l = distinct_lines_by_order(lines.filter(F.col("product_id").isNotNull()).select("id", "order_id", "product_id", "quantity"))
    o = (
        distinct_orders(orders)
        .filter(F.col("created_at").isNotNull())
        .select(F.col("id").alias("order_id"), month_text(F.col("created_at")).alias("month"))
    )
    sold = l.join(o, "order_id", "inner").select("product_id", "month", F.col("quantity").alias("units"))
    v = vehicles.select(F.col("id").alias("product_id"), "Category")
    if row_count_at_most(v, max_rows):
        v = F.broadcast(v)
    else:
        sold = sold.groupBy("product_id", "month").agg(F.sum("units").alias("units"))
    joined = sold.join(v, "product_id", "inner")
    sums = [
        F.coalesce(F.sum(F.when(F.col("Category") == value, F.col("units"))), F.lit(0))
        .cast(T.LongType())
        .alias(name)
        for name, value in PIVOT_CATEGORIES
    ]
    return joined.groupBy("month").agg(*sums)


def top_vehicles_by_units(lines: DataFrame, vehicles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vehicles with most units ordered (ties by id), ranked 1..n."""
    per = _with_vehicles(_lines_per_product(lines), vehicles, "Make", "Model").filter(F.col("units").isNotNull())
    order = [F.desc("units"), F.asc("product_id")]
    top = per.orderBy(*order).limit(n)
    # At most ``n`` rows reach this numbering window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
        "product_id",
        "Make",
        "Model",
        F.col("units").cast(T.LongType()).alias("units"),
    )


def _orders_per_shopper(orders: DataFrame) -> DataFrame:
    return (
        distinct_orders(orders)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").alias("spend"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )


def top_shoppers_by_spend(orders: DataFrame, shoppers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` registered shoppers with the highest summed order totals (ties by id)."""
    per = _orders_per_shopper(orders).filter(F.col("spend").isNotNull())
    s = shoppers.select(F.col("id").alias("user_id"), "username")
    ranked = per.join(s, "user_id", "inner")
    order = [F.desc("spend"), F.asc("user_id")]
    top = ranked.orderBy(*order).limit(n)
    # At most ``n`` rows reach this numbering window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
        "user_id",
        "username",
        "orders",
        "spend",
    )


def shopper_order_summary(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per registered shopper: orders (0 if none), spend, first and last order time."""
    per = _orders_per_shopper(orders)
    s = shoppers.select(F.col("id").alias("user_id"))
    joined = s.join(per, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast(T.LongType()).alias("orders"),
        "spend",
        "first_order_at",
        "last_order_at",
    )


def shopper_cohort_revenue(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per (sign-up month, order month).

    Orders are summed per buyer and month before they meet the sign-ups, so a buyer with a
    large share of all orders joins as a few rows.
    """
    o = distinct_orders(orders).filter(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    s = shoppers.select(F.col("id").alias("user_id"), month_text(F.col("created_at")).alias("cohort"))
    monthly = o.groupBy("user_id", month_text(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )
    return monthly.join(s, "user_id", "inner").groupBy("cohort", "month").agg(
        F.countDistinct("user_id").alias("buyers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def unsold_vehicles(vehicles: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue vehicles that no order line names."""
    sold = lines.select(F.col("product_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return vehicles.select("id", "Make", "Model", "Category").join(sold, "id", "left_anti")


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order ids that no order line names."""
    with_lines = lines.select(F.col("order_id").alias("id")).distinct()
    return orders.select("id").distinct().join(with_lines, "id", "left_anti")


def stock_row_pressure(lines: DataFrame, vehicles: DataFrame, stock: DataFrame) -> DataFrame:
    """Per stock row reached by ordered vehicles: vehicles, units ordered, units on hand, remaining."""
    per = _with_vehicles(_lines_per_product(lines), vehicles, "inventory_id")
    s = broadcast_if_bounded(stock.select(F.col("id").alias("inventory_id"), "quantity"))
    joined = per.join(s, "inventory_id", "inner")
    agg = joined.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("vehicles"),
        _sum_long("units").alias("units"),
        F.first("quantity").alias("quantity"),
    )
    return agg.select(
        "inventory_id",
        "vehicles",
        "units",
        "quantity",
        (F.col("quantity").cast(T.LongType()) - F.col("units")).alias("remaining"),
    )


def first_address_country(addresses: DataFrame) -> DataFrame:
    """Per shopper: the country of their address row with the smallest id, trimmed and upper-cased."""
    return (
        addresses.filter(F.col("user_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("user_id")
        .agg(F.min_by(F.upper(trim_blanks(F.col("country"))), F.col("id")).alias("country"))
    )


def country_revenue(orders: DataFrame, shoppers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per shopper country (by first-listed address; null included)."""
    per_user = (
        distinct_orders(orders)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    )
    known = per_user.join(shoppers.select(F.col("id").alias("user_id")), "user_id", "inner")
    placed = known.join(first_address_country(addresses), "user_id", "left")
    return placed.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("orders").cast(T.LongType()).alias("orders"),
        F.sum("revenue").cast(T.DecimalType(20, 2)).alias("revenue"),
    )


def model_year_sales(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles with lines and units ordered per model year (null years form one group)."""
    per = _with_vehicles(_lines_per_product(lines), vehicles, "Year")
    return per.groupBy(F.col("Year").alias("model_year")).agg(
        F.count(F.lit(1)).alias("vehicles"), _sum_long("units").alias("units")
    )


def order_size_histogram(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many distinct orders have each number of distinct lines, including none."""
    per_order = (
        lines.select("order_id", "id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumnRenamed("order_id", "id")
    )
    ids = orders.select("id").distinct()
    sized = ids.join(per_order, "id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("lines_per_order")
    )
    return sized.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def running_units_by_vehicle(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per vehicle and order day: units that day and the running total up to that day.

    The window runs over per-day sums, so a vehicle's partition holds at most one row
    per calendar day however many lines it has.
    """
    l = distinct_lines_by_order(lines.filter(F.col("product_id").isNotNull()).select("id", "order_id", "product_id", "quantity"))
    o = (
        distinct_orders(orders)
        .filter(F.col("created_at").isNotNull())
        .select(F.col("id").alias("order_id"), F.to_date("created_at").alias("order_date"))
    )
    daily = (
        l.join(o, "order_id", "inner")
        .groupBy("product_id", "order_date")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast(T.LongType()).alias("units"))
    )
    w = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("product_id", "order_date", "units", F.sum("units").over(w).alias("running_units"))


def backdated_orders(orders: DataFrame) -> DataFrame:
    """Orders entered after an order with a later creation time.

    Order ids rise with entry time, so an order whose creation time lies before the
    latest creation time among all smaller ids was entered late (back-dated); it changes
    cumulative reports already produced for the days in between. ``entered_after`` is
    that latest earlier-entered creation time and ``days_back`` the calendar days between.
    """
    o = orders.select("id", "created_at").filter(F.col("created_at").isNotNull()).distinct()
    marked = with_prior_max(o, "id", "created_at", "entered_after")
    late = marked.filter(F.col("created_at") < F.col("entered_after"))
    return late.select(
        "id",
        "created_at",
        "entered_after",
        F.datediff(F.to_date("entered_after"), F.to_date("created_at")).cast(T.IntegerType()).alias("days_back"),
    )


def shopper_lifetime_value(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per canonical shopper (accounts merged by email key): accounts, orders, spend, first and
    last order time and months with an order.

    Orders count as in the other shopper reports (exact repeats once, versions all count,
    null or unknown buyers dropped). Orders are summed per account first, so the fleet
    buyer's orders collapse before they meet the account mapping.
    """
    mapping = canonical_by_email(shoppers).select(F.col("id").alias("user_id"), "canonical_id")
    accounts = mapping.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("accounts"))
    per_month = (
        distinct_orders(orders)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id", month_text(F.col("created_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").alias("spend"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    joined = per_month.join(mapping, "user_id", "inner")
    per_shopper = joined.groupBy("canonical_id").agg(
        F.sum("orders").cast(T.LongType()).alias("orders"),
        F.sum("spend").cast(T.DecimalType(20, 2)).alias("spend"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.countDistinct("month").alias("active_months"),
    )
    return per_shopper.join(accounts, "canonical_id", "inner").select(
        "canonical_id", "accounts", "orders", "spend", "first_order_at", "last_order_at", "active_months"
    )
