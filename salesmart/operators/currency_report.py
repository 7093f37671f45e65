"""The cumulative sales report in one currency, and the check of daily rates against each other."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import literal_of_type, parse_run_date
from salesmart.functions.rates import currency_code
from salesmart.operators.forex import daily_long
from salesmart.operators.joins import broadcast_if_bounded, join_inventory, join_order_lines, join_products
from salesmart.operators.sales import filter_as_of, left_over, stamp_partition
from salesmart.schemas import RATE_CURRENCIES


def rates_by_day(daily: DataFrame, base: str, until: str | dt.date) -> DataFrame:
    """``day``, ``currency`` and the latest positive ``rate`` of ``base`` dated on or before each day.

    One row per calendar day and currency from its first rate to ``until``: the size is bounded
    by the calendar, and an as-of lookup of any currency is a plain join.
    """
    last = literal_of_type(parse_run_date(until).isoformat(), daily.schema["last_update"].dataType)
    rates = daily_long(daily.where(F.col("base") == base)).where((F.col("rate") > 0) & (F.col("last_update") <= last))
    following = F.lead("last_update").over(Window.partitionBy("currency").orderBy("last_update"))
    spans = rates.select("currency", "rate", "last_update", F.coalesce(F.date_sub(following, 1), last).alias("until"))
    return spans.select("currency", "rate", F.explode(F.sequence("last_update", "until")).alias("day"))


def revenue_in_currency(
    entries: DataFrame, lines: DataFrame, vehicles: DataFrame, stock: DataFrame, daily: DataFrame, run_date: str | dt.date, base: str = "EUR"
) -> DataFrame:
    """The cumulative report of ``run_date`` with order totals in ``base``, at the rate of the order's day.

    An order counts by its last entry. ``Unconverted`` is the number of lines whose order has a
    total in a currency that is missing, unknown or without a rate by then.
    """
    amount = f"Revenue{base.title()}"
    latest = entries.groupBy("id").agg(F.max_by(F.struct("total", "currency", "created_at"), "entry_seq").alias("e")).select("id", "e.*")
    orders = filter_as_of(latest, "created_at", run_date)
    orders = orders.select("id", F.col("total").cast("double").alias("total"), currency_code(F.col("currency")).alias("currency"), F.to_date("created_at").alias("day"))
    orders = orders.join(broadcast_if_bounded(rates_by_day(daily, base, run_date)), ["day", "currency"], "left")
    converted = F.when(F.col("currency") == base, F.col("total")).otherwise(F.col("total") / F.col("rate"))
    orders = orders.select("id", converted.alias("converted"), (F.col("total").isNotNull() & converted.isNull()).alias("unconverted"))

    sold = join_order_lines(orders, lines.select("order_id", "product_id", "quantity")).groupBy("product_id").agg(
        F.sum("quantity").alias("Sales"), F.sum("converted").alias(amount), F.count_if("unconverted").alias("Unconverted")
    )
    labelled = join_inventory(join_products(sold, vehicles.select("id", "Make", "Model", "Category", "inventory_id")), stock)
    left = left_over(F.col("inv_quantity"), F.col("Sales")).alias("LeftOver")
    return stamp_partition(labelled.select("Make", "Model", "Category", "Sales", amount, left, "Unconverted"), run_date)


def cross_rates(daily: DataFrame) -> DataFrame:
    """Each daily rate beside the detour through a third currency of the same day.

    A day has one row per base at most, so its rates are gathered in one map and combined there.
    """
    own = F.create_map(*(x for c in RATE_CURRENCIES for x in (F.lit(c), F.col(c.lower()))))
    by_day = daily.where(F.col("base").isin(*RATE_CURRENCIES)).groupBy("last_update").agg(F.map_from_entries(F.collect_list(F.struct("base", own))).alias("rates"))
    routes = [F.struct(*(F.lit(c).alias(name) for c, name in zip(three, ("base", "via", "quote"), strict=True))) for three in permutations(RATE_CURRENCIES, 3)]

    def rate(of: str, to: str):
        found = F.try_element_at(F.try_element_at("rates", F.col(of)), F.col(to))
        return F.when(found > 0, found)

    rows = by_day.select("last_update", "rates", F.inline(F.array(*routes)))
    rows = rows.select("last_update", "base", "via", "quote", rate("base", "quote").alias("direct"), (rate("base", "via") * rate("via", "quote")).alias("detour"))
    return rows.where("direct is not null and detour is not null").withColumn("ratio", F.col("detour") / F.col("direct"))
