"""Analytic report jobs: ``(spark, tables_dir) -> DataFrame``, each with its DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import analytics as A
from salesmart.operators import baskets
from salesmart.operators.sales import late_restatements
from salesmart.plans.sales_reports import BACKFILL_DATES
from salesmart.sources.tables import read_table

# DuckDB expression for "trimmed of surrounding white space" (blank, tab, LF, CR, FF, VT).
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def lines_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line with its order's user, total, payment and creation time."""
    return A.lines_with_orders(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "order_lines"))


LINES_WITH_ORDERS_SQL = """
SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, l.price, o.user_id, o.total, o.payment, o.created_at
FROM order_lines l JOIN car_orders o ON o.id = l.order_id
"""


def vehicle_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle with the units on hand of the stock row it shares."""
    return A.vehicle_stock(_t(spark, tables_dir, "vehicles"), _t(spark, tables_dir, "stock_levels"))


VEHICLE_STOCK_SQL = """
SELECT v.id, v.Make, v.Model, v.Category, v.inventory_id, s.quantity AS stock_quantity
FROM vehicles v JOIN stock_levels s ON s.id = v.inventory_id
"""


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per payment method, spellings unified."""
    return A.payment_mix(_t(spark, tables_dir, "car_orders"))


PAYMENT_MIX_SQL = f"""
SELECT lower(trim(payment, {_WS})) AS payment, count(*)::BIGINT AS orders, sum(total)::DECIMAL(20,2) AS revenue
FROM (SELECT DISTINCT * FROM car_orders) GROUP BY 1
"""


def daily_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per calendar day of order creation."""
    return A.daily_order_totals(_t(spark, tables_dir, "car_orders"))


DAILY_ORDER_TOTALS_SQL = """
SELECT created_at::DATE AS order_date, count(*)::BIGINT AS orders, sum(total)::DECIMAL(20,2) AS revenue
FROM (SELECT DISTINCT * FROM car_orders) WHERE created_at IS NOT NULL GROUP BY 1
"""


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month and its change against the month before."""
    return A.monthly_revenue_trend(_t(spark, tables_dir, "car_orders"))


MONTHLY_REVENUE_TREND_SQL = """
WITH m AS (
  SELECT date_trunc('month', created_at)::DATE AS ms, coalesce(sum(total), 0)::DOUBLE AS revenue
  FROM (SELECT DISTINCT * FROM car_orders) WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT strftime(a.ms, '%Y-%m') AS month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE a.revenue / b.revenue - 1 END AS change
FROM m a LEFT JOIN m b ON b.ms = a.ms - INTERVAL 1 MONTH
"""


def sales_by_make_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per make and category with make subtotals and a grand total."""
    return A.sales_by_make_category_rollup(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "vehicles"))


SALES_BY_MAKE_CATEGORY_ROLLUP_SQL = """
WITH l AS (
  SELECT v.Make, v.Category, d.quantity
  FROM (SELECT DISTINCT * FROM order_lines) d JOIN vehicles v ON v.id = d.product_id
)
SELECT Make, Category, (2 - grouping(Make) - grouping(Category))::INTEGER AS level,
       count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units
FROM l GROUP BY ROLLUP (Make, Category)
"""


def category_units_by_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per order month, one column per vehicle category."""
    return A.category_units_by_month(
        _t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "vehicles")
    )


CATEGORY_UNITS_BY_MONTH_PIVOT_SQL = """
SELECT strftime(o.created_at, '%Y-%m') AS month,
       coalesce(sum(l.quantity) FILTER (WHERE v.Category = 'Sedan'), 0)::BIGINT AS sedan,
       coalesce(sum(l.quantity) FILTER (WHERE v.Category = 'SUV'), 0)::BIGINT AS suv,
       coalesce(sum(l.quantity) FILTER (WHERE v.Category = 'Hatchback'), 0)::BIGINT AS hatchback,
       coalesce(sum(l.quantity) FILTER (WHERE v.Category = 'Coupe'), 0)::BIGINT AS coupe,
       coalesce(sum(l.quantity) FILTER (WHERE v.Category = 'Pickup'), 0)::BIGINT AS pickup,
       coalesce(sum(l.quantity) FILTER (WHERE v.Category = 'Van'), 0)::BIGINT AS van,
       coalesce(sum(l.quantity) FILTER (WHERE v.Category = 'Wagon'), 0)::BIGINT AS wagon
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN (SELECT DISTINCT * FROM car_orders) o ON o.id = l.order_id
JOIN vehicles v ON v.id = l.product_id
WHERE o.created_at IS NOT NULL
GROUP BY 1
"""


def top_vehicles_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicles with the most units ordered over all time."""
    return A.top_vehicles_by_units(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "vehicles"))


TOP_VEHICLES_BY_UNITS_SQL = """
WITH u AS (
  SELECT v.id AS product_id, v.Make, v.Model, sum(l.quantity)::BIGINT AS units
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN vehicles v ON v.id = l.product_id
  GROUP BY v.id, v.Make, v.Model HAVING sum(l.quantity) IS NOT NULL
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY units DESC, product_id)::INTEGER AS rank, product_id, Make, Model, units FROM u
) WHERE rank <= 10
"""


def top_shoppers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty registered shoppers with the highest summed order totals."""
    return A.top_shoppers_by_spend(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "shoppers"))


TOP_SHOPPERS_BY_SPEND_SQL = """
WITH s AS (
  SELECT u.id AS user_id, u.username, count(*)::BIGINT AS orders, sum(o.total)::DECIMAL(20,2) AS spend
  FROM (SELECT DISTINCT * FROM car_orders) o JOIN shoppers u ON u.id = o.user_id
  GROUP BY u.id, u.username HAVING sum(o.total) IS NOT NULL
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY spend DESC, user_id)::INTEGER AS rank, user_id, username, orders, spend FROM s
) WHERE rank <= 20
"""


def shopper_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered shopper: orders, spend, first and last order time."""
    return A.shopper_order_summary(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "shoppers"))


SHOPPER_ORDER_SUMMARY_SQL = """
SELECT u.id AS user_id, count(o.user_id)::BIGINT AS orders, sum(o.total)::DECIMAL(20,2) AS spend,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
FROM shoppers u LEFT JOIN (SELECT DISTINCT * FROM car_orders) o ON o.user_id = u.id
GROUP BY u.id
"""


def shopper_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by shopper sign-up month and order month."""
    return A.shopper_cohort_revenue(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "shoppers"))


SHOPPER_COHORT_REVENUE_SQL = """
SELECT strftime(u.created_at, '%Y-%m') AS cohort, strftime(o.created_at, '%Y-%m') AS month,
       count(DISTINCT u.id)::BIGINT AS buyers, count(*)::BIGINT AS orders, sum(o.total)::DECIMAL(20,2) AS revenue
FROM (SELECT DISTINCT * FROM car_orders) o JOIN shoppers u ON u.id = o.user_id
WHERE o.created_at IS NOT NULL
GROUP BY 1, 2
"""


def unsold_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue vehicles that no order line refers to."""
    return A.unsold_vehicles(_t(spark, tables_dir, "vehicles"), _t(spark, tables_dir, "order_lines"))


UNSOLD_VEHICLES_SQL = """
SELECT id, Make, Model, Category FROM vehicles v
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = v.id)
"""


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that have no order line at all."""
    return A.orders_without_lines(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "order_lines"))


ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT id FROM car_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id)
"""


def stock_row_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock row shared by ordered vehicles: units ordered against units on hand."""
    return A.stock_row_pressure(
        _t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "vehicles"), _t(spark, tables_dir, "stock_levels")
    )


STOCK_ROW_PRESSURE_SQL = """
SELECT s.id AS inventory_id, count(DISTINCT v.id)::BIGINT AS vehicles, sum(l.quantity)::BIGINT AS units,
       s.quantity, (s.quantity - sum(l.quantity))::BIGINT AS remaining
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN vehicles v ON v.id = l.product_id
JOIN stock_levels s ON s.id = v.inventory_id
GROUP BY s.id, s.quantity
"""


def country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, orders and revenue per shopper country, by each shopper's first-listed address."""
    return A.country_revenue(
        _t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "shoppers"), _t(spark, tables_dir, "shopper_addresses")
    )


COUNTRY_REVENUE_SQL = f"""
WITH first_addr AS (
  SELECT user_id, upper(trim(country, {_WS})) AS country FROM (
    SELECT user_id, country, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
    FROM shopper_addresses WHERE user_id IS NOT NULL AND id IS NOT NULL
  ) WHERE rn = 1
)
SELECT f.country, count(DISTINCT u.id)::BIGINT AS buyers, count(*)::BIGINT AS orders,
       sum(o.total)::DECIMAL(20,2) AS revenue
FROM (SELECT DISTINCT * FROM car_orders) o JOIN shoppers u ON u.id = o.user_id
LEFT JOIN first_addr f ON f.user_id = u.id
GROUP BY f.country
"""


def model_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units ordered per vehicle model year."""
    return A.model_year_sales(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "vehicles"))


MODEL_YEAR_SALES_SQL = """
SELECT v.Year AS model_year, count(DISTINCT v.id)::BIGINT AS vehicles, sum(l.quantity)::BIGINT AS units
FROM (SELECT DISTINCT * FROM order_lines) l JOIN vehicles v ON v.id = l.product_id
GROUP BY v.Year
"""


def order_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have each number of lines, including orders with none."""
    return A.order_size_histogram(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "order_lines"))


ORDER_SIZE_HISTOGRAM_SQL = """
WITH ids AS (SELECT DISTINCT id FROM car_orders),
n AS (SELECT order_id, count(DISTINCT id) AS n FROM order_lines GROUP BY order_id)
SELECT coalesce(n.n, 0)::BIGINT AS lines_per_order, count(*)::BIGINT AS orders
FROM ids LEFT JOIN n ON n.order_id = ids.id GROUP BY 1
"""


def running_units_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and order day: units that day and the running total."""
    return A.running_units_by_vehicle(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "order_lines"))


RUNNING_UNITS_BY_VEHICLE_SQL = """
WITH d AS (
  SELECT l.product_id, o.created_at::DATE AS order_date, coalesce(sum(l.quantity), 0)::BIGINT AS units
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN (SELECT DISTINCT * FROM car_orders) o ON o.id = l.order_id
  WHERE l.product_id IS NOT NULL AND o.created_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT product_id, order_date, units,
       sum(units) OVER (PARTITION BY product_id ORDER BY order_date ROWS UNBOUNDED PRECEDING)::BIGINT AS running_units
FROM d
"""


def backdated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders entered after later-dated orders, with how far back they reach."""
    return A.backdated_orders(_t(spark, tables_dir, "car_orders"))


BACKDATED_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT id, created_at FROM car_orders WHERE created_at IS NOT NULL),
m AS (
  SELECT id, created_at,
         max(created_at) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entered_after
  FROM o
)
SELECT id, created_at, entered_after, datediff('day', created_at::DATE, entered_after::DATE)::INTEGER AS days_back
FROM m WHERE created_at < entered_after
"""


def shopper_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canonical shopper (accounts merged by email): accounts, orders, spend, order span, active months."""
    return A.shopper_lifetime_value(_t(spark, tables_dir, "car_orders"), _t(spark, tables_dir, "shoppers"))


SHOPPER_LIFETIME_VALUE_SQL = f"""
WITH k AS (SELECT id, lower(trim(email, {_WS})) AS email_key FROM shoppers),
m AS (
  SELECT id AS user_id,
         CASE WHEN email_key IS NULL THEN id ELSE min(id) OVER (PARTITION BY email_key) END AS canonical_id
  FROM k
),
acc AS (SELECT canonical_id, count(*)::BIGINT AS accounts FROM m GROUP BY 1)
SELECT m.canonical_id, acc.accounts, count(*)::BIGINT AS orders, sum(o.total)::DECIMAL(20,2) AS spend,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
       count(DISTINCT strftime(o.created_at, '%Y-%m'))::BIGINT AS active_months
FROM (SELECT DISTINCT * FROM car_orders) o
JOIN m ON m.user_id = o.user_id
JOIN acc ON acc.canonical_id = m.canonical_id
GROUP BY m.canonical_id, acc.accounts
"""


def late_order_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2023 month-end report and vehicle: what orders entered after that date add to it."""
    orders = _t(spark, tables_dir, "car_orders")
    return late_restatements(
        orders,
        _t(spark, tables_dir, "order_lines"),
        _t(spark, tables_dir, "vehicles"),
        _t(spark, tables_dir, "stock_levels"),
        A.backdated_orders(orders),
        BACKFILL_DATES,
    )


LATE_ORDER_RESTATEMENTS_SQL = """
WITH o AS (SELECT DISTINCT id, created_at FROM car_orders WHERE created_at IS NOT NULL),
m AS (
  SELECT id, created_at,
         max(created_at) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entered_after
  FROM o
),
late AS (SELECT * FROM m WHERE created_at < entered_after),
dates AS (
  SELECT d::DATE AS d FROM (VALUES ('2023-01-31'), ('2023-02-28'), ('2023-03-31'), ('2023-04-30'),
    ('2023-05-31'), ('2023-06-30'), ('2023-07-31'), ('2023-08-31'), ('2023-09-30'), ('2023-10-31'),
    ('2023-11-30'), ('2023-12-31')) t(d)
),
affected AS (
  SELECT DISTINCT late.id, dates.d FROM late JOIN dates
    ON late.created_at::DATE <= dates.d AND late.entered_after::DATE > dates.d
)
SELECT strftime(a.d, '%Y') AS year, strftime(a.d, '%m') AS month, strftime(a.d, '%d') AS day,
       v.id AS product_id, v.Make, v.Model, count(DISTINCT l.order_id)::BIGINT AS late_orders,
       sum(l.quantity)::BIGINT AS units, sum(co.total)::DECIMAL(20,2) AS revenue
FROM affected a
JOIN car_orders co ON co.id = a.id AND co.created_at::DATE <= a.d
JOIN order_lines l ON l.order_id = co.id
JOIN vehicles v ON v.id = l.product_id
JOIN stock_levels s ON s.id = v.inventory_id
GROUP BY a.d, v.id, v.Make, v.Model
"""


def also_bought_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vehicle, the five others most often in the same order."""
    return baskets.also_bought(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "vehicles"))


ALSO_BOUGHT_VEHICLES_SQL = """
WITH contents AS (SELECT DISTINCT order_id, product_id AS v FROM order_lines WHERE product_id IN (SELECT id FROM vehicles)),
pairs AS (
    SELECT a.v AS vehicle_id, b.v AS partner_id, count(*) AS orders_together
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.v <> b.v GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY orders_together DESC, partner_id) AS rank FROM pairs)
SELECT vehicle_id, CAST(rank AS INTEGER) AS rank, partner_id, orders_together, orders_together / n AS share
FROM ranked JOIN (SELECT v, count(*) AS n FROM contents GROUP BY 1) ON v = vehicle_id WHERE rank <= 5
"""
