"""Jobs over landed order entries and the rates their amounts are converted with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import literal_of_type
from salesmart.operators.currency_report import cross_rates, revenue_in_currency
from salesmart.operators.forex import daily_rates
from salesmart.operators.history import extend_history, read_history
from salesmart.plans.forex_jobs import DAILY_RATES_CTE
from salesmart.session import new_work_dir
from salesmart.sources.tables import read_table, read_tables

#: The history begins with all nights before this day; those from then on are added to it.
ADDED_FROM = "2024-12-01"


def order_version_history(spark: SparkSession, tables_dir: str, added_from: str = ADDED_FROM) -> DataFrame:
    """Store the history of all orders in two loads, the later nights after the earlier ones; returns it."""
    path = f"{new_work_dir(spark, 'history')}/order_history"
    entries = read_table(spark, tables_dir, "order_entries")
    start = literal_of_type(added_from, entries.schema["landed_at"].dataType)
    extend_history(entries.where(F.col("landed_at") < start), path)
    extend_history(entries.where(F.col("landed_at") >= start), path)
    return read_history(spark, path)


ORDER_VERSION_HISTORY_SQL = """
WITH entries AS (SELECT DISTINCT * FROM order_entries),
compared AS (
    SELECT *, lag(entry_seq) OVER w AS earlier,
        lag(user_id) OVER w AS u, lag(total) OVER w AS t, lag(currency) OVER w AS c, lag(payment) OVER w AS p, lag(created_at) OVER w AS d
    FROM entries WINDOW w AS (PARTITION BY id ORDER BY entry_seq)
),
opened AS (
    SELECT * FROM compared
    WHERE earlier IS NULL OR user_id IS DISTINCT FROM u OR total IS DISTINCT FROM t OR currency IS DISTINCT FROM c
        OR payment IS DISTINCT FROM p OR created_at IS DISTINCT FROM d
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, user_id, total, currency, payment, created_at, landed_at AS valid_from,
    lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY id ORDER BY entry_seq)
"""


def report_revenue_in_eur(spark: SparkSession, tables_dir: str, run_date: str = "2023-06-30") -> DataFrame:
    """The cumulative sales report with every order total converted to EUR at its day's rate."""
    tables = read_tables(spark, tables_dir, "order_entries", "order_lines", "vehicles", "stock_levels", "rate_records")
    return revenue_in_currency(*tables[:4], daily_rates(tables[4]), run_date)


REPORT_REVENUE_IN_EUR_SQL = f"""
WITH {DAILY_RATES_CTE},
rates AS (
    SELECT last_update, unnest(['USD', 'NZD', 'GBP', 'JPY', 'CAD']) AS currency, unnest([usd, nzd, gbp, jpy, cad]) AS rate
    FROM daily WHERE base = 'EUR'
),
orders AS (
    SELECT id, total, upper(trim(currency)) AS currency, created_at::DATE AS day
    FROM (SELECT * FROM order_entries QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_seq DESC) = 1)
    WHERE created_at < TIMESTAMP '2023-07-01'
),
converted AS (
    SELECT o.id, o.total, CASE WHEN o.currency = 'EUR' THEN o.total::DOUBLE ELSE o.total::DOUBLE / r.rate END AS eur
    FROM orders o ASOF LEFT JOIN (SELECT * FROM rates WHERE rate > 0) r ON o.currency = r.currency AND o.day >= r.last_update
)
SELECT Make, Model, Category, sum(l.quantity)::BIGINT AS Sales, sum(eur) AS RevenueEur,
    (any_value(s.quantity) - sum(l.quantity))::BIGINT AS LeftOver,
    count(*) FILTER (WHERE total IS NOT NULL AND eur IS NULL) AS Unconverted, '2023' AS year, '06' AS month, '30' AS day
FROM converted o JOIN order_lines l ON l.order_id = o.id JOIN vehicles v ON v.id = l.product_id JOIN stock_levels s ON s.id = v.inventory_id
GROUP BY v.id, Make, Model, Category
"""


def cross_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded daily rate beside the detour through another base of the same day."""
    return cross_rates(daily_rates(read_table(spark, tables_dir, "rate_records")))


CROSS_RATE_CHECK_SQL = f"""
WITH {DAILY_RATES_CTE},
rates AS (
    SELECT last_update, base, unnest(['EUR', 'USD', 'NZD', 'GBP', 'JPY', 'CAD']) AS quote, unnest([eur, usd, nzd, gbp, jpy, cad]) AS rate
    FROM daily WHERE base IN ('EUR', 'USD', 'NZD', 'GBP', 'JPY', 'CAD')
),
positive AS (SELECT * FROM rates WHERE rate > 0 AND base <> quote)
SELECT d.last_update, d.base, a.quote AS via, d.quote, d.rate AS direct, a.rate * b.rate AS detour, a.rate * b.rate / d.rate AS ratio
FROM positive d JOIN positive a ON a.last_update = d.last_update AND a.base = d.base AND a.quote <> d.quote
JOIN positive b ON b.last_update = d.last_update AND b.base = a.quote AND b.quote = d.quote
"""
