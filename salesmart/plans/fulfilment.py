"""Jobs for delivering, buying and selling: stock allocation, order documents, demand and shopper accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import fulfilment
from salesmart.operators.shopper_pairs import probable_duplicates
from salesmart.session import new_work_dir
from salesmart.sources.tables import read_table, read_tables


def allocate_stock_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand out the stock on hand to order lines, first come, first served."""
    return fulfilment.allocate_stock(*(read_tables(spark, tables_dir, "order_lines", "car_orders", "vehicles", "stock_levels")))


ALLOCATE_STOCK_TO_ORDERS_SQL = """
WITH asked AS (
    SELECT l.id AS line_id, l.order_id, v.inventory_id, l.quantity, greatest(coalesce(s.quantity, 0), 0) AS stock
    FROM (SELECT DISTINCT * FROM order_lines) l JOIN vehicles v ON v.id = l.product_id JOIN stock_levels s ON s.id = v.inventory_id
    WHERE l.quantity > 0 AND l.order_id IN (SELECT id FROM car_orders)
),
queued AS (SELECT *, sum(quantity) OVER (PARTITION BY inventory_id ORDER BY order_id, line_id) - quantity AS before FROM asked)
SELECT line_id, order_id, inventory_id, quantity, greatest(0, least(quantity, stock - before))::INTEGER AS filled,
    (quantity - greatest(0, least(quantity, stock - before)))::INTEGER AS missing
FROM queued
"""


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every order as one nested document in JSON Lines; returns the documents as exported."""
    documents = fulfilment.order_documents(*read_tables(spark, tables_dir, "order_entries", "order_lines", "vehicles", "shoppers"))
    path = f"{new_work_dir(spark, 'documents')}/orders"
    fulfilment.export_documents(documents, path)
    return fulfilment.read_documents(spark, path, documents.schema)


def vehicle_demand_forecast(spark: SparkSession, tables_dir: str, first: str = "2019-01-01", quarter: str = "2024-10-01") -> DataFrame:
    """The units each vehicle is expected to sell in a quarter, beside those it sold."""
    return fulfilment.forecast_demand(*read_tables(spark, tables_dir, "car_orders", "order_lines", "vehicles"), first, quarter)


def probable_duplicate_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of shoppers with equal names whose emails differ by one typing error."""
    return probable_duplicates(read_table(spark, tables_dir, "shoppers"))


PROBABLE_DUPLICATE_SHOPPERS_SQL = """
WITH people AS (
    SELECT id, lower(trim(firstname, chr(9) || chr(10) || chr(13) || ' ')) AS f, lower(trim(lastname, chr(9) || chr(10) || chr(13) || ' ')) AS l,
        lower(trim(email, chr(9) || chr(10) || chr(13) || ' ')) AS e
    FROM shoppers
)
SELECT a.id AS id_a, b.id AS id_b, a.e AS email_a, b.e AS email_b
FROM people a JOIN people b ON a.f = b.f AND a.l = b.l AND a.id < b.id AND damerau_levenshtein(a.e, b.e) = 1
"""
