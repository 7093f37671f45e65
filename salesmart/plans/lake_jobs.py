"""Lake ingestion and the daily sales job.

* ``ingest_snapshot``: a whole source table lands as the run date's snapshot; a rerun
  replaces that partition. A model-year column ``Year`` is renamed ``model_year`` so
  it cannot clash with the ``year`` partition column.
* ``ingest_incremental``: insert-only load of rows whose key is above the largest key
  already in the lake (all rows when the lake is missing or empty), appended to the run
  date's partition; a same-day rerun finds the new mark and appends nothing.
* ``run_sales_job``: lands the four sales sources for a run date, reads back only the
  latest snapshot on or before it, builds the cumulative report and replaces the run
  date's partition of the report table (created with its database if absent).
* ``backfill_sales_reports``: the reports of several run dates from one pass over the
  data, each stored in its own partition.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import date_parts, parse_run_date
from salesmart.operators import sales
from salesmart.plans.sales_reports import BACKFILL_DATES
from salesmart.schemas import (
    CAR_ORDERS,
    ORDER_LINES,
    PARTITION_COLUMNS,
    REPORT,
    SHOPPER_ADDRESSES,
    STOCK_LEVELS,
    VEHICLES,
)
from salesmart.session import new_work_dir, unique_name
from salesmart.sources import lake
from salesmart.sources.catalog import create_database, create_partitioned_table
from salesmart.sources.files import csv_export, csv_load_typed
from salesmart.sources.tables import read_table

log = logging.getLogger("salesmart.lake")

RUN_DATE = "2023-06-30"
# Column renames applied on landing, so no source column clashes with a partition column.
LANDING_RENAMES: dict[str, dict[str, str]] = {"vehicles": {"Year": "model_year"}}

SALES_SOURCES = ("car_orders", "order_lines", "vehicles", "stock_levels")
SOURCE_SCHEMAS = {
    "car_orders": CAR_ORDERS,
    "order_lines": ORDER_LINES,
    "vehicles": VEHICLES,
    "stock_levels": STOCK_LEVELS,
}


def landed_schema(table: str):
    """The schema of a table as landed in the lake (after its renames)."""
    renames = LANDING_RENAMES.get(table, {})
    return T.StructType(
        [T.StructField(renames.get(f.name, f.name), f.dataType, f.nullable) for f in SOURCE_SCHEMAS[table].fields]
    )


def prepare_for_landing(df: DataFrame, table: str) -> DataFrame:
    renames = LANDING_RENAMES.get(table, {})
    return df.withColumnsRenamed(renames) if renames else df


def ingest_snapshot(df: DataFrame, lake_root: str, table: str, run_date: str | dt.date) -> str:
    """Land ``df`` as the run date's snapshot of ``table`` (rerunnable); returns the table path."""
    parse_run_date(run_date)
    return lake.land_snapshot(prepare_for_landing(df, table), lake_root, table, run_date)


def _appended(fresh: DataFrame, lake_root: str, table: str, run_date: str | dt.date, key: str, mark: object) -> DataFrame:
    """Append ``fresh`` to the run date's partition and return its rows above ``mark``, read from the lake."""
    path = lake.append_partition(fresh, lake_root, table, run_date)
    stored = lake.read_partition(fresh.sparkSession, path, fresh.schema, run_date)
    return stored if mark is None else stored.filter(F.col(key) > F.lit(mark))


def ingest_incremental(
    spark: SparkSession, source: DataFrame, lake_root: str, table: str, run_date: str | dt.date, key: str = "id"
) -> DataFrame:
    """Append rows with ``key`` above the lake's high-water mark to the run date's partition.

    Returns the appended rows (with their partition columns) as they are stored, whatever
    happens to the source later.
    """
    parse_run_date(run_date)
    path = lake.table_location(lake_root, table)
    mark = lake.high_water_mark(spark, path, key)
    fresh = source if mark is None else source.filter(F.col(key) > F.lit(mark))
    log.info("incremental load of %s: mark %s", table, mark)
    return _appended(prepare_for_landing(fresh, table), lake_root, table, run_date, key, mark)


def ingest_incremental_jdbc(
    spark: SparkSession,
    url: str,
    source_table: str,
    lake_root: str,
    table: str,
    run_date: str | dt.date,
    key: str = "id",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Insert-only incremental load from a database table into the lake.

    The mark is the largest ``key`` already in the lake (none for a missing or empty
    lake); the database evaluates ``key > mark`` itself and the rows are fetched in
    ``num_partitions`` parallel key ranges. Returns the appended rows.
    """
    from salesmart.sources.jdbc import jdbc_scan_above

    parse_run_date(run_date)
    mark = lake.high_water_mark(spark, lake.table_location(lake_root, table), key)
    fresh = jdbc_scan_above(spark, url, source_table, key, mark, num_partitions, properties)
    return _appended(prepare_for_landing(fresh, table), lake_root, table, run_date, key, mark)


def create_report_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Create the report database and its partitioned report table unless present; returns its name."""
    create_database(spark, database, f"{location}/{database}.db")
    name = f"`{database}`.`{table}`"
    create_partitioned_table(spark, name, REPORT, PARTITION_COLUMNS, f"{location}/{database}.db/{table}")
    return name


def store_report(spark: SparkSession, report: DataFrame, table_name: str, run_dates: Sequence[str | dt.date]) -> int:
    """Replace the report partitions of ``run_dates``, also those without rows; other dates stay.

    The report is computed once, into the run's work folder. Returns the rows written.
    """
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").filter(F.col("col_name") == "Location").first()[1]
    counter = Observation("report_rows")
    typed = report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT.fields])
    observed = typed.observe(counter, F.count(F.lit(1)).alias("rows"))
    staged = f"{new_work_dir(spark, 'report')}/rows"
    observed.write.parquet(staged)
    for run_date in run_dates:
        lake.replace_partition(spark.read.schema(typed.schema).parquet(staged), location, run_date)
    spark.sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table_name}")
    rows = counter.get.get("rows", 0)
    log.info("stored %d report rows in %s", rows, table_name)
    return rows


def run_sales_job(
    spark: SparkSession,
    sources: Mapping[str, DataFrame] | None,
    lake_root: str,
    report_location: str,
    run_date: str | dt.date,
    database: str = "reports",
    table: str = "daily_gross_revenue",
) -> DataFrame:
    """The daily sales job; returns the stored report partition of the run date.

    With ``sources`` the four tables are first landed as the run date's snapshot; with
    ``None`` the job reports from the latest snapshots already in the lake on or before
    the run date (for example to rebuild a report without landing again).
    """
    parse_run_date(run_date)
    if sources is not None:
        for name in SALES_SOURCES:
            ingest_snapshot(sources[name], lake_root, name, run_date)
    name = create_report_table(spark, database, table, report_location)
    if sources is not None:
        # The snapshot just landed for the run date is the latest one on or before it.
        snap = {
            n: lake.drop_partition_columns(
                lake.read_partition(spark, lake.table_location(lake_root, n), landed_schema(n), run_date)
            )
            for n in SALES_SOURCES
        }
    else:
        snap = {
            n: lake.read_snapshot_as_of(spark, lake.table_location(lake_root, n), landed_schema(n), run_date)
            for n in SALES_SOURCES
        }
    report = sales.daily_gross_revenue(
        snap["car_orders"], snap["order_lines"], snap["vehicles"], snap["stock_levels"], run_date
    )
    store_report(spark, report, name, [run_date])
    stored = spark.table(name).filter(lake.partition_filter(run_date))
    log.info("report preview: %s", [r.asDict() for r in sales.preview(stored).collect()])
    return stored


def backfill_sales_reports(
    spark: SparkSession, sources: Mapping[str, DataFrame], report_table: str, run_dates: Sequence[str | dt.date]
) -> DataFrame:
    """Store the cumulative reports of ``run_dates`` (each in its own partition); returns them."""
    report = sales.cumulative_reports(
        sources["car_orders"], sources["order_lines"], sources["vehicles"], sources["stock_levels"], run_dates
    )
    store_report(spark, report, report_table, run_dates)
    wanted = [date_parts(d) for d in run_dates]
    cond = None
    for y, m, d in wanted:
        c = (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)
        cond = c if cond is None else cond | c
    return spark.table(report_table).filter(cond)


# ---------------------------------------------------------------------------
# Queries over the source tables


def _sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in SALES_SOURCES}


def ingest_vehicles_snapshot(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land the vehicles table as the run date's snapshot; returns the stored partition."""
    root = new_work_dir(spark, "lake")
    path = ingest_snapshot(read_table(spark, tables_dir, "vehicles"), root, "vehicles", run_date)
    return lake.read_partition(spark, path, landed_schema("vehicles"), run_date)


def ingest_order_lines_snapshot(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land the order_lines table as the run date's snapshot; returns the stored partition."""
    root = new_work_dir(spark, "lake")
    path = ingest_snapshot(read_table(spark, tables_dir, "order_lines"), root, "order_lines", run_date)
    return lake.read_partition(spark, path, landed_schema("order_lines"), run_date)


def csv_round_trip_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the addresses as CSV with a header and load them back with the declared schema."""
    path = f"{new_work_dir(spark, 'csv')}/shopper_addresses"
    csv_export(read_table(spark, tables_dir, "shopper_addresses"), path)
    return csv_load_typed(spark, path, SHOPPER_ADDRESSES)


def sales_report_run(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The daily sales job end to end in a fresh lake and report table; returns the stored partition."""
    work = new_work_dir(spark, "sales-run")
    return run_sales_job(
        spark, _sources(spark, tables_dir), f"{work}/lake", f"{work}/warehouse", run_date,
        database=unique_name("reports"),
    )


def sales_report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative reports of every 2023 month-end, stored in one job; returns them."""
    work = new_work_dir(spark, "backfill")
    name = create_report_table(spark, unique_name("reports"), "daily_gross_revenue", f"{work}/warehouse")
    return backfill_sales_reports(spark, _sources(spark, tables_dir), name, BACKFILL_DATES)



INGEST_VEHICLES_SNAPSHOT_SQL = """
SELECT id, Year AS model_year, Make, Model, Category, price, description, created_at, inventory_id,
       '2023' AS year, '06' AS month, '30' AS day
FROM vehicles
"""

INGEST_ORDER_LINES_SNAPSHOT_SQL = """
SELECT id, order_id, product_id, quantity, price, '2023' AS year, '06' AS month, '30' AS day FROM order_lines
"""

CSV_ROUND_TRIP_ADDRESSES_SQL = """
SELECT id, user_id, address, city, postcode, country FROM shopper_addresses
"""
