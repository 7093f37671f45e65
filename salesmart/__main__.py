"""Command line for scheduled runs, e.g. ``spark-submit -m salesmart sales-job --tables ... --run-date ...``.

Sub-commands:

* ``sales-job``      land the four sales sources for a run date and store the cumulative report
* ``rates-job``      validate landed payloads, append rate records and load the daily rate table
* ``ingest``         land one source table as the run date's lake snapshot
* ``ingest-new``     append rows above the lake's high-water mark to the run date's partition
* ``quality``        print the constraint violation counts of the six sales tables
* ``generate``       write repeatable synthetic sales tables of any size (for load tests)

Paths are explicit arguments; the session comes from ``spark-submit`` (or a local one).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from salesmart.functions.dates import parse_run_date
from salesmart.plans import forex_jobs, lake_jobs, quality_checks
from salesmart.sources.tables import read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("sales-job", help="daily sales job")
    s.add_argument("--tables", required=True, help="folder with the landed source tables")
    s.add_argument("--lake", required=True, help="root of the Parquet lake")
    s.add_argument("--warehouse", required=True, help="location of the report database")
    s.add_argument("--run-date", required=True, help="YYYY-MM-DD")
    s.add_argument("--database", default="reports")

    r = sub.add_parser("rates-job", help="daily exchange-rate job")
    r.add_argument("--tables", required=True)
    r.add_argument("--records", required=True, help="JSON Lines folder of rate records")
    r.add_argument("--rejects", required=True, help="folder for refused payloads")
    r.add_argument("--table", default="forex_rates", help="rate table name")
    r.add_argument("--location", required=True, help="location of the rate table")

    i = sub.add_parser("ingest", help="land a table as the run date's snapshot")
    i.add_argument("--tables", required=True)
    i.add_argument("--table", required=True)
    i.add_argument("--lake", required=True)
    i.add_argument("--run-date", required=True)

    n = sub.add_parser("ingest-new", help="insert-only incremental load")
    n.add_argument("--tables", required=True)
    n.add_argument("--table", required=True)
    n.add_argument("--lake", required=True)
    n.add_argument("--run-date", required=True)
    n.add_argument("--key", default="id")

    q = sub.add_parser("quality", help="constraint violation counts")
    q.add_argument("--tables", required=True)

    g = sub.add_parser("generate", help="write synthetic sales tables")
    g.add_argument("--out", required=True, help="folder to write <table>.parquet into (must not exist)")
    g.add_argument("--orders", type=int, required=True)
    g.add_argument("--lines-per-order", type=int, default=4)
    g.add_argument("--products", type=int, default=None)
    g.add_argument("--hot-share", type=float, default=0.0, help="share of lines on vehicle 1 and orders of user 1")
    g.add_argument("--seed", type=int, default=7)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if getattr(args, "run_date", None):
        parse_run_date(args.run_date)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"salesmart {args.command}").getOrCreate()

    if args.command == "sales-job":
        sources = {n: read_table(spark, args.tables, n) for n in lake_jobs.SALES_SOURCES}
        stored = lake_jobs.run_sales_job(spark, sources, args.lake, args.warehouse, args.run_date, args.database)
        logging.info("report partition rows: %d", stored.count())
    elif args.command == "rates-job":
        payloads = read_table(spark, args.tables, "fx_payloads")
        config = read_table(spark, args.tables, "fx_pairs")
        forex_jobs.extract_rate_records(payloads, config, args.records, f"{args.rejects}/missing", f"{args.rejects}/quarantine")
        records = forex_jobs.read_rate_records(spark, args.records)
        forex_jobs.load_rate_table(spark, records, args.table, args.location)
    elif args.command == "ingest":
        lake_jobs.ingest_snapshot(read_table(spark, args.tables, args.table), args.lake, args.table, args.run_date)
    elif args.command == "ingest-new":
        source = read_table(spark, args.tables, args.table)
        lake_jobs.ingest_incremental(spark, source, args.lake, args.table, args.run_date, args.key)
    elif args.command == "generate":
        from salesmart.generate.tables import generate_sales_tables, write_sales_tables

        tables = generate_sales_tables(
            spark, args.orders, args.lines_per_order, args.seed, args.products, args.hot_share
        )
        write_sales_tables(tables, args.out)
    elif args.command == "quality":
        quality_checks.constraint_summary(spark, args.tables).orderBy("table_name", "rule", "column_name").show(100, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
