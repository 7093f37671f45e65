"""Business rules of the sales report and the rate table on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest
from pyspark.sql import types as T

from salesmart.operators import analytics, joins
from salesmart.operators import forex as fx
from salesmart.plans import forex_jobs
from salesmart.schemas import CAR_ORDERS, FX_PAIRS, FX_PAYLOADS, ORDER_LINES, RATE_RECORDS, STOCK_LEVELS, VEHICLES
from salesmart.session import unique_name

D = decimal.Decimal


def _golden(spark):
    orders = spark.createDataFrame(
        [
            (1, 1, D("100.50"), "cash", dt.datetime(2000, 6, 1)),
            (2, 1, D("200.25"), "cash", dt.datetime(2000, 6, 30, 23, 59, 59)),
            (3, 1, D("300.00"), "cash", dt.datetime(2000, 7, 1)),
            (4, 1, D("50.00"), "cash", dt.datetime(2000, 1, 15)),
            (5, 1, D("9.00"), "cash", None),
        ],
        CAR_ORDERS,
    )
    lines = spark.createDataFrame(
        [
            (1, 1, 10, 2, None), (2, 1, 10, 1, None), (3, 1, 11, 4, None), (4, 2, 10, 3, None),
            (5, 3, 11, 9, None), (6, 2, 12, 1, None), (7, 99, 10, 1, None), (8, 5, 10, 1, None),
        ],
        ORDER_LINES,
    )
    vehicles = spark.createDataFrame(
        [
            (10, 2000, "Acme", "Swift", "Sedan", None, None, dt.date(2000, 1, 1), 100),
            (11, 2000, "Acme", "Swift", "Sedan", None, None, dt.date(2000, 1, 1), 100),
            (12, 2000, "Bolt", "Haul", "SUV", None, None, dt.date(2000, 1, 1), 999),
            (13, 2000, "Bolt", "Tiny", "SUV", None, None, dt.date(2000, 1, 1), 101),
        ],
        VEHICLES,
    )
    stock = spark.createDataFrame([(100, 5, dt.date(2000, 1, 1)), (101, 7, dt.date(2000, 1, 1))], STOCK_LEVELS)
    return orders, lines, vehicles, stock


def _records(spark, rows):
    return spark.createDataFrame(rows, RATE_RECORDS)


def test_rates_land_in_their_own_columns_and_missing_is_zero(spark):
    daily = fx.daily_rates(_records(spark, [("EUR", {"CAD": 1.5, "nzd": 1.8}, "2020-01-01", 1)])).collect()
    assert len(daily) == 1
    r = daily[0]
    assert (r["cad"], r["nzd"], r["eur"], r["usd"]) == (1.5, 1.8, 0.0, 0.0)


def test_rate_winner_is_highest_seq_then_greatest_tuple(spark):
    rows = [
        ("EUR", {"USD": 1.0}, "2020-01-01", None),
        ("EUR", {"USD": 3.0}, "2020-01-01", None),
        ("EUR", {"USD": 2.0}, "2020-01-01", 1),
        ("USD", {"EUR": 1.0}, "2020-01-01", None),
        ("USD", {"EUR": 9.0}, "2020-01-01", None),
        ("USD", {"EUR": 9.0}, "2020/01/02", 5),
        ("USD", {"EUR": 9.0}, None, 6),
    ]
    got = {(r["base"], r["last_update"]): r for r in fx.daily_rates(_records(spark, rows)).collect()}
    assert set(got) == {("EUR", dt.date(2020, 1, 1)), ("USD", dt.date(2020, 1, 1))}
    assert got[("EUR", dt.date(2020, 1, 1))]["usd"] == 2.0
    assert got[("USD", dt.date(2020, 1, 1))]["eur"] == 9.0


def test_rate_table_replay_adds_nothing_and_keeps_stored_rows(spark):
    location = tempfile.mkdtemp(prefix="rates-", dir="/tmp") + "/rates"
    table = unique_name("rates")
    first = _records(spark, [("EUR", {"USD": 1.0}, "2020-01-01", 2)])
    forex_jobs.load_rate_table(spark, first, table, location)
    second = _records(spark, [("EUR", {"USD": 5.0}, "2020-01-01", 9), ("EUR", {"USD": 1.1}, "2020-01-02", 1)])
    forex_jobs.load_rate_table(spark, second, table, location)
    forex_jobs.load_rate_table(spark, second, table, location)
    rows = sorted((r["last_update"], r["usd"]) for r in spark.table(table).collect())
    assert rows == [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 1, 2), 1.1)]


def test_payload_checks_and_extraction(spark):
    # Made-up rate payloads for the test: good, incomplete, cut-off, error and unconfigured ones.
    t = dt.datetime(2020, 1, 2, 10, 0)
    payloads = spark.createDataFrame(
        [
            (1, "EUR", t, 200, '{"base": "EUR", "date": "2020-01-01", "rates": {"usd": 1.1, "GBP": 0.9, "EUR": 1}}'),
            (2, "EUR", t, 200, '{"base": "EUR", "date": "2020-01-01", "rates": {"USD": 1.2}}'),
            (3, "EUR", t, 200, '{"base": "EUR", "date": "2020-01-01", "rates": {"USD": 1.'),
            (4, "EUR", t, 500, '{"error": "server"}'),
            (5, "EUR", t, 504, None),
            (6, "NZD", t, 200, '{"base": "NZD", "date": "2020-01-01", "rates": {"USD": 0.6}}'),
            (7, "EUR", t, 200, '{"base": "EUR", "rates": {"USD": 1.2, "GBP": 1}}'),
            (8, "EUR", t, 200, '{"base": "EUR", "date": "2020-01-01", "rates": null}'),
            (9, "EUR", t, 200, '[1, 2]'),
            (10, "EUR", t, 200, '{"base": "EUR", "date": "2020-01-01", "rates": {"USD": null, "GBP": 0.8}}'),
        ],
        FX_PAYLOADS,
    )
    config = spark.createDataFrame([("EUR", " usd  GBP eur "), ("GBP", "EUR")], FX_PAIRS)
    assert sorted(tuple(r) for r in fx.pair_rows(config).collect()) == [("EUR", "GBP"), ("EUR", "USD"), ("GBP", "EUR")]
    records = {r["seq"]: r for r in fx.extract_records(payloads, config).collect()}
    assert set(records) == {1, 10}
    assert records[1]["rates"] == {"USD": 1.1, "GBP": 0.9}
    assert records[10]["rates"] == {"USD": None, "GBP": 0.8}
    assert sorted(r["seq"] for r in fx.valid_rate_payloads(payloads).collect()) == [1, 2, 6]
    missing = sorted((r["seq"], r["currency"]) for r in fx.missing_currencies(payloads, config).collect())
    assert missing == [(2, "GBP")]
    reasons = {r["seq"]: r["reason"] for r in fx.classify_payloads(payloads, config).collect()}
    assert reasons == {
        1: None, 2: "missing_currency", 3: "bad_json", 4: "no_rates", 5: "no_body",
        6: "unconfigured_base", 7: "no_date", 8: "no_rates", 9: "bad_json", 10: None,
    }


def test_as_of_rate_uses_latest_day_on_or_before(spark):
    daily = spark.createDataFrame(
        [("EUR", dt.date(2020, 1, 1), 1.0), ("EUR", dt.date(2020, 1, 5), 2.0), ("USD", dt.date(2020, 1, 3), 9.0)],
        T.StructType([T.StructField("base", T.StringType()), T.StructField("last_update", T.DateType()),
                      T.StructField("usd", T.DoubleType())]),
    )
    orders = spark.createDataFrame(
        [(1, 1, D("1.00"), "cash", dt.datetime(2019, 12, 31, 23)), (2, 1, D("1.00"), "cash", dt.datetime(2020, 1, 4)),
         (3, 1, D("1.00"), "cash", dt.datetime(2020, 1, 5)), (4, 1, D("1.00"), "cash", dt.datetime(2021, 3, 1))],
        CAR_ORDERS,
    )
    got = {r["id"]: (r["rate_date"], r["eur_usd"]) for r in fx.attach_rate_as_of(orders, daily).collect()}
    assert got == {
        1: (None, None),
        2: (dt.date(2020, 1, 1), 1.0),
        3: (dt.date(2020, 1, 5), 2.0),
        4: (dt.date(2020, 1, 5), 2.0),
    }


def _report_rows(df):
    return sorted((r["Make"], r["Model"], r["Sales"], r["Revenue"], r["LeftOver"], r["day"]) for r in df.collect())


def test_daily_job_reruns_and_next_day_leave_the_partition_unchanged(spark):
    from salesmart.plans import lake_jobs

    work = tempfile.mkdtemp(prefix="sales-job-", dir="/tmp")
    orders, lines, vehicles, stock = _golden(spark)
    sources = {"car_orders": orders, "order_lines": lines, "vehicles": vehicles, "stock_levels": stock}
    db = unique_name("reports")
    first = _report_rows(lake_jobs.run_sales_job(spark, sources, f"{work}/lake", f"{work}/wh", "2000-06-30", database=db))
    assert first == [
        ("Acme", "Swift", 4, D("100.50"), 1, "30"),
        ("Acme", "Swift", 6, D("401.25"), -1, "30"),
    ]
    again = _report_rows(lake_jobs.run_sales_job(spark, sources, f"{work}/lake", f"{work}/wh", "2000-06-30", database=db))
    nxt = _report_rows(lake_jobs.run_sales_job(spark, sources, f"{work}/lake", f"{work}/wh", "2000-07-01", database=db))
    table = spark.table(f"`{db}`.`daily_gross_revenue`")
    kept = _report_rows(table.filter("year = '2000' AND month = '06' AND day = '30'"))
    assert again == first and kept == first
    assert [r[2] for r in nxt] == [6, 13]


def test_daily_job_can_report_from_snapshots_already_landed(spark):
    from salesmart.plans import lake_jobs

    work = tempfile.mkdtemp(prefix="sales-job-", dir="/tmp")
    orders, lines, vehicles, stock = _golden(spark)
    sources = {"car_orders": orders, "order_lines": lines, "vehicles": vehicles, "stock_levels": stock}
    db = unique_name("reports")
    landed = _report_rows(lake_jobs.run_sales_job(spark, sources, f"{work}/lake", f"{work}/wh", "2000-06-30", database=db))
    later = lake_jobs.run_sales_job(spark, None, f"{work}/lake", f"{work}/wh", "2000-07-02", database=db)
    # From the 2000-06-30 snapshot, orders up to 2000-07-02 are all in it.
    assert [r[2] for r in _report_rows(later)] == [6, 13]
    assert landed[0][2] == 4


def test_rates_that_are_no_numbers_and_text_after_the_object(spark):
    # Made up for the test.
    bodies = {
        1: '{"date":"2024-01-02","rates":{"USD":"abc","GBP":1.5}}', 2: '{"date":"2024-01-02","rates":{"USD":1.5,"GBP":2}} x}', 3: '{"date":"2024-01-02","rates":[1]}',
        4: '{"date":"2024-01-02","rates":{"USD":1.5,"gbp":2}}\n', 5: '{"date":"2024-01-02","rates":{"USD":"abc"}}',
    }
    payloads = spark.createDataFrame([(seq, "EUR", None, 200, body) for seq, body in bodies.items()], FX_PAYLOADS)
    config = spark.createDataFrame([("EUR", "USD GBP")], FX_PAIRS)
    reasons = {r["seq"]: r["reason"] for r in fx.classify_payloads(payloads, config).collect()}
    assert reasons == {1: None, 2: "bad_json", 3: "no_rates", 4: None, 5: "missing_currency"}
    assert [r["seq"] for r in fx.valid_rate_payloads(payloads).collect()] == [4]


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    lines = spark.createDataFrame([(i, i % 90, 1, 1, None) for i in range(200)] * 2, ORDER_LINES)
    dealt = analytics.distinct_lines_by_order(lines)
    assert dealt.rdd.getNumPartitions() == 40 and dealt.count() == 200


def test_units_by_month_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    orders = spark.createDataFrame([(i, 1, None, "cash", dt.datetime(2023, 1 + i % 2, 5)) for i in range(90)], CAR_ORDERS)
    lines = spark.createDataFrame([(i, i % 90, 7, 1, None) for i in range(180)] * 2, ORDER_LINES)
    vehicles = spark.createDataFrame([(7, 2020, "A", "M", "Van", None, None, dt.date(2020, 1, 1), 1)], VEHICLES)
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    found = analytics.category_units_by_month(orders, lines, vehicles)
    assert sorted((r["month"], r["van"], r["suv"]) for r in found.collect()) == [("2023-01", 90, 0), ("2023-02", 90, 0)]
    assert "REPARTITION_BY_NUM, " in found._jdf.queryExecution().executedPlan().toString()


def test_units_by_month_are_summed_per_vehicle_before_they_meet_a_large_catalogue(spark):
    orders = spark.createDataFrame([(i, 1, None, "cash", dt.datetime(2023, 1 + i % 3, 5)) for i in range(90)], CAR_ORDERS)
    sold = [(i, i % 90, 7, 2, None) for i in range(180) if i % 3 < 2]
    sold += [(200, 0, 8, None, None), (201, 0, None, 5, None), (202, 0, 99, 5, None), (203, 2, 9, 4, None)]
    lines = spark.createDataFrame(sold * 2, ORDER_LINES)
    kinds = [(7, "Van"), (8, "SUV"), (9, "Truck")]
    vehicles = spark.createDataFrame([(i, 2020, "A", "M", kind, None, None, dt.date(2020, 1, 1), 1) for i, kind in kinds], VEHICLES)
    found = analytics.category_units_by_month(orders, lines, vehicles, max_rows=2)
    assert sorted((r["month"], r["van"], r["suv"]) for r in found.collect()) == [("2023-01", 120, 0), ("2023-02", 120, 0), ("2023-03", 0, 0)]
    assert sorted(found.collect()) == sorted(analytics.category_units_by_month(orders, lines, vehicles).collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Aggregate [product_id"), "only sums may meet the catalogue"
