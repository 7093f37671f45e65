"""Inferred CSV types, reads by schema file, and amounts in several currencies, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from salesmart.operators.currency_report import cross_rates, revenue_in_currency
from salesmart.schemas import ORDER_ENTRIES, RATE_TABLE
from salesmart.sources.inference import TYPES, column_types


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "-5", "0", ""], "int"), (["1", "2147483648"], "bigint"), (["1", "9223372036854775808"], "double"), (["0.50", "1e3", "7"], "double"),
        (["007", "1"], "string"), (["2024-02-29", ""], "date"), (["2024-02-29", "2023-02-29"], "string"), (["2024-01-01 10:00:00", "2024-01-01T10:00"], "timestamp"),
        (["2024-01-01", "2024-01-01 10:00:00"], "string"), (["", ""], "string"), ([" 1", "1"], "string"), (["NaN"], "string"), (["a\nb", "1"], "string"),
        (["2147483647", "-2147483648"], "int"), (["-2147483649", "+1"], "bigint"), (["1", "2147483648", "0.5"], "double"), (["1", "2024-01-01"], "string"),
    ],
)
def test_the_narrowest_type_that_all_fields_fit(spark, values, expected):
    found = column_types(spark.createDataFrame([(v,) for v in values] + [(None,)], "`a.b` string")).first()
    assert tuple(found) == ("a.b", expected, sum(v != "" for v in values))


def test_fields_are_tried_once_and_only_until_a_type_fits(spark):
    fields = spark.createDataFrame([("1",), ("2147483648",)], "a string")
    plan = column_types(fields)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Aggregate" in line and "RLIKE" in line]
    assert sum(line.count("RLIKE") for line in plan) == len(TYPES) - 1


def test_totals_at_the_rate_of_their_day(spark):
    days = [dt.date(2023, 1, d) for d in (1, 5, 9)]
    daily = spark.createDataFrame(
        [("EUR", days[0], 0.0, 2.0, 0.0, 4.0, 0.0, 0.0), ("EUR", days[1], 0.0, 0.0, 0.0, 5.0, 0.0, 0.0), ("EUR", days[2], 0.0, 10.0, 0.0, 0.0, 0.0, 0.0)], RATE_TABLE
    )
    sales = [  # currency, day of January, and the total of 100 in EUR
        ("EUR", 1, 100), (" usd ", 1, 50), ("USD", 8, 50), ("USD", 20, 10), ("gbp", 4, 25), ("GBP", 5, 20), ("USD", None, None), ("CHF", 5, None), (None, 5, None), ("JPY", 5, None)
    ]
    early = dt.datetime(2022, 12, 31)
    entries = [(2 * i, i, 1, Decimal(100), c, None, dt.datetime(2023, 1, d or 1) if d else early, early) for i, (c, d, _) in enumerate(sales)]
    entries += [(-1, 0, 1, Decimal(7), "USD", None, early, early), (99, 99, 1, None, "CHF", None, early, early), (98, 98, 1, Decimal(1), "EUR", None, dt.datetime(2023, 2, 1), early)]
    lines = [(i, i, 2) for i in range(len(sales))] + [(0, 0, 3), (99, 99, 1), (98, 0, 1)]
    vehicles = [(i, "Make", f"M{i}", "SUV", 1) for i in range(100)]
    found = revenue_in_currency(
        spark.createDataFrame(entries, ORDER_ENTRIES), spark.createDataFrame(lines, "order_id long, product_id long, quantity int"),
        spark.createDataFrame(vehicles, "id long, Make string, Model string, Category string, inventory_id long"),
        spark.createDataFrame([(1, 4)], "id long, quantity int"), daily, "2023-01-31",
    )
    got = {r["Model"]: (r["Sales"], r["RevenueEur"], r["LeftOver"], r["Unconverted"]) for r in found.collect()}
    expected = {f"M{i}": (2, eur and float(eur), 2, int(eur is None)) for i, (*_, eur) in enumerate(sales)}
    assert got == expected | {"M0": (5, 200.0, -1, 0), "M99": (1, None, 3, 0)}


def test_detours_of_one_day(spark):
    day, other = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    rows = [("EUR", day, 0.0, 2.0, 0.0, 0.5, 0.0, 0.0), ("USD", day, 0.5, 0.0, 0.0, 0.3, 0.0, 0.0), ("CHF", day, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("GBP", other, 2.0, 4.0, 0.0, 0.0, 0.0, 0.0)]
    found = cross_rates(spark.createDataFrame(rows, RATE_TABLE)).collect()
    assert sorted(tuple(r)[1:4] for r in found) == [("EUR", "USD", "GBP"), ("USD", "EUR", "GBP")]
    assert {r["base"]: round(r["ratio"], 9) for r in found} == {"EUR": 1.2, "USD": round(0.25 / 0.3, 9)}
