"""Stock allocation, order documents, forecasts, shopper pairs, rejected records and bursts on small rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from salesmart.operators import fulfilment
from salesmart.operators.keys import with_prior_sum
from salesmart.operators.shopper_pairs import probable_duplicates, shortened
from salesmart.plans import fulfilment as jobs
from salesmart.schemas import ORDER_ENTRIES, ORDER_LINES, SHOPPERS
from salesmart.sources.tables import read_table
from salesmart.streaming import bursts


def test_prior_sums_do_not_depend_on_the_ranges(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), rng.randrange(50), i, rng.randrange(9)) for i in range(400)] + [(None, 1, 1000, 2), (None, 1, 1001, 3)]
    expected = {r: sum(v for g, *at, v in rows if g == r[0] and at < [*r[1:3]]) for r in rows if r[0]}
    table = spark.createDataFrame(rows, "g string, a long, b long, v int")
    for ranges in (1, 7):
        found = with_prior_sum(table.where("g is not null"), "g", ["a", "b"], "v", "before", ranges)
        assert {tuple(r)[:4]: r["before"] for r in found.collect()} == expected


VEHICLES = "id long, Make string, Model string, Category string, inventory_id long"


def test_documents_are_complete(spark):
    day = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    entries = [(1, 1, 5, Decimal("1.10"), "EUR", None, day, day), (3, 1, 5, None, " usd", "a\n\"b\"", day, day), (2, 2, 6, None, None, None, None, day), (4, 3, None, None, None, "", None, day)]
    lines = [(i, 1, i % 2 + 1, i, None) for i in range(3000, 0, -1)] + [(1, 1, 2, 1, None), (9000, 2, None, None, Decimal("2.00")), (9001, 77, 1, 1, None)]
    documents = fulfilment.order_documents(
        spark.createDataFrame(entries, ORDER_ENTRIES), spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame([(1, "A", "M", "C", 1)], VEHICLES),
        spark.createDataFrame([(5, "u", "Zoë", "", None, day)], SHOPPERS),
    )
    path = tempfile.mkdtemp(prefix="documents-", dir="/tmp") + "/orders"
    fulfilment.export_documents(documents, path)
    assert all(name.endswith(".json.gz") for name in os.listdir(path) if name.startswith("part-"))
    found = {r["order_id"]: r for r in fulfilment.read_documents(spark, path, documents.schema).collect()}
    assert len(found) == 3 and tuple(found[1])[1:6] == (day, None, " usd", "a\n\"b\"", (5, "u", "Zoë", "", None))
    assert [line["line_id"] for line in found[1]["lines"]] == list(range(1, 3001))
    assert tuple(found[1]["lines"][0]) == (1, 2, None, None, None, 1, None) and tuple(found[1]["lines"][1]) == (2, 1, "A", "M", "C", 2, None)
    assert found[2]["buyer"] is None and [tuple(x) for x in found[2]["lines"]] == [(9000, None, None, None, None, None, Decimal("2.00"))]
    assert found[3]["lines"] == [] and found[3]["payment"] == ""


def test_forecast_is_near_and_ignores_later_orders(spark, small_dir):
    tables = [read_table(spark, small_dir, t) for t in ("car_orders", "order_lines", "vehicles")]
    found = jobs.vehicle_demand_forecast(spark, small_dir).collect()
    assert len(found) == tables[2].count() and all(r["forecast"] >= 0 for r in found)
    orders, lines = (t.toPandas() for t in tables[:2])
    at = orders.groupby("id").created_at.min()
    lines = lines.drop_duplicates("id")
    lines["at"] = lines.order_id.map(at)
    known = lines[(lines["at"] >= "2019-01-01") & (lines["at"] < "2024-10-01")].groupby("product_id").quantity.sum() / 23
    sold = lines[(lines["at"] >= "2024-10-01") & (lines["at"] < "2025-01-01")].groupby("product_id").quantity.sum()
    assert {r["product_id"]: r["sold"] for r in found if r["sold"]} == {int(k): int(v) for k, v in sold.items() if v and k in {r["product_id"] for r in found}}
    error, plain = (sum(abs(f - r["sold"]) for r, f in ((r, g(r)) for r in found)) for g in (lambda r: r["forecast"], lambda r: known.get(r["product_id"], 0)))
    assert error <= 1.1 * plain
    earlier = tables[0].groupBy("id").agg({"created_at": "min"}).where("`min(created_at)` < '2024-10-01'").select("id")
    again = fulfilment.forecast_demand(tables[0].join(earlier, "id", "left_semi"), *tables[1:], "2019-01-01", "2024-10-01")
    assert {r["product_id"]: r["forecast"] for r in again.collect()} == {r["product_id"]: r["forecast"] for r in found}


def test_pairs_one_typing_error_apart(spark):
    # Made up for the test.
    emails = ["anna@example.org", "ana@example.org", "anan@example.org", "anna@example.org ", "ANNA@example.rog", "bnna@example.org", "nnaa@example.org", "", "a", "é", None]
    rows = [(i, None, " Ann " if i % 2 else "ann", "O", e, None) for i, e in enumerate(emails)] + [(90, None, "Bob", "O", emails[1], None), (91, None, None, "O", emails[1], None)]
    found = {(r["id_a"], r["id_b"]): (r["email_a"], r["email_b"]) for r in probable_duplicates(spark.createDataFrame(rows, SHOPPERS)).collect()}
    assert sorted(found) == [(0, 1), (0, 2), (0, 4), (0, 5), (1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (7, 8), (7, 9), (8, 9)]
    assert found[3, 4] == ("anna@example.org", "anna@example.rog")


def test_each_shortened_email_is_made_and_shuffled_once(spark):
    # Made up for the test.
    emails = ["anna@example.org", "annna@example.org", "", "é"]
    people = [(i, None, "Ann", "O", e, None) for i, e in enumerate(emails * 2)]
    forms = shortened(spark.createDataFrame([(e,) for e in emails], "email string")).collect()
    expected = {(e, form) for e in emails for form in [e, *(e[:i] + e[i + 1 :] for i in range(len(e)))]}
    assert len(forms) == len(expected) and {(r["email"], r["form"]) for r in forms} == expected
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        found = probable_duplicates(spark.createDataFrame(people, SHOPPERS))
        assert len(found.collect()) == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate explode") == 1
