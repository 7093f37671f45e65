"""Vehicles ordered together, and differences between two tables, on hand-built rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from salesmart.operators import baskets, joins
from salesmart.operators.baskets import PAIRS_PER_ROW, also_bought, order_contents, pair_counts
from salesmart.operators.reconcile import disagreements

LINES = "order_id long, product_id long, quantity int"


def test_partners_by_number_of_orders(spark):
    orders = {1: [1, 2, 3], 2: [1, 2, 2, 99], 3: [1, 3], 4: [1], 5: [4], 6: [99, 4], 7: [None, 3, 2]}
    lines = spark.createDataFrame([(o, v, -1) for o, own in orders.items() for v in own] + [(None, 1, 1), (None, 4, 1)], LINES)
    found = also_bought(lines, spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 5)], "id long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2, 2, 0.5), (1, 2, 3, 2, 0.5), (2, 1, 1, 2, 2 / 3), (2, 2, 3, 2, 2 / 3), (3, 1, 1, 2, 2 / 3), (3, 2, 2, 2, 2 / 3)
    ]


def test_an_order_of_thousands_of_vehicles(spark):
    n = 3000
    lines = spark.createDataFrame([(1, v, 1) for v in range(n)] + [(2, n - 1, 1), (2, 0, 1)], LINES)
    vehicles = spark.range(n)
    counted = pair_counts(order_contents(lines, vehicles)).groupBy("together").count().collect()
    assert dict(map(tuple, counted)) == {1: n * (n - 1) // 2 - 1, 2: 1}
    best = {r["vehicle_id"]: r for r in also_bought(lines, vehicles).where("rank = 1").collect()}
    assert len(best) == n and best[0]["partner_id"] == n - 1 and best[1]["partner_id"] == 0 and best[1]["share"] == 1.0


def test_more_pairs_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    n = 120
    lines = spark.createDataFrame([(1, v, 1) for v in range(n)], LINES)
    counted = pair_counts(order_contents(lines, spark.range(n)))
    tasks = math.ceil(n * (n - 1) / 2 / (50 * PAIRS_PER_ROW))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2
    assert counted.count() == n * (n - 1) // 2


def test_orders_of_any_size_are_paired_and_only_large_ones_dealt_again_once(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_VEHICLES", 9)
    sizes = [1, 2, baskets.SMALL_ORDER, baskets.SMALL_ORDER + 1, 40]
    orders = [range(i, i + n) for i, n in enumerate(sizes)]
    lines = spark.createDataFrame([(i, v, 1) for i, own in enumerate(orders) for v in [*own, own[0]]], LINES)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        counted = pair_counts(order_contents(lines, spark.range(60)))
        found = {(r["vehicle"], r["partner"]): r["together"] for r in counted.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == Counter(pair for own in orders for pair in combinations(own, 2))
    plan = counted._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert len([line for line in plan if "REPARTITION_BY" in line and "ReusedExchange" not in line]) == 2
    assert any("REPARTITION_BY_NUM" in line for line in plan)  # few rows that make many pairs are not merged into one task


def test_disagreements_name_the_columns(spark):
    schema = "id long, a string, b int"
    source = spark.createDataFrame([(1, "x", 1), (2, None, None), (3, "x", None), (4, "x ", 5), (5, None, 1)], schema)
    stored = spark.createDataFrame([(1, "x", 1), (2, None, None), (3, "x", 0), (4, "x", 6)], schema)
    found = disagreements(source, stored, "id", ["a", "b"]).collect()
    assert sorted(map(tuple, found)) == [(3, "changed", "b"), (4, "changed", "a,b"), (5, "missing", None)]
    assert disagreements(source, source, "id", ["a", "b"]).isEmpty()
