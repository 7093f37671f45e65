"""Generated tables: repeatable, independent of partitioning, valid against the constraints, usable by the report."""

from __future__ import annotations

from salesmart.generate import tables as G
from salesmart.operators import quality as Q


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_generation_is_repeatable_and_split_independent(spark):
    a = G.generate_orders(spark, 500, 50, seed=11)
    b = G.generate_orders(spark, 500, 50, seed=11).repartition(7)
    c = G.generate_orders(spark, 500, 50, seed=12)
    assert _rows(a) == _rows(b)
    assert _rows(a) != _rows(c)


def test_generated_tables_pass_the_constraints(spark):
    t = G.generate_sales_tables(spark, 400)
    summary = Q.constraint_summary(t).collect()
    assert {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in summary if r["violations"]} == {}
    for name, cols in Q.TEXT_BOUNDS.items():
        assert Q.text_bound_violations(name, t[name], cols).count() == 0
    lines = t["order_lines"].collect()
    assert all(1 <= r["quantity"] <= 10 for r in lines)
    addresses = t["shopper_addresses"].collect()
    assert all(len(r["postcode"]) == 5 and "\n" in r["address"] for r in addresses)


def test_hot_share_concentrates_lines_on_one_vehicle(spark):
    t = G.generate_sales_tables(spark, 2_000, hot_share=0.33)
    lines = t["order_lines"]
    share = lines.filter("product_id = 1").count() / lines.count()
    assert 0.30 < share < 0.37
    orders = t["car_orders"]
    assert 0.30 < orders.filter("user_id = 1").count() / orders.count() < 0.37
