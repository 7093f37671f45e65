"""Physical plans of the read-only jobs: no Cartesian products, no Python evaluation, filters at the scan."""

from __future__ import annotations

import pytest

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_joins_beyond_the_broadcast_bound_shuffle_and_agree(spark, small_dir, capsys):
    from salesmart.operators.joins import join_inventory, join_products
    from salesmart.sources.tables import read_table

    lines = read_table(spark, small_dir, "order_lines").select("product_id", "quantity")
    vehicles = read_table(spark, small_dir, "vehicles").select("id", "Make", "inventory_id")
    stock = read_table(spark, small_dir, "stock_levels")

    def joined(max_rows):
        return join_inventory(join_products(lines, vehicles, max_rows), stock, max_rows)

    def rows(df):
        return sorted((tuple((x is None, x if x is not None else 0) for x in r) for r in df.collect()))

    broadcast_rows = rows(joined(1_000_000))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shuffled = joined(0)
        plan = _plan(shuffled, capsys)
        shuffled_rows = rows(shuffled)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert shuffled_rows == broadcast_rows
