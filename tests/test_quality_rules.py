"""Quality checks on small hand-built inputs."""

from __future__ import annotations


def test_decimal_bound_violations_on_text_values(spark):
    from salesmart.operators.quality import decimal_bound_violations

    rows = [(1, "100.50"), (2, "99999999.99"), (3, "100000000.00"), (4, "abc"), (5, None), (6, "1.234")]
    df = spark.createDataFrame(rows, "id long, total string")
    got = sorted((r["row_id"], r["value"]) for r in decimal_bound_violations("car_orders", df, ["total"]).collect())
    assert got == [(3, "100000000.00"), (4, "abc")]


def test_rows_without_an_id_share_a_key(spark):
    from salesmart.operators.quality import duplicate_keys

    df = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (2, "d"), (2, "d")], "id long, name string")
    got = {r["row_id"]: (r["occurrences"], r["versions"]) for r in duplicate_keys("shoppers", df).collect()}
    assert got == {None: (2, 2), 2: (2, 1)}
