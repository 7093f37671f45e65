"""Estimates against exact counts within their stated bounds, and current versions against a brute force."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from oracle import duckdb_rows
from salesmart.plans import quality_checks as qc

FOLDERS = ["sf0.001", "odd"]


def _within(estimate: float, exact: float, rel: float, exact_below: int | None = None) -> bool:
    if exact_below is not None and exact <= exact_below:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_buyers_within_bound(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["order_date"].isoformat(): r["buyers"] for r in qc.approx_daily_active_buyers(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        "SELECT created_at::DATE::VARCHAR, count(DISTINCT user_id) FROM car_orders "
        "WHERE created_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1",
    )
    exact = dict(rows)
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d], 0.05, 100) for d in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_per_vehicle_within_bound(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["product_id"]: r["buyers"] for r in qc.approx_distinct_buyers_per_vehicle(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        "SELECT l.product_id, count(DISTINCT o.user_id) FROM order_lines l JOIN car_orders o ON o.id = l.order_id "
        "WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL GROUP BY 1",
    )
    exact = dict(rows)
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k], 0.05, 100) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_emails_within_bound(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = qc.approx_distinct_emails(spark, tables).first()["distinct_emails"]
    _, rows = duckdb_rows(
        tables,
        "SELECT count(DISTINCT lower(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) FROM shoppers",
    )
    assert _within(got, rows[0][0], 0.02)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_total_quantiles_rank_error(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    orders = pq.read_table(os.path.join(tables, "car_orders.parquet")).to_pandas()
    orders = orders[orders["total"].notna()].copy()
    key = orders["payment"].map(lambda p: None if p is None else p.strip(" \t\n\r\f\v").lower())
    orders["key"] = key
    result = qc.approx_order_total_quantiles(spark, tables).collect()
    assert len(result) == orders["key"].nunique(dropna=False)
    for r in result:
        grp = orders[orders["key"].isna()] if r["payment"] is None else orders[orders["key"] == r["payment"]]
        totals = grp["total"].astype(float).to_numpy()
        n = len(totals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = (totals < v).sum() / n
            at_or_below = (totals <= v).sum() / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (r["payment"], q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_versions_keep_last_landed_row(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    orders = pq.read_table(os.path.join(tables, "car_orders.parquet")).to_pandas()
    expected = orders.drop_duplicates("id", keep="last").sort_values("id").reset_index(drop=True)
    got = qc.dedup_order_versions(spark, tables).toPandas().sort_values("id").reset_index(drop=True)
    assert list(got.columns) == ["id", "user_id", "total", "payment", "created_at"]
    assert len(got) == len(expected)
    pd.testing.assert_frame_equal(
        got.astype(str), expected[got.columns].astype(str), check_dtype=False
    )
