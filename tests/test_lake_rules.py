"""Lake landing, incremental loads and snapshot reads on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest

from salesmart.operators import keys
from salesmart.plans import lake_jobs
from salesmart.schemas import CAR_ORDERS, VEHICLES
from salesmart.sources import lake
from salesmart.sources.tables import read_table


def _vehicles(spark, rows):
    return spark.createDataFrame(rows, VEHICLES)


VEHICLE_ROWS = [
    (1, 2007, "Acme", "Swift", "Sedan", decimal.Decimal("100.00"), 'x, "quoted"\r\nsecond line', dt.date(2000, 1, 1), 10),
    (2, None, "acme ", "Ünïcode", "SUV", None, "", dt.date(2000, 1, 2), None),
    (3, 2020, "Bolt", "Haul", "Van", decimal.Decimal("5.50"), None, dt.date(2000, 1, 3), 11),
]


def test_snapshot_rerun_replaces_only_its_partition(spark):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    v = _vehicles(spark, VEHICLE_ROWS)
    path = lake_jobs.ingest_snapshot(v, root, "vehicles", "2000-06-29")
    lake_jobs.ingest_snapshot(v, root, "vehicles", "2000-06-30")
    lake_jobs.ingest_snapshot(v, root, "vehicles", "2000-06-30")
    schema = lake_jobs.landed_schema("vehicles")
    day = lake.read_partition(spark, path, schema, "2000-06-30").collect()
    before = lake.read_partition(spark, path, schema, "2000-06-29").collect()
    assert len(day) == 3 and len(before) == 3
    got = {r["id"]: r for r in day}
    assert got[1]["model_year"] == 2007 and got[1]["year"] == "2000" and got[1]["month"] == "06"
    assert got[1]["description"] == 'x, "quoted"\r\nsecond line'
    assert got[2]["description"] == "" and got[3]["description"] is None
    assert got[2]["Make"] == "acme "


@pytest.mark.parametrize("bad", ["06-30-2023", "2023-6-30", "2023-02-30", "20230630", ""])
def test_invalid_run_date_is_rejected_before_writing(spark, bad):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    with pytest.raises(ValueError):
        lake_jobs.ingest_snapshot(_vehicles(spark, VEHICLE_ROWS), root, "vehicles", bad)
    assert not lake.lake_exists(spark, f"{root}/vehicles")


def _orders(spark, ids):
    return spark.createDataFrame(
        [(i, 1, decimal.Decimal("1.00"), "cash", dt.datetime(2023, 1, 1)) for i in ids], CAR_ORDERS
    )


def test_incremental_load_into_missing_empty_and_current_lakes(spark):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    source = _orders(spark, [1, 2, 3, 3])
    first = lake_jobs.ingest_incremental(spark, source, root, "car_orders", "2023-06-30")
    assert sorted(r["id"] for r in first.collect()) == [1, 2, 3, 3]
    again = lake_jobs.ingest_incremental(spark, source, root, "car_orders", "2023-06-30")
    assert again.count() == 0
    grown = _orders(spark, [1, 2, 3, 3, 4, 0])
    nxt = lake_jobs.ingest_incremental(spark, grown, root, "car_orders", "2023-07-01")
    assert [r["id"] for r in nxt.collect()] == [4]
    stored = lake.read_lake(spark, f"{root}/car_orders", CAR_ORDERS)
    assert stored.count() == 5

    empty_root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    lake.append_partition(_orders(spark, []), empty_root, "car_orders", "2023-01-01")
    assert lake.high_water_mark(spark, f"{empty_root}/car_orders") is None
    full = lake_jobs.ingest_incremental(spark, source, empty_root, "car_orders", "2023-06-30")
    assert full.count() == 4


def test_snapshot_as_of_picks_exactly_one_snapshot(spark, capsys):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    for i, day in enumerate(["2023-01-31", "2023-02-28", "2023-03-31"]):
        lake.land_snapshot(_orders(spark, range(i + 1)), root, "car_orders", day)
    path = f"{root}/car_orders"
    assert lake.read_snapshot_as_of(spark, path, CAR_ORDERS, "2023-01-30").count() == 0
    assert lake.read_snapshot_as_of(spark, path, CAR_ORDERS, "2023-02-28").count() == 2
    picked = lake.read_snapshot_as_of(spark, path, CAR_ORDERS, "2023-03-15")
    assert picked.count() == 2 and picked.columns == CAR_ORDERS.names
    capsys.readouterr()
    picked.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan


def test_a_rerun_without_rows_empties_only_its_own_partition(spark):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    orders = spark.createDataFrame([(1, 1, None, "cash", None)], CAR_ORDERS)
    for day in ("2023-01-01", "2023-01-02"):
        lake.land_snapshot(orders, root, "car_orders", day)
    path = lake.land_snapshot(orders.limit(0), root, "car_orders", "2023-01-02")
    assert lake.read_snapshot_as_of(spark, path, CAR_ORDERS, "2023-01-01").count() == 1
    assert lake.latest_snapshot_date(spark, path, "2023-02-01").isoformat() == "2023-01-02"
    assert lake.read_snapshot_as_of(spark, path, CAR_ORDERS, "2023-02-01").count() == 0


def test_the_correction_in_the_later_part_file_wins_whatever_the_file_times(spark):
    folder = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    for part, total in ((1, "2.00"), (0, "1.00")):  # the original is written last
        row = spark.createDataFrame([(7, 1, decimal.Decimal(total), "cash", None)], CAR_ORDERS)
        row.coalesce(1).write.parquet(f"{folder}/part={part}")
    scan = keys.with_landing_order(spark.read.parquet(folder).drop("part"))
    assert [r["total"] for r in keys.current_versions(scan, "id").collect()] == [decimal.Decimal("2.00")]

def test_the_high_water_mark_comes_from_file_statistics(spark, tmp_path):
    path = str(tmp_path / "orders")
    for day, ids in (("01", "id + 5"), ("02", "id * 3"), ("03", "id")):
        rows = 0 if day == "03" else 100
        spark.range(rows).selectExpr(f"{ids} as id", "'x' as note").write.parquet(f"{path}/year=2023/month=01/day={day}")
    largest = lake.largest_in_statistics(spark, path, "id")
    assert "PushedAggregation: [MAX(id)]" in largest._jdf.queryExecution().toString()
    assert largest.first()["m"] == lake.high_water_mark(spark, path) == 297
    spark.range(3).selectExpr("cast(null as bigint) as id", "'x' as note").write.parquet(f"{path}/year=2023/month=01/day=04")
    assert lake.high_water_mark(spark, path) == 297


def test_an_incremental_load_returns_the_stored_rows(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "lake")
    _orders(spark, [1, 2]).write.parquet(source)
    lake_jobs.ingest_incremental(spark, spark.read.parquet(source), root, "car_orders", "2023-06-30")
    _orders(spark, [3]).write.mode("append").parquet(source)
    loaded = lake_jobs.ingest_incremental(spark, spark.read.parquet(source), root, "car_orders", "2023-06-30")
    _orders(spark, [4]).write.mode("overwrite").parquet(source)
    assert [(r["id"], r["year"], r["month"], r["day"]) for r in loaded.collect()] == [(3, "2023", "06", "30")]
