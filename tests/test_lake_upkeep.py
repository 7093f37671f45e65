"""The order history, erased shoppers and merged files on small hand-built lakes."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from salesmart.operators import history, retention
from salesmart.schemas import CAR_ORDERS, ORDER_ENTRIES, PARTITION_COLUMNS, SHOPPER_ADDRESSES, SHOPPERS
from salesmart.sources import lake, upkeep


def files_in(path: str) -> set[str]:
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


NIGHTS = [dt.datetime(2024, 1, night, 2) for night in range(1, 6)]
A, B = (7, None, "EUR", "cash", None), (7, None, "EUR", "cash ", None)
#: Entry, order, values and night. Order 1 returns to earlier values, order 2 never changes.
ENTRIES = [(10, 1, A, 0), (11, 2, B, 0), (12, 1, A, 1), (13, 1, B, 2), (13, 1, B, 2), (14, 1, A, 2), (15, 2, B, 3), (16, 3, A, 4), (17, 1, A, 4)]
VERSIONS = [
    (1, 1, *A, NIGHTS[0], NIGHTS[2], False), (1, 2, *B, NIGHTS[2], NIGHTS[2], False), (1, 3, *A, NIGHTS[2], None, True),
    (2, 1, *B, NIGHTS[0], None, True), (3, 1, *A, NIGHTS[4], None, True),
]


@pytest.mark.parametrize("loads", [[[0, 1, 2, 3, 4]], [[0], [1], [2], [3], [4]], [[0, 1], [0, 1], [1], [2, 3], [2], [4], [4]]])
def test_history_does_not_depend_on_the_loads(spark, loads):
    path = tempfile.mkdtemp(prefix="history-", dir="/tmp") + "/orders"
    for nights in loads:
        rows = [(seq, i, *values, NIGHTS[night]) for seq, i, values, night in ENTRIES if night in nights]
        history.extend_history(spark.createDataFrame(rows, ORDER_ENTRIES), path)
    assert sorted(map(tuple, history.read_history(spark, path).collect()), key=lambda r: r[:2]) == VERSIONS


def test_erased_data_is_in_no_file_of_any_snapshot(spark):
    root = tempfile.mkdtemp(prefix="retention-", dir="/tmp")
    old, new = dt.datetime(2020, 5, 1), dt.datetime(2023, 1, 1)
    # Made up for the test.
    people = [(i, f"user{i}", f"First{i}", " Last", f"u{i}@example.org", new if i == 4 else old) for i in range(1, 6)]
    places = [(10 * i, i, f"street {i}", None, "01234", "FR") for i in (1, 1, 2, 3)] + [(90, None, "nowhere", None, None, None), (91, 77, "unknown", None, None, None)]
    shoppers, orders = spark.createDataFrame(people, SHOPPERS), [(1, 1, None, None, old), (2, 2, None, None, new), (3, 3, None, None, None), (4, None, None, None, new)]
    for day, known in (("2023-01-31", places[:2]), ("2023-02-28", places)):
        lake.land_snapshot(shoppers, root, "shoppers", day)
        lake.land_snapshot(spark.createDataFrame(known, SHOPPER_ADDRESSES), root, "shopper_addresses", day)
    dormant = retention.dormant_shoppers(shoppers, spark.createDataFrame(orders, CAR_ORDERS), "2022-01-01")
    assert sorted(r["id"] for r in dormant.collect()) == [1, 5]
    paths = f"{root}/shoppers", f"{root}/shopper_addresses"
    assert retention.erase_shoppers(spark, *paths, dormant) == 4
    contents = " ".join(str(pq.ParquetFile(f).read().to_pylist()) for f in files_in(root))
    assert "user2" in contents and not any(found in contents for found in ("user1", "First5", "u1@", "street 1"))
    kept = files_in(root)
    assert retention.erase_shoppers(spark, *paths, dormant) == 0 and files_in(root) == kept
    assert lake.read_partition(spark, paths[1], SHOPPER_ADDRESSES, "2023-01-31").count() == 0
    stored = lake.read_snapshot_as_of(spark, paths[0], retention.STORED_SHOPPERS, "2023-02-28")
    found = retention.shoppers_with_addresses(stored, lake.read_snapshot_as_of(spark, paths[1], SHOPPER_ADDRESSES, "2023-02-28"))
    expected = {i: (*(row[1:5] if i not in (1, 5) else [None] * 4), row[5], i in (1, 5), int(i in (2, 3))) for i, row in enumerate(people, 1)}
    assert {r["id"]: tuple(r)[1:] for r in found.collect()} == expected


@pytest.fixture
def small_files(spark):
    """Three days of orders: four files, one file, and four without a date."""
    path = tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/orders"
    rows = [(i, 1, None, "cash", dt.datetime(2024, 1, 1 + (i == 9))) if i < 10 else (i % 12, None, None, "é", None) for i in range(20)]
    orders = spark.createDataFrame(rows, CAR_ORDERS).selectExpr("*", "date_format(created_at, 'yyyy') year", "date_format(created_at, 'MM') month", "date_format(created_at, 'dd') day")
    orders.repartition(4, "id").write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    return path, lake.lake_schema(CAR_ORDERS), sorted(orders.collect(), key=str)


def content(spark, path, schema):
    return sorted(spark.read.schema(schema).parquet(path).collect(), key=str)


def test_small_files_are_merged_once(spark, small_files):
    path, schema, rows = small_files
    alone = {f for f in files_in(path) if "day=02" in f}
    assert upkeep.compact(spark, path, schema, PARTITION_COLUMNS) == [("2024", "01", "01"), (None, None, None)]
    merged = files_in(path)
    assert len(merged) == 3 and alone < merged and content(spark, path, schema) == rows
    assert upkeep.compact(spark, path, schema, PARTITION_COLUMNS) == [] and files_in(path) == merged


def test_a_stopped_merge_loses_and_repeats_nothing(spark, small_files, monkeypatch):
    path, schema, rows = small_files

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:  # before the exchange
        stopped.setattr(upkeep, "exchange", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.compact(spark, path, schema, PARTITION_COLUMNS)
    assert content(spark, path, schema) == rows
    shutil.rmtree(f"{path}/year=2024/month=01/day=01")  # in the middle of it
    upkeep.compact(spark, path, schema, PARTITION_COLUMNS)
    assert content(spark, path, schema) == rows
    upkeep.compact(spark, path, schema, PARTITION_COLUMNS)
    assert content(spark, path, schema) == rows


def test_nothing_is_replaced_by_other_row_counts(spark, small_files):
    path, schema, rows = small_files
    own = spark.read.schema(schema).parquet(path)
    with pytest.raises(RuntimeError):
        upkeep.replace_partitions(own.where("id != 3"), path, schema, PARTITION_COLUMNS, upkeep.partition_counts(own, PARTITION_COLUMNS))
    assert content(spark, path, schema) == rows
