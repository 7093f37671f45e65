"""Properties: results do not depend on partitioning, incremental loads compose, parsing follows its rule."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.operators import forex as fx
from salesmart.plans import lake_jobs
from salesmart.schemas import CAR_ORDERS, FX_PAIRS
from salesmart.sources import lake
from salesmart.sources.tables import read_table


def test_two_incremental_loads_equal_one_full_load(spark, small_dir):
    orders = read_table(spark, small_dir, "car_orders")
    cut = orders.approxQuantile("id", [0.5], 0.0)[0]
    split_root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    lake_jobs.ingest_incremental(spark, orders.filter(orders.id <= cut), split_root, "car_orders", "2023-06-29")
    lake_jobs.ingest_incremental(spark, orders, split_root, "car_orders", "2023-06-30")
    full_root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    lake_jobs.ingest_incremental(spark, orders, full_root, "car_orders", "2023-06-30")

    def rows(root):
        return sorted(tuple(r) for r in lake.drop_partition_columns(lake.read_lake(spark, f"{root}/car_orders", CAR_ORDERS)).collect())

    assert rows(split_root) == rows(full_root)


def _pairs_rule(base: str, with_pairs: str) -> set[tuple[str, str]]:
    """The configuration rule stated plainly: split on white space, upper-case, drop the base itself."""
    b = base.strip().upper()
    return {(b, c.upper()) for c in with_pairs.split() if c.upper() != b}


codes = st.sampled_from(["EUR", "usd", "Gbp", "JPY", "chf", "CAD", "nzd"])
blanks = st.sampled_from([" ", "  ", "\t", " \t "])


@settings(max_examples=25, deadline=None)
@given(
    base=st.sampled_from(["EUR", " usd", "GBP "]),
    parts=st.lists(st.tuples(blanks, codes), min_size=0, max_size=6),
    tail=blanks,
)
def test_pair_configuration_follows_its_rule(spark, base, parts, tail):
    with_pairs = "".join(b + c for b, c in parts) + tail
    df = spark.createDataFrame([(base, with_pairs)], FX_PAIRS)
    got = {tuple(r) for r in fx.pair_rows(df).collect()}
    assert got == _pairs_rule(base, with_pairs)
