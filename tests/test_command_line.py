"""The command line runs the scheduled jobs and rejects bad run dates before doing anything."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart.__main__ import main
from salesmart.schemas import VEHICLES
from salesmart.sources import lake


def test_ingest_and_rerun_from_the_command_line(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    args = ["ingest", "--tables", small_dir, "--table", "vehicles", "--lake", root, "--run-date", "2023-06-30"]
    assert main(args) == 0
    assert main(args) == 0
    from salesmart.plans.lake_jobs import landed_schema

    stored = lake.read_partition(spark, f"{root}/vehicles", landed_schema("vehicles"), "2023-06-30")
    source = spark.read.schema(VEHICLES).parquet(os.path.join(small_dir, "vehicles.parquet"))
    assert stored.count() == source.count()


def test_bad_run_date_is_rejected(small_dir):
    with pytest.raises(ValueError):
        main(["ingest", "--tables", small_dir, "--table", "vehicles", "--lake", "/nonexistent", "--run-date", "2023-6-30"])


def test_quality_summary_prints(spark, small_dir, capsys):
    assert main(["quality", "--tables", small_dir]) == 0
    assert "foreign_key" in capsys.readouterr().out
