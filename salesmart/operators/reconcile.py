"""Compare a stored table with its source, row by row and column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def disagreements(source: DataFrame, stored: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """One row per ``key`` of ``source`` that ``stored`` lacks or holds with other values.

    ``status`` is 'missing' or 'changed', ``changed_columns`` names the columns that differ, in
    the order of ``compared``. Nulls equal each other. Both tables have one row per key.
    """
    held = stored.select(F.col(key), F.struct(*compared).alias("held"))
    joined = source.select(key, *compared).join(held, key, "left")
    changed = F.concat_ws(",", *(F.when(~F.col(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in compared))
    missing = F.col("held").isNull()
    found = joined.select(key, F.when(missing, "missing").otherwise("changed").alias("status"), F.when(~missing, changed).alias("changed_columns"))
    return found.where((F.col("status") == "missing") | (F.col("changed_columns") != ""))
