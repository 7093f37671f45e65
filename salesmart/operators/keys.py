"""Key management: dense ids, current versions per key, keyed upserts and email grouping.

* ``assign_dense_ids`` numbers rows gap-free in key order, as auto-increment would,
  without a single-partition window: rows are cut into key ranges at quantiles of the
  key, each range is numbered by its own window, and each range's offset is the row
  count of all ranges before it. Range bounds and offsets are computed once and used
  as literals, so a recomputed task gets exactly the same numbers.
* ``current_versions`` keeps, per key, the row landed last. Landing order is the
  file's modification time, path and row position (Parquet's ``_metadata`` columns),
  so it does not depend on how the read is split.
* ``upsert_by_key`` merges a batch into a keyed Parquet table partitioned by a hash
  bucket of the key, replacing only the buckets the batch touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import email_key

LANDING_ORDER = "_landing_order"


# ---------------------------------------------------------------------------
# Dense ids


def _range_bounds(df: DataFrame, key: str, ranges: int) -> list:
    """Approximate quantiles of ``key`` as range bounds (sorted, distinct); at most ``ranges - 1``."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 10 * ranges)
    row = df.agg(F.percentile_approx(key, probs, accuracy).alias("q")).first()
    qs = row["q"] if row is not None and row["q"] is not None else []
    return sorted({q for q in qs if q is not None})


def _range_index(key: Column, bounds: list) -> Column:
    """Index of the key range holding ``key``: the number of bounds strictly below it.

    A balanced decision tree over the sorted bounds, so each row makes about
    ``log2(len(bounds))`` comparisons however many ranges there are.
    """

    def below(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > F.lit(bounds[mid]), below(mid + 1, hi)).otherwise(below(lo, mid))

    return below(0, len(bounds))


def _per_range(values: list, index: Column, data_type: T.DataType) -> Column:
    """``values[index]`` from a literal array (index 0 is the first value)."""
    return F.element_at(F.array(*[F.lit(v).cast(data_type) for v in values]), index + 1)


def assign_dense_ids(df: DataFrame, key: str, start_after: int, new_col: str = "new_id", ranges: int | None = None) -> DataFrame:
    """Number rows ``start_after + 1 .. start_after + n`` in ascending ``key`` order, gap-free.

    Rows sharing a key must be exact copies (their relative order cannot be seen). Null
    keys sort first.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    bounds = _range_bounds(df.filter(F.col(key).isNotNull()), key, ranges)
    # Range 0 holds the null keys; ranges 1.. hold the keys in ascending order.
    ranged = df.withColumn(
        "_range", F.when(F.col(key).isNull(), F.lit(0)).otherwise(_range_index(F.col(key), bounds) + 1)
    )
    counts = {r["_range"]: r["n"] for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], start_after
    for idx in range(len(bounds) + 2):
        offsets.append(running)
        running += counts.get(idx, 0)
    w = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first())
    offset = _per_range(offsets, F.col("_range"), T.LongType())
    numbered = ranged.withColumn(new_col, (offset + F.row_number().over(w)).cast(T.LongType()))
    return numbered.select(new_col, *df.columns)


def with_prior_max(df: DataFrame, key: str, value: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` among rows whose ``key`` is strictly smaller.

    A running maximum in global key order without a single-partition window: rows are
    cut into key ranges at quantiles of the key, each range takes its running maximum
    by its own window, and the maximum of all earlier ranges (one value per range,
    computed once and used as a literal) is folded in. Rows with a null key are dropped.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    keyed = df.filter(F.col(key).isNotNull())
    data_type = df.schema[value].dataType
    bounds = _range_bounds(keyed, key, ranges)
    ranged = keyed.withColumn("_range", _range_index(F.col(key), bounds))
    per_range = ranged.groupBy("_range").agg(F.max(value).alias("m"), F.max(value).cast("string").alias("text"))
    maxima = {r["_range"]: (r["m"], r["text"]) for r in per_range.collect()}
    earlier: list[str | None] = []
    best, best_text = None, None
    for idx in range(len(bounds) + 1):
        earlier.append(best_text)
        m, text = maxima.get(idx, (None, None))
        if m is not None and (best is None or m > best):
            best, best_text = m, text
    within = F.max(value).over(
        Window.partitionBy("_range").orderBy(F.col(key)).rangeBetween(Window.unboundedPreceding, -1)
    )
    combined = F.greatest(within, _per_range(earlier, F.col("_range"), data_type))
    return ranged.withColumn(out_col, combined).drop("_range")


def with_prior_sum(df: DataFrame, group: str, order: Sequence[str], value: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows of the same ``group`` that come before in ``order``.

    ``order`` must tell the rows of a group apart; its first column is numeric. A group is cut
    into ranges of that column, which are summed on their own first, so a group that holds much
    of the table is spread over tasks.
    """
    if ranges is None:
        ranges = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = df.withColumn("_range", _range_index(F.col(order[0]), _range_bounds(df, order[0], ranges)))
    sums = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(group, "_range", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    within = F.sum(value).over(Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    joined = ranged.join(sums, [group, "_range"])
    return joined.withColumn(out_col, F.col("_earlier") + F.coalesce(within, F.lit(0))).select(*df.columns, out_col)


# ---------------------------------------------------------------------------
# Versions


def with_landing_order(scan: DataFrame) -> DataFrame:
    """Add a sortable landing position: dated folder and part file by path, then row position.

    Modification times are left out, since the tasks of one write finish in any order.
    """
    order = F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )
    return scan.withColumn(LANDING_ORDER, order)


def current_versions(rows: DataFrame, key: str, order: str = LANDING_ORDER) -> DataFrame:
    """Per key, the row with the greatest ``order`` (the one landed last); ``order`` is dropped."""
    cols = [c for c in rows.columns if c != order]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def key_bucket(*key: Column, buckets: int) -> Column:
    """A stable hash bucket of the key columns, used to partition a keyed table."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast(T.IntegerType())


def upsert_by_key(
    batch: DataFrame, table_path: str, key: str | Sequence[str], staging_root: str, buckets: int = 64
) -> None:
    """Merge ``batch`` (one row per key) into the keyed Parquet table at ``table_path``.

    ``key`` is one column or several. Stored rows whose key the batch holds are replaced;
    other stored rows stay. The table is partitioned by ``bucket = hash(key) mod buckets``; only buckets the batch
    touches are read (the semi-join on the touched buckets prunes the others at run
    time) and rewritten (dynamic partition overwrite). The merged buckets are first
    staged under ``staging_root`` because a path cannot be overwritten while it is
    being read; a rerun of the same batch gives the same table. Choose ``buckets`` so a
    bucket holds roughly one file's worth of rows.
    """
    spark = batch.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    incoming = batch.withColumn("bucket", key_bucket(*[F.col(k) for k in keys], buckets=buckets))
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException:
        stored = None
    if stored is not None:
        # At most ``buckets`` rows: safe to broadcast.
        touched = F.broadcast(incoming.select("bucket").distinct())
        kept = stored.join(touched, "bucket", "left_semi").join(incoming.select(*keys), keys, "left_anti")
        merged = kept.unionByName(incoming.select(*kept.columns))
    else:
        # Nothing is stored yet, so nothing is read while writing: write the table directly.
        incoming.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(table_path)
        return
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    merged.repartition("bucket").write.partitionBy("bucket").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


# ---------------------------------------------------------------------------
# Email grouping


def canonical_by_email(shoppers: DataFrame) -> DataFrame:
    """Per shopper: the smallest id among shoppers sharing its email key (own id when the key is null)."""
    keyed = shoppers.select("id", email_key(F.col("email")).alias("email_key"))
    known = keyed.filter(F.col("email_key").isNotNull())
    smallest = known.groupBy("email_key").agg(F.min("id").alias("canonical_id"))
    alone = keyed.filter(F.col("email_key").isNull()).withColumn("canonical_id", F.col("id"))
    return known.join(smallest, "email_key").select("id", "canonical_id", "email_key").unionByName(alone)
