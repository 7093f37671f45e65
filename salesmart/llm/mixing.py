"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight (Efraimidis and
Spirakis); the documents of a source in key order form a weighted random sample of any
length. A source first gives as many complete epochs as its target holds; the rest of the
target is the prefix of the key order whose sizes come nearest to it.

No source is ever sorted as a whole. Keys fall into about sqrt(n) narrow bins whose sizes
are summed on the map side; only the documents of the one bin in which a source's prefix
ends are put in order. What leaves that step is one row per source, so the texts
themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import WORD, read_corpus, stored, text_of
from salesmart.operators.joins import broadcast_if_bounded

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2


def quality_weight(text: Column, size: Column) -> Column:
    """From 0.25 to 1: lower the more markup symbols a text has per word."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return F.greatest(F.lit(0.25), F.lit(1.0) - symbols / F.greatest(size, F.lit(1)))


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. The total is shared
    by weight; what would exceed ``max_epochs`` times a source's size is shared again among
    the others. In order of size per weight the sources that reach their limit come first,
    so the common level is the highest that any remainder of the list allows.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(total_share)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "limit", "level")
    )


def mix_plan(docs: DataFrame, seed: int = 17, **target_options) -> DataFrame:
    """Add the struct column ``mix`` to ``docs``: size, source_size, target and copies.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns pass through. ``copies``
    says how often the mix holds the document. Null and blank texts have size 0. Rows equal
    in id and text are taken or left together. The same rows give the same mix on any
    cluster, in any order.
    """
    text = text_of()
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    measured = F.struct(size.alias("size"), (-F.log(uniform) / quality_weight(text, size)).alias("key"))
    slim = stored(docs.select("source", measured.alias("m")).select("source", "m.*"), "mix-sizes")

    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = stored(
        source_targets(sizes, **target_options)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("bins", F.ceil(F.sqrt("n"))),
        "mix-sources",
    )

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        renamed = right.withColumnRenamed("source", "_of")
        return left.join(broadcast_if_bounded(renamed), F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")

    key_bin = F.floor(F.col("key") * F.col("bins"))
    in_bins = with_source(slim, sources.select("source", "bins", "rest")).withColumn("bin", key_bin)
    in_order = Window.partitionBy("source").orderBy("bin")
    last_bins = (
        in_bins.groupBy("source", "bin", "rest").agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(in_order))
        .where((F.col("upto") > F.col("rest")) & (F.col("rest") > 0))
        .groupBy("source")
        .agg(F.min("bin").alias("last_bin"), F.min(F.col("upto") - F.col("size")).alias("before"))
    )
    last_bins = stored(last_bins, "mix-bins")
    within = Window.partitionBy("source").orderBy("key")
    last_keys = (
        with_source(in_bins, last_bins)
        .where(F.col("bin") == F.col("last_bin"))
        .groupBy("source", "key", "rest", "before").agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(within))
        .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source").agg(F.max("key").alias("last_key"))
    )
    bounds = sources.join(last_bins.withColumnRenamed("source", "_b"), F.col("source").eqNullSafe(F.col("_b")), "left")
    bounds = bounds.join(last_keys.withColumnRenamed("source", "_k"), F.col("source").eqNullSafe(F.col("_k")), "left")
    bounds = stored(bounds.select("source", F.struct("source_size", "target", "epochs", "bins", "last_bin", "last_key").alias("_source")), "mix-bounds")

    m, s = F.col("_measured"), F.col("_source")
    at = F.floor(m["key"] * s["bins"])
    chosen = (at < s["last_bin"]) | ((at == s["last_bin"]) & (m["key"] <= s["last_key"]))
    copies = s["epochs"] + F.coalesce(chosen, F.lit(False)).cast("long")
    return (
        with_source(docs.withColumn("_measured", measured), bounds)
        .withColumn("mix", F.struct(m["size"].alias("size"), s["source_size"].alias("source_size"), s["target"].alias("target"), copies.alias("copies")))
        .drop("_measured", "_source")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix holds it, with the columns of ``docs``."""
    planned = mix_plan(docs, **options)
    copies = F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))
    return planned.where(F.col("mix.copies") > 0).withColumn("_copy", copies).select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text", "source")
    return mix_plan(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
    )
