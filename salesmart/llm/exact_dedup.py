"""Exact de-duplication in two passes over a Bloom filter.

The first pass sets bits for every text hash and remembers those that were already set by
another hash or another task. A text that occurs twice always finds both its bits among
these. The second pass looks every row up: rows that miss a bit are certainly unique and go
straight to the result, only the others are shuffled and compared by their full SHA-256.

A filter that has reached its largest size lets more unique rows be shuffled with the
repeated ones; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bloom import found_in
from salesmart.llm.common import read_corpus, stored, text_of

def text_key(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space, as lower-case hex."""
    return F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group of equal texts it is in.

    Texts are equal when they are after removing ASCII white space; null counts as empty.
    The row with the longest original text, then the smallest ``doc_id`` (null last) stays.
    Of rows equal in id and length as well, exactly one is marked as kept.
    """
    text = text_of()
    slim = stored(docs.select("doc_id", text_key(text).alias("text_sha256"), F.length(text).alias("n")), "text-keys")
    marked = slim.withColumn("again", found_in(slim.select("text_sha256"), slim.count(), least=2)(F.col("text_sha256")))
    unique = marked.where(~F.col("again")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    rows = marked.where("again").groupBy("text_sha256", "doc_id", "n").agg(F.count("*").alias("copies"))
    order = F.struct((-F.col("n")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = rows.groupBy("text_sha256").agg(F.min(order).alias("best"), F.sum("copies").alias("group_size"))
    is_best = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n") == -F.col("best.n"))
    repeated = (
        rows.join(groups, "text_sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (is_best & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )
    return unique.unionByName(repeated)


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``exact_groups``.

    Rows that can't have a copy are never shuffled. Copies are reduced to one row per task
    before the others meet.
    """
    text = text_of("row.text")
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", text_key(text))
    hashes = stored(keyed.select("key"), "text-keys")
    marked = keyed.withColumn("again", found_in(hashes, hashes.count(), least=2)(F.col("key")))
    order = F.struct(-F.length(text), F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    repeated = marked.where("again").groupBy("key").agg(F.min_by("row", order).alias("row"))
    return marked.where(~F.col("again")).select("row.*").unionByName(repeated.select("row.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays for it."""
    return exact_groups(read_corpus(spark, tables_dir).select("doc_id", "text"))
