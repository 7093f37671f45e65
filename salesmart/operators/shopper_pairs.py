"""Shopper accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compared(column: str) -> Column:
    """Without surrounding white space of any kind, in lower case."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def neighbours_swapped(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters of ``a``, exchanged, give ``b``."""
    return F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b,
    )


def shortened(emails: DataFrame) -> DataFrame:
    """Each email as a ``form`` of its own and with any one character left out, every form once.

    Leaving out any of several equal neighbours gives the same text, so only the last of them is.
    """
    places = emails.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("email"))))  # 0 leaves the email whole
    at, rest = F.col("at"), F.substring("email", F.col("at") + 1, F.length("email"))
    last = (at == 0) | (F.substring("email", at, F.lit(1)) != F.substring(rest, 1, 1))
    form = F.when(at == 0, F.col("email")).otherwise(F.concat(F.substring("email", F.lit(1), at - 1), rest))
    return places.where(last).withColumn("form", form).drop("at")


def probable_duplicates(shoppers: DataFrame) -> DataFrame:
    """Pairs of shoppers with equal names whose emails differ by one typing error.

    Two such emails become equal when one character is left out of one or both. So every email
    is looked up by itself and by all its shortened forms, never against all shoppers of a
    common name. Equal emails of one name are looked up once.
    """
    people = shoppers.select("id", compared("firstname").alias("first"), compared("lastname").alias("last"), compared("email").alias("email"))
    emails = people.where("email is not null").select("first", "last", "email").distinct()
    several = emails.groupBy("first", "last").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    emails = emails.join(several, ["first", "last"], "left_semi")
    forms = shortened(emails).select(F.xxhash64("first", "last", "form").alias("key"), "first", "last", "email")
    # Both sides are alike, so that Spark shuffles the forms once; the number comes first, as it sorts faster than names.
    alike = F.expr("a.key = b.key and a.first = b.first and a.last = b.last")
    near = forms.alias("a").join(forms.alias("b"), alike).where("a.email < b.email").select("a.first", "a.last", "a.email", F.col("b.email").alias("other")).distinct()
    one_error = (F.levenshtein("email", "other", 1) == 1) | neighbours_swapped(F.col("email"), F.col("other"))
    near = near.where(one_error)
    one = people.select(F.col("id").alias("id_1"), "first", "last", "email")
    two = people.select(F.col("id").alias("id_2"), "first", "last", F.col("email").alias("other"))
    pairs = near.join(one, ["first", "last", "email"]).join(two, ["first", "last", "other"])
    ordered = F.col("id_1") < F.col("id_2")
    return pairs.select(
        F.least("id_1", "id_2").alias("id_a"), F.greatest("id_1", "id_2").alias("id_b"),
        F.when(ordered, F.col("email")).otherwise(F.col("other")).alias("email_a"), F.when(ordered, F.col("other")).otherwise(F.col("email")).alias("email_b"),
    )
