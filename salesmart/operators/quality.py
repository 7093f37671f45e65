"""Data-quality checks for the six sales tables.

The source schema declares NOT NULL columns, primary keys, a unique email, foreign keys
and bounded text columns. A Parquet lake enforces none of them, so these operators
return the violating rows (or their counts) instead.

Plan shape: each table is scanned once per kind of check; per-row checks are
expressed as arrays of candidate violations that are exploded in the same stage;
key checks group on the key with partial aggregation, and foreign keys are anti-joins
against the parent ids (broadcast after a size check only for parents whose size is fixed
by the catalogue; parents that grow with the data are shuffled and left to AQE).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import email_key
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

# NOT NULL columns of the source schema, per table.
NOT_NULL_RULES: dict[str, tuple[str, ...]] = {
    "car_orders": ("user_id", "total", "payment", "created_at"),
    "order_lines": ("order_id", "product_id", "quantity", "price"),
    "vehicles": ("price", "created_at", "inventory_id"),
    "stock_levels": ("quantity", "created_at"),
    "shoppers": ("username", "firstname", "lastname", "created_at"),
    "shopper_addresses": ("user_id",),
}

# Foreign keys of the source schema: (child table, column, parent table); parents are keyed by id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("car_orders", "user_id", "shoppers"),
    ("order_lines", "order_id", "car_orders"),
    ("order_lines", "product_id", "vehicles"),
    ("vehicles", "inventory_id", "stock_levels"),
    ("shopper_addresses", "user_id", "shoppers"),
)

# Text columns the source schema bounds to 255 characters, per table.
TEXT_BOUNDS: dict[str, tuple[str, ...]] = {
    "car_orders": ("payment",),
    "vehicles": ("Make", "Model", "Category"),
    "shoppers": ("username", "firstname", "lastname", "email"),
    "shopper_addresses": ("address", "city", "postcode", "country"),
}
TEXT_LIMIT = 255

KEYED_TABLES = ("car_orders", "order_lines", "vehicles", "stock_levels", "shoppers", "shopper_addresses")


def not_null_violations(table_name: str, df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """One row per distinct (table, row id, column) where a row holds null in a NOT NULL column."""
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return (
        df.select(F.col(key).alias("row_id"), F.explode(nulls).alias("column_name"))
        .select(F.lit(table_name).alias("table_name"), "row_id", "column_name")
        .distinct()
    )


def duplicate_keys(table_name: str, df: DataFrame, key: str = "id") -> DataFrame:
    """Ids occurring in two or more rows: occurrences and distinct row versions (nulls equal).

    Whole rows are compared only for ids that repeat. Rows without an id count as sharing one.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col(key).alias("_repeated"))
    per_version = df.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy(key).agg(
        F.sum("n").cast(T.LongType()).alias("occurrences"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.filter(F.col("occurrences") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("row_id"), "occurrences", "versions"
    )


# Parent tables whose size is fixed by the catalogue, not by the data volume: their ids
# may be broadcast after a size check. Other parents are joined by shuffle and left to AQE.
BOUNDED_PARENTS = frozenset({"vehicles", "stock_levels"})


def _parent_ids(parent: DataFrame, bounded: bool) -> DataFrame:
    ids = parent.select(F.col("id").alias("_pid"))
    return broadcast_if_bounded(ids, DEFAULT_BROADCAST_ROWS) if bounded else ids


def dangling_references(child: DataFrame, column: str, parent: DataFrame, bounded_parent: bool = False) -> DataFrame:
    """Child rows whose non-null ``column`` names no parent id (an anti-join on the parent ids)."""
    refs = child.filter(F.col(column).isNotNull())
    return refs.join(_parent_ids(parent, bounded_parent), refs[column] == F.col("_pid"), "left_anti")


def foreign_key_violations(
    table_name: str, child: DataFrame, column: str, parent: DataFrame, bounded_parent: bool = False
) -> DataFrame:
    """One row per distinct (table, row id, column, missing id) of a dangling reference."""
    bad = dangling_references(child.select("id", column), column, parent, bounded_parent)
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col("id").alias("row_id"),
        F.lit(column).alias("column_name"),
        F.col(column).alias("missing_id"),
    ).distinct()


def text_bound_violations(table_name: str, df: DataFrame, columns: Sequence[str], limit: int = TEXT_LIMIT) -> DataFrame:
    """Values longer than ``limit`` characters (code points): the largest length per (row id, column)."""
    too_long = F.filter(
        F.array(
            *[
                F.when(
                    F.char_length(F.col(c)) > limit,
                    F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length")),
                )
                for c in columns
            ]
        ),
        lambda x: x.isNotNull(),
    )
    exploded = df.select(F.col("id").alias("row_id"), F.explode(too_long).alias("v"))
    return exploded.groupBy("row_id", F.col("v.column_name").alias("column_name")).agg(
        F.max("v.length").cast(T.IntegerType()).alias("length")
    ).select(F.lit(table_name).alias("table_name"), "row_id", "column_name", "length")


def decimal_bound_violations(
    table_name: str, df: DataFrame, columns: Sequence[str], precision: int = 10, scale: int = 2
) -> DataFrame:
    """Non-null values that do not fit ``DECIMAL(precision, scale)``: one row per (row id, column, value).

    Meant for inputs that arrive as text (CSV, JSON); a column already typed to the
    bound can never violate it.
    """
    bound = T.DecimalType(precision, scale)
    bad = F.filter(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & F.col(c).cast("string").try_cast(bound).isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
                )
                for c in columns
            ]
        ),
        lambda x: x.isNotNull(),
    )
    exploded = df.select(F.col("id").alias("row_id"), F.explode(bad).alias("v"))
    return exploded.select(
        F.lit(table_name).alias("table_name"), "row_id", F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value")
    ).distinct()


def duplicate_emails(shoppers: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by two or more distinct shopper ids."""
    keyed = shoppers.select(email_key(F.col("email")).alias("email_key"), "id").filter(F.col("email_key").isNotNull())
    per_key = keyed.distinct().groupBy("email_key").agg(
        F.count(F.lit(1)).alias("shoppers"), F.min("id").alias("first_id")
    )
    return per_key.filter(F.col("shoppers") >= 2)


def _summary_row(table: str, rule: str, column: str, count: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.coalesce(count, F.lit(0)).cast(T.LongType()).alias("violations"),
    ]


def _rows_in_repeated_values(df: DataFrame, value: Column, table: str, rule: str, column: str) -> DataFrame:
    """One summary row: the number of rows whose (non-null) value occurs in two or more rows."""
    counts = df.select(value.alias("v")).filter(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= 2).agg(*_summary_row(table, rule, column, F.sum("n")))


def constraint_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of every declared constraint, one row per rule (zero counts included).

    not_null and foreign_key count rows (repeats counted); unique counts rows whose value
    occurs in two or more rows. The summary is one union of small aggregates, planned
    and run as a single query whose independent stages run side by side; each table is
    scanned once for its null counts, once per key check and once per reference.
    """
    parts: list[DataFrame] = []
    for table, cols in NOT_NULL_RULES.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in cols])
        )
        parts.append(
            agg.select(stacked.alias("s")).select(
                F.lit(table).alias("table_name"),
                F.lit("not_null").alias("rule"),
                "s.column_name",
                F.col("s.violations").cast(T.LongType()).alias("violations"),
            )
        )
    for table in KEYED_TABLES:
        parts.append(_rows_in_repeated_values(tables[table], F.col("id"), table, "unique", "id"))
    parts.append(_rows_in_repeated_values(tables["shoppers"], email_key(F.col("email")), "shoppers", "unique", "email"))
    for child, column, parent in FOREIGN_KEYS:
        # Rows are counted per referenced id first, so a much-used id joins as one row.
        counts = tables[child].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        bad = dangling_references(counts, column, tables[parent], parent in BOUNDED_PARENTS)
        parts.append(bad.agg(*_summary_row(child, "foreign_key", column, F.sum("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_created_at(orders: DataFrame, load_time: str) -> DataFrame:
    """Apply the column default at load time: a missing creation time becomes ``load_time``."""
    data_type = orders.schema["created_at"].dataType
    return orders.withColumn("created_at", F.coalesce(F.col("created_at"), F.lit(load_time).cast(data_type)))
