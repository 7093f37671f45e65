"""Data-quality, key and approximate-statistics jobs over the source tables.

Each job takes ``(spark, tables_dir)``. The SQL constants state the exact results in
DuckDB's dialect; approximate jobs have none and are tested against exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import approx
from salesmart.operators import keys
from salesmart.operators import quality as Q
from salesmart.sources.tables import read_table

LOAD_TIME = "2024-12-31 23:00:00"
DENSE_ID_START = 1000

# DuckDB expression for "trimmed of surrounding white space" (blank, tab, LF, CR, FF, VT).
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _tables(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every null in a NOT NULL column of the six sales tables."""
    t = _tables(spark, tables_dir, Q.NOT_NULL_RULES)
    return _union([Q.not_null_violations(n, t[n], cols) for n, cols in Q.NOT_NULL_RULES.items()])


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, id AS row_id, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t, cols in Q.NOT_NULL_RULES.items()
    for c in cols
)


def duplicate_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that occur more than once per table, with the number of distinct row versions."""
    t = _tables(spark, tables_dir, Q.KEYED_TABLES)
    return _union([Q.duplicate_keys(n, t[n]) for n in Q.KEYED_TABLES])


DUPLICATE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, id AS row_id, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS versions
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2"""
    for t in Q.KEYED_TABLES
)


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to parent rows that do not exist, for the five foreign keys."""
    t = _tables(spark, tables_dir, Q.KEYED_TABLES)
    return _union(
        [Q.foreign_key_violations(c, t[c], col, t[p], p in Q.BOUNDED_PARENTS) for c, col, p in Q.FOREIGN_KEYS]
    )


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{c}' AS table_name, id AS row_id, '{col}' AS column_name, {col} AS missing_id
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"""
    for c, col, p in Q.FOREIGN_KEYS
)


def type_bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded text values longer than 255 characters."""
    t = _tables(spark, tables_dir, Q.TEXT_BOUNDS)
    return _union([Q.text_bound_violations(n, t[n], cols) for n, cols in Q.TEXT_BOUNDS.items()])


TYPE_BOUND_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, max(length({c}))::INTEGER AS length
FROM {t} WHERE length({c}) > 255 GROUP BY id"""
    for t, cols in Q.TEXT_BOUNDS.items()
    for c in cols
)


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email addresses used by more than one shopper, ignoring case and surrounding blanks."""
    return Q.duplicate_emails(read_table(spark, tables_dir, "shoppers"))


DUPLICATE_EMAILS_SQL = f"""
SELECT lower(trim(email, {_WS})) AS email_key, count(DISTINCT id)::BIGINT AS shoppers, min(id) AS first_id
FROM shoppers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def constraint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every declared constraint's violations, one row per rule."""
    return Q.constraint_summary(_tables(spark, tables_dir, Q.KEYED_TABLES))


def _summary_sql() -> str:
    parts = []
    for t, cols in Q.NOT_NULL_RULES.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {t}"
            )
    for t in Q.KEYED_TABLES:
        parts.append(
            f"SELECT '{t}', 'unique', 'id', coalesce(sum(n), 0)::BIGINT FROM "
            f"(SELECT count(*) AS n FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)"
        )
    parts.append(
        f"SELECT 'shoppers', 'unique', 'email', coalesce(sum(n), 0)::BIGINT FROM "
        f"(SELECT count(*) AS n FROM shoppers WHERE email IS NOT NULL GROUP BY lower(trim(email, {_WS})) HAVING count(*) >= 2)"
    )
    for c, col, p in Q.FOREIGN_KEYS:
        parts.append(
            f"SELECT '{c}', 'foreign_key', '{col}', count(*)::BIGINT FROM {c} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_SUMMARY_SQL = _summary_sql()


def fill_created_at_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a missing creation time set to the load time, as the column default would."""
    return Q.fill_created_at(read_table(spark, tables_dir, "car_orders"), LOAD_TIME)


FILL_CREATED_AT_DEFAULTS_SQL = f"""
SELECT id, user_id, total, payment, coalesce(created_at, TIMESTAMP '{LOAD_TIME}') AS created_at FROM car_orders
"""


def assign_dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address row with a new gap-free id after 1000, in id order."""
    return keys.assign_dense_ids(read_table(spark, tables_dir, "shopper_addresses"), "id", DENSE_ID_START)


ASSIGN_DENSE_IDS_SQL = f"""
SELECT ({DENSE_ID_START} + row_number() OVER (ORDER BY id NULLS FIRST))::BIGINT AS new_id,
       id, user_id, address, city, postcode, country
FROM shopper_addresses
"""


def shopper_dedup_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper mapped to the smallest id sharing its email key."""
    return keys.canonical_by_email(read_table(spark, tables_dir, "shoppers"))


SHOPPER_DEDUP_BY_EMAIL_SQL = f"""
WITH k AS (SELECT id, lower(trim(email, {_WS})) AS email_key FROM shoppers)
SELECT id, CASE WHEN email_key IS NULL THEN id ELSE min(id) OVER (PARTITION BY email_key) END AS canonical_id, email_key
FROM k
"""


def dedup_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order id: the version landed last in the source table."""
    scan = keys.with_landing_order(read_table(spark, tables_dir, "car_orders"))
    return keys.current_versions(scan, "id")


def approx_daily_active_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return approx.daily_active_buyers(read_table(spark, tables_dir, "car_orders"))


def approx_distinct_buyers_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct shoppers per ordered vehicle."""
    return approx.distinct_buyers_per_vehicle(
        read_table(spark, tables_dir, "car_orders"), read_table(spark, tables_dir, "order_lines")
    )


def approx_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct shopper mailboxes."""
    return approx.distinct_emails(read_table(spark, tables_dir, "shoppers"))


def approx_order_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per payment method."""
    return approx.order_total_quantiles(read_table(spark, tables_dir, "car_orders"))


def approx_top_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles holding at least one percent of all order lines, with their shares."""
    return approx.top_vehicle_shares(read_table(spark, tables_dir, "order_lines"), 0.01)


# Exact heavy hitters: every vehicle at or above one percent of the non-null-product lines.
APPROX_TOP_VEHICLES_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01
"""

