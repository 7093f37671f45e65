"""Exchange-rate jobs: payloads to rate records to the daily rate table, and rate reports.

The daily job has two steps that hand over through files, as the landed data does:

1. ``extract_rate_records`` validates landed payloads against the pair configuration,
   reports payloads that lack a configured currency, and appends one rate record per
   complete payload to a JSON Lines folder.
2. ``load_rate_table`` reads rate records with a declared schema, rejects records with
   a bad date, picks one winner per (base, date), creates the comma-delimited rate
   table if absent and inserts, by column name, only keys the table does not hold.
   Replaying a load inserts nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from salesmart.functions.dates import valid_iso_date
from salesmart.operators import analytics
from salesmart.operators import forex as fx
from salesmart.schemas import RATE_RECORDS, RATE_TABLE
from salesmart.session import new_work_dir, unique_name
from salesmart.sources.catalog import create_text_table, insert_new_keys
from salesmart.sources.files import csv_scan_delimited, json_scan_nested, jsonl_append
from salesmart.sources.tables import read_table

log = logging.getLogger("salesmart.forex")

RATE_KEYS = ("base", "last_update")


# ---------------------------------------------------------------------------
# Library jobs


def read_pair_config(spark: SparkSession, path: str) -> DataFrame:
    """The ``;``-separated pair configuration file (header ``base;with_pairs``), as text."""
    return csv_scan_delimited(spark, path, sep=";").select("base", "with_pairs")


def report_missing_currencies(missing: DataFrame, path: str | None = None) -> list:
    """Log (and optionally store) payloads lacking a configured currency, by base and currency.

    The log holds one line per (base, currency) with the number of payloads, so its
    size is bounded by the configuration, not by the data.
    """
    if path is not None:
        missing.write.mode("append").json(path)
    summary = missing.groupBy("base", "currency").agg(F.count(F.lit(1)).alias("payloads")).collect()
    for r in summary:
        log.warning("payloads of base %s lack currency %s: %d", r["base"], r["currency"], r["payloads"])
    return summary


def extract_rate_records(
    payloads: DataFrame,
    config: DataFrame,
    records_path: str,
    rejects_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Append the rate records of complete, configured payloads to ``records_path`` as JSON Lines.

    Returns the records of this run. Every refused payload is kept apart with its reason
    under ``quarantine_path`` (when given); payloads lacking a configured currency are
    also reported by base and currency (and stored under ``rejects_path``). The bodies are
    parsed and classified once; that result is persisted for the three outputs.
    """
    classified = fx.classify_payloads(payloads, config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path is not None:
            fx.quarantine(classified).write.mode("append").parquet(quarantine_path)
        report_missing_currencies(fx.missing_from_classified(classified), rejects_path)
        jsonl_append(fx.accepted_records(classified), records_path)
    finally:
        classified.unpersist()
    return fx.extract_records(payloads, config)


def read_rate_records(spark: SparkSession, path: str) -> DataFrame:
    """Rate records from JSON Lines, read with the declared nested schema."""
    return json_scan_nested(spark, path, RATE_RECORDS)


def load_rate_table(spark: SparkSession, records: DataFrame, table: str, location: str) -> DataFrame:
    """Load rate records into the daily rate table (created if absent); only new keys are inserted.

    Records with a missing or malformed last_update are rejected and counted by an
    observation on the same pass that inserts the rest.
    """
    create_text_table(spark, table, RATE_TABLE, location)
    counter = Observation("rate_records")
    observed = records.observe(
        counter,
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid_iso_date(F.col("last_update")).isNull()).alias("rejected"),
    )
    insert_new_keys(fx.daily_rates(observed), table, RATE_KEYS)
    seen = counter.get
    if seen.get("rejected"):
        log.warning("rejected %d of %d rate records: missing or malformed last_update", seen["rejected"], seen["records"])
    return spark.table(table)


# ---------------------------------------------------------------------------
# Queries over the source tables


def parse_pair_config_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair configuration table as one row per (base, currency)."""
    return fx.pair_rows(read_table(spark, tables_dir, "fx_pairs"))


def valid_rate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads whose body is usable, with the body's rate date and rates map."""
    return fx.valid_rate_payloads(read_table(spark, tables_dir, "fx_payloads"))


def forex_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate records of complete payloads of configured bases, as appended to a fresh JSON Lines folder."""
    work = new_work_dir(spark, "forex-extract")
    payloads = read_table(spark, tables_dir, "fx_payloads")
    config = read_table(spark, tables_dir, "fx_pairs")
    extract_rate_records(payloads, config, f"{work}/records", f"{work}/rejects", f"{work}/quarantine")
    return read_rate_records(spark, f"{work}/records").select("seq", "base", "last_update", "rates")


def forex_missing_currency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured currencies missing from usable payloads of configured bases."""
    return fx.missing_currencies(read_table(spark, tables_dir, "fx_payloads"), read_table(spark, tables_dir, "fx_pairs"))


def forex_rates_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily exchange-rate job end to end, into a fresh rate table; returns the table."""
    work = new_work_dir(spark, "forex-run")
    payloads = read_table(spark, tables_dir, "fx_payloads")
    config = read_table(spark, tables_dir, "fx_pairs")
    extract_rate_records(payloads, config, f"{work}/records", f"{work}/rejects", f"{work}/quarantine")
    records = read_rate_records(spark, f"{work}/records")
    return load_rate_table(spark, records, unique_name("rates"), f"{work}/rates")


def flatten_rate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate records with the six table currencies as columns, nothing filled or removed."""
    return fx.flatten_records(read_table(spark, tables_dir, "rate_records"))


def rate_records_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate records as one row per record and carried currency."""
    return fx.records_long(read_table(spark, tables_dir, "rate_records"))


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base the newest loaded daily rate row."""
    return fx.latest_rates(fx.daily_rates(read_table(spark, tables_dir, "rate_records")))


def rate_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate keys with several records, and how many distinct rate tuples they carry."""
    return fx.record_conflicts(read_table(spark, tables_dir, "rate_records"))


def rate_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each loaded daily rate against the previous loaded date of its base."""
    return fx.day_over_day(fx.daily_rates(read_table(spark, tables_dir, "rate_records")))


def missing_rate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days without a loaded rate inside each base's loaded span."""
    return fx.missing_days(read_table(spark, tables_dir, "rate_records"))


def rate_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base and month: calendar days of the loaded span, days with a loaded rate, coverage."""
    return fx.monthly_coverage(read_table(spark, tables_dir, "rate_records"))


def rate_as_of_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the EUR-to-USD rate of the latest loaded day on or before its day."""
    daily = fx.daily_rates(read_table(spark, tables_dir, "rate_records"))
    orders = analytics.distinct_orders(read_table(spark, tables_dir, "car_orders")).filter(
        F.col("created_at").isNotNull()
    )
    return fx.attach_rate_as_of(orders, daily, "EUR", "USD")


def payload_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payloads per base by days between rate date and fetch."""
    return fx.arrival_lag(read_table(spark, tables_dir, "fx_payloads"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over views named after the source tables.


def _dq_rate(code: str, source: str = "rates") -> str:
    return f"list_filter(map_entries({source}), lambda e: upper(e.key) = '{code}')[1].value"


_DQ_VALID_DAY = (
    "CASE WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_cast(last_update AS DATE) END"
)

DAILY_RATES_CTE = f"""
dated AS (
  SELECT seq, base, {_DQ_VALID_DAY} AS day,
         coalesce({_dq_rate('EUR')}, 0) AS eur, coalesce({_dq_rate('USD')}, 0) AS usd,
         coalesce({_dq_rate('NZD')}, 0) AS nzd, coalesce({_dq_rate('GBP')}, 0) AS gbp,
         coalesce({_dq_rate('JPY')}, 0) AS jpy, coalesce({_dq_rate('CAD')}, 0) AS cad
  FROM rate_records
), daily AS (
  SELECT base, day AS last_update, eur, usd, nzd, gbp, jpy, cad FROM (
    SELECT *, row_number() OVER (PARTITION BY base, day
      ORDER BY (seq IS NOT NULL) DESC, seq DESC, eur DESC, usd DESC, nzd DESC, gbp DESC, jpy DESC, cad DESC) AS rn
    FROM dated WHERE day IS NOT NULL
  ) WHERE rn = 1
)"""

DAILY_RATES_SQL = f"WITH {DAILY_RATES_CTE} SELECT * FROM daily"

LATEST_RATES_SQL = f"""
WITH {DAILY_RATES_CTE}
SELECT base, last_update, eur, usd, nzd, gbp, jpy, cad FROM (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY last_update DESC) AS rn FROM daily
) WHERE rn = 1
"""

RATE_DAY_OVER_DAY_SQL = f"""
WITH {DAILY_RATES_CTE}, long AS (
  SELECT base, 'EUR' AS currency, last_update, eur AS rate FROM daily UNION ALL
  SELECT base, 'USD', last_update, usd FROM daily UNION ALL
  SELECT base, 'NZD', last_update, nzd FROM daily UNION ALL
  SELECT base, 'GBP', last_update, gbp FROM daily UNION ALL
  SELECT base, 'JPY', last_update, jpy FROM daily UNION ALL
  SELECT base, 'CAD', last_update, cad FROM daily
), prev AS (
  SELECT *, lag(last_update) OVER w AS prev_update, lag(rate) OVER w AS prev_rate
  FROM long WINDOW w AS (PARTITION BY base, currency ORDER BY last_update)
)
SELECT base, currency, last_update, rate, prev_update, prev_rate,
       CASE WHEN prev_rate IS NULL OR prev_rate = 0 OR rate = 0 THEN NULL ELSE rate / prev_rate - 1 END AS change
FROM prev
"""

RATE_RECORD_CONFLICTS_SQL = f"""
WITH {DAILY_RATES_CTE}
SELECT base, day AS last_update, count(*)::BIGINT AS records,
       count(DISTINCT (eur, usd, nzd, gbp, jpy, cad))::BIGINT AS versions, count(seq)::BIGINT AS with_seq
FROM dated WHERE day IS NOT NULL GROUP BY base, day HAVING count(*) >= 2
"""

MISSING_RATE_DAYS_SQL = f"""
WITH days AS (
  SELECT DISTINCT base, {_DQ_VALID_DAY} AS day FROM rate_records
), loaded AS (SELECT * FROM days WHERE day IS NOT NULL),
span AS (SELECT base, min(day) AS lo, max(day) AS hi FROM loaded GROUP BY base),
cand AS (
  SELECT base, unnest(generate_series(lo + INTERVAL 1 DAY, hi - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d
  FROM span WHERE hi - lo > 1
)
SELECT base, d AS missing_date FROM cand
WHERE NOT EXISTS (SELECT 1 FROM loaded WHERE loaded.base = cand.base AND loaded.day = cand.d)
"""

RATE_COVERAGE_BY_MONTH_SQL = f"""
WITH loaded AS (
  SELECT DISTINCT base, {_DQ_VALID_DAY} AS day FROM rate_records
), days AS (SELECT * FROM loaded WHERE day IS NOT NULL),
span AS (SELECT base, min(day) AS lo, max(day) AS hi FROM days GROUP BY base),
cal AS (SELECT base, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT c.base, strftime(c.d, '%Y-%m') AS month, count(*)::INTEGER AS calendar_days,
       count(l.day)::BIGINT AS loaded_days, count(l.day) / count(*) AS coverage
FROM cal c LEFT JOIN days l ON l.base = c.base AND l.day = c.d
GROUP BY 1, 2
"""

RATE_AS_OF_ORDERS_SQL = f"""
WITH {DAILY_RATES_CTE}, eur AS (SELECT last_update, usd FROM daily WHERE base = 'EUR'),
o AS (SELECT DISTINCT * FROM car_orders WHERE created_at IS NOT NULL)
SELECT o.id, o.created_at, o.total,
       (SELECT max(last_update) FROM eur WHERE eur.last_update <= o.created_at::DATE) AS rate_date,
       (SELECT usd FROM eur WHERE eur.last_update = (SELECT max(last_update) FROM eur e2 WHERE e2.last_update <= o.created_at::DATE)) AS eur_usd
FROM o
"""

FLATTEN_RATE_RECORDS_SQL = f"""
SELECT seq, base, last_update,
       {_dq_rate('EUR')} AS eur, {_dq_rate('USD')} AS usd, {_dq_rate('NZD')} AS nzd,
       {_dq_rate('GBP')} AS gbp, {_dq_rate('JPY')} AS jpy, {_dq_rate('CAD')} AS cad
FROM rate_records
"""

RATE_RECORDS_LONG_SQL = """
SELECT seq, base, last_update, e.key AS currency, e.value AS rate
FROM (SELECT seq, base, last_update, unnest(map_entries(rates)) AS e FROM rate_records WHERE rates IS NOT NULL)
"""

PAIR_CONFIG_CTE = r"""
pairs AS (
  SELECT upper(trim(base)) AS base,
         list_filter(list_distinct(list_filter(
           list_transform(string_split_regex(trim(with_pairs), '\s+'), lambda x: upper(trim(x))), lambda x: x <> '')),
           lambda x: x <> upper(trim(base))) AS codes
  FROM fx_pairs
)"""

PARSE_PAIR_CONFIG_SQL = f"""
WITH {PAIR_CONFIG_CTE}
SELECT DISTINCT base, unnest(codes) AS currency FROM pairs
"""

PARSED_PAYLOADS_CTE = f"""
parsed AS (
  SELECT seq, base, fetched_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body->>'$.date' END AS date_text,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
              THEN json_transform(body->'$.rates', '"MAP(VARCHAR, DOUBLE)"') END AS rates
  FROM fx_payloads
), usable AS (
  SELECT seq, base, fetched_at, body, date_text, rates,
         CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(date_text AS DATE) END AS rate_date
  FROM parsed WHERE is_obj AND rates IS NOT NULL
), valid AS (SELECT * FROM usable WHERE rate_date IS NOT NULL)"""

VALID_RATE_PAYLOADS_SQL = f"""
WITH {PARSED_PAYLOADS_CTE}
SELECT seq, base, fetched_at, rate_date, rates FROM valid
WHERE len(list_filter(map_values(rates), lambda v: v IS NULL)) = 0
"""

PAYLOAD_ARRIVAL_LAG_SQL = f"""
WITH {PARSED_PAYLOADS_CTE.replace('FROM fx_payloads', 'FROM (SELECT DISTINCT * FROM fx_payloads)')}
SELECT base, (fetched_at::DATE - rate_date)::INTEGER AS lag_days, count(*)::BIGINT AS payloads
FROM valid GROUP BY 1, 2
"""

CONSIDERED_PAYLOADS_CTE = f"""{PAIR_CONFIG_CTE}, {PARSED_PAYLOADS_CTE}, considered AS (
  SELECT v.*, p.codes,
         list_filter(p.codes, lambda c: NOT list_contains(list_transform(map_keys(v.rates), lambda k: upper(k)), c)) AS missing
  FROM valid v JOIN pairs p ON p.base = upper(trim(v.base))
)"""

FOREX_MISSING_CURRENCY_CHECK_SQL = f"""
WITH {CONSIDERED_PAYLOADS_CTE}
SELECT DISTINCT seq, base, rate_date, unnest(missing) AS currency FROM considered
"""

FOREX_EXTRACT_SQL = f"""
WITH {CONSIDERED_PAYLOADS_CTE}
SELECT seq, base, date_text AS last_update,
       map_from_entries(list_transform(codes, lambda c: {{'k': c, 'v': {_dq_rate('c', 'rates').replace("'c'", 'c')}}})) AS rates
FROM considered WHERE len(missing) = 0
"""

FOREX_RATES_RUN_SQL = f"""
WITH {CONSIDERED_PAYLOADS_CTE}, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY base, rate_date ORDER BY seq DESC) AS rn
    FROM considered WHERE len(missing) = 0
  ) WHERE rn = 1
)
SELECT base, rate_date AS last_update,
       CASE WHEN list_contains(codes, 'EUR') THEN coalesce({_dq_rate('EUR')}, 0) ELSE 0 END AS eur,
       CASE WHEN list_contains(codes, 'USD') THEN coalesce({_dq_rate('USD')}, 0) ELSE 0 END AS usd,
       CASE WHEN list_contains(codes, 'NZD') THEN coalesce({_dq_rate('NZD')}, 0) ELSE 0 END AS nzd,
       CASE WHEN list_contains(codes, 'GBP') THEN coalesce({_dq_rate('GBP')}, 0) ELSE 0 END AS gbp,
       CASE WHEN list_contains(codes, 'JPY') THEN coalesce({_dq_rate('JPY')}, 0) ELSE 0 END AS jpy,
       CASE WHEN list_contains(codes, 'CAD') THEN coalesce({_dq_rate('CAD')}, 0) ELSE 0 END AS cad
FROM best
"""
