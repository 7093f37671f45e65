"""Exchange-rate operators: pair configuration, payload validation, rate records and the daily table.

Flow: landed payloads (one JSON body per fetch of a base currency) are validated,
matched to the pair configuration, cut down to the configured quote currencies and
emitted as rate records ``(seq, base, last_update, rates)``. Rate records are then
reduced to the wide daily table: one row per (base, date) with six currency columns,
missing rates as 0.

De-duplication rule for the daily table: per (base, last_update) the record with the
highest ``seq`` wins, a null ``seq`` ranking below every other; among equally ranked
records the greatest zero-filled (eur, usd, nzd, gbp, jpy, cad) tuple wins. The rule
is one ``max`` over a struct, which Spark computes as a partial aggregate, so a key
with many records never gathers them in one task.

The pair configuration is a handful of rows per currency and is broadcast once its
row count is proven small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import valid_iso_date
from salesmart.functions.rates import (
    currency_code,
    flatten_rates,
    missing_pairs,
    payload_columns,
    select_pairs,
    split_pairs,
    rate_for,
    zero_filled,
)
from salesmart.operators.joins import broadcast_if_bounded, spread_for_cpu
from salesmart.schemas import RATE_CURRENCIES

RATE_COLUMNS = tuple(c.lower() for c in RATE_CURRENCIES)
CONFIG_MAX_ROWS = 10_000

# Reasons a payload is refused, in the order they are tested.
REFUSAL_REASONS = ("no_body", "bad_json", "no_rates", "no_date", "unconfigured_base", "missing_currency")


# ---------------------------------------------------------------------------
# Pair configuration


def pair_lists(config: DataFrame) -> DataFrame:
    """``(base, pairs)``: per configured base the distinct wanted codes, the base itself excluded."""
    parsed = config.select(currency_code(F.col("base")).alias("base"), split_pairs(F.col("with_pairs")).alias("pairs"))
    merged = parsed.groupBy("base").agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    return merged.select("base", F.filter("pairs", lambda c: c != F.col("base")).alias("pairs"))


def pair_rows(config: DataFrame) -> DataFrame:
    """One row per (base, currency) of the configuration; bases with no code give none."""
    return pair_lists(config).select("base", F.explode("pairs").alias("currency")).distinct()


# ---------------------------------------------------------------------------
# Payloads


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``is_object``, ``date_text``, ``rate_date``, ``rates`` and ``codes`` added.

    Parsing JSON bodies is the expensive step, so it runs on all task slots even when
    the payloads were landed as a single file.
    """
    return spread_for_cpu(payloads).withColumns(payload_columns(F.col("body")))


def usable_condition() -> Column:
    """A parsed payload is usable when its body is a JSON object with a valid date and a rates object."""
    return (
        F.col("body").isNotNull()
        & F.col("is_object")
        & F.col("rate_date").isNotNull()
        & F.col("rates").isNotNull()
    )


def valid_rate_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows whose body is usable and whose every rate is a number, with date and rates map.

    Stricter than the usability test of the extraction, which counts a code present
    with a null value as present.
    """
    parsed = parse_payloads(payloads).filter(
        usable_condition() & F.forall(F.map_values("rates"), lambda v: v.isNotNull())
    )
    return parsed.select("seq", "base", "fetched_at", "rate_date", "rates")


def _with_config(parsed: DataFrame, config: DataFrame, how: str) -> DataFrame:
    lists = broadcast_if_bounded(
        pair_lists(config).select(F.col("base").alias("cfg_base"), "pairs"), CONFIG_MAX_ROWS
    )
    return parsed.join(lists, currency_code(F.col("base")) == F.col("cfg_base"), how)


def considered_payloads(payloads: DataFrame, config: DataFrame) -> DataFrame:
    """Usable payloads of configured bases, with their wanted ``pairs`` and the ``missing`` ones."""
    usable = parse_payloads(payloads).filter(usable_condition())
    joined = _with_config(usable, config, "inner")
    return joined.withColumn("missing", missing_pairs(F.col("codes"), F.col("pairs")))


def missing_from_considered(considered: DataFrame) -> DataFrame:
    """One row per (seq, currency) missing from a considered payload."""
    exploded = considered.select("seq", "base", F.col("rate_date"), F.explode("missing").alias("currency"))
    return exploded.dropDuplicates(["seq", "currency"])


def records_from_considered(considered: DataFrame) -> DataFrame:
    """Rate records of the complete considered payloads: ``seq, base, last_update, rates``."""
    return considered.filter(F.size("missing") == 0).select(
        "seq",
        "base",
        F.col("date_text").alias("last_update"),
        select_pairs(F.col("rates"), F.col("pairs")).alias("rates"),
    )


def missing_currencies(payloads: DataFrame, config: DataFrame) -> DataFrame:
    """One row per (seq, currency) configured for a considered payload's base but absent from its rates."""
    return missing_from_considered(considered_payloads(payloads, config))


def extract_records(payloads: DataFrame, config: DataFrame) -> DataFrame:
    """Rate records of complete payloads: ``seq, base, last_update, rates`` with exactly the wanted codes."""
    return records_from_considered(considered_payloads(payloads, config))


def refusal_reason(config_pairs: Column) -> Column:
    """The first reason that refuses a parsed payload joined (left) to its base's configuration."""
    return (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("codes").isNull(), F.lit("no_rates"))
        .when(F.col("rate_date").isNull(), F.lit("no_date"))
        .when(config_pairs.isNull(), F.lit("unconfigured_base"))
        .when(F.size(missing_pairs(F.col("codes"), config_pairs)) > 0, F.lit("missing_currency"))
    )


def classify_payloads(payloads: DataFrame, config: DataFrame) -> DataFrame:
    """Every payload row with its refusal ``reason`` (null when usable), wanted ``pairs`` and ``missing`` codes."""
    parsed = parse_payloads(payloads)
    joined = _with_config(parsed, config, "left")
    return joined.withColumns(
        {"reason": refusal_reason(F.col("pairs")), "missing": missing_pairs(F.col("codes"), F.col("pairs"))}
    )


def accepted_records(classified: DataFrame) -> DataFrame:
    """Rate records of the classified payloads that were not refused."""
    return records_from_considered(classified.filter(F.col("reason").isNull()))


def missing_from_classified(classified: DataFrame) -> DataFrame:
    """One row per (seq, currency) missing from a payload refused for a missing currency."""
    return missing_from_considered(classified.filter(F.col("reason") == F.lit("missing_currency")))


def quarantine(classified: DataFrame) -> DataFrame:
    """Refused payload rows with their reason: ``seq, base, fetched_at, reason, body``."""
    return classified.filter(F.col("reason").isNotNull()).select("seq", "base", "fetched_at", "reason", "body")


def accepted_wide(classified: DataFrame) -> DataFrame:
    """Usable payloads as wide rows: each table currency's rate when configured for the base, else 0."""
    ok = classified.filter(F.col("reason").isNull())
    cols = [
        F.when(F.array_contains(F.col("pairs"), F.lit(c)), zero_filled(rate_for(F.col("rates"), c)))
        .otherwise(F.lit(0.0))
        .alias(c.lower())
        for c in RATE_CURRENCIES
    ]
    return ok.select("seq", "base", F.col("rate_date").alias("last_update"), *cols)


# ---------------------------------------------------------------------------
# Rate records and the daily table


def flatten_records(records: DataFrame) -> DataFrame:
    """Each rate record with the six table currencies lifted into columns (nulls kept)."""
    return records.select("seq", "base", "last_update", *flatten_rates(F.col("rates")))


def records_long(records: DataFrame) -> DataFrame:
    """One row per record and map entry: ``seq, base, last_update, currency, rate``."""
    return records.select(
        "seq", "base", "last_update", F.explode("rates").alias("currency", "rate")
    )


def dated_records(records: DataFrame) -> DataFrame:
    """Records with a valid ``YYYY-MM-DD`` last_update as DATE ``day`` and six zero-filled rates."""
    return records.select(
        "seq",
        "base",
        valid_iso_date(F.col("last_update")).alias("day"),
        *flatten_rates(F.col("rates"), fill=True),
    ).filter(F.col("day").isNotNull())


def pick_daily(wide: DataFrame, day: str = "day") -> DataFrame:
    """Reduce zero-filled wide rows ``(seq, base, day, eur..cad)`` to one winner per (base, day)."""
    rank = F.struct(
        F.col("seq").isNotNull().alias("has_seq"),
        F.coalesce(F.col("seq"), F.lit(0)).alias("seq"),
        *[F.col(c) for c in RATE_COLUMNS],
    )
    best = wide.groupBy("base", F.col(day).alias("last_update")).agg(F.max(rank).alias("w"))
    return best.select("base", "last_update", *[F.col(f"w.{c}").alias(c) for c in RATE_COLUMNS])


def daily_rates(records: DataFrame) -> DataFrame:
    """The wide daily rate table built from rate records (invalid dates rejected)."""
    return pick_daily(dated_records(records))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records refused for a null or malformed last_update."""
    return records.filter(valid_iso_date(F.col("last_update")).isNull())


def latest_rates(daily: DataFrame) -> DataFrame:
    """Per base, the daily row with the greatest date."""
    newest = daily.groupBy("base").agg(
        F.max(F.struct("last_update", *RATE_COLUMNS)).alias("w")
    )
    return newest.select("base", *[F.col(f"w.{c}").alias(c) for c in ("last_update",) + RATE_COLUMNS])


def daily_long(daily: DataFrame) -> DataFrame:
    """Daily rows as ``(base, currency, last_update, rate)``."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("currency"), F.col(c.lower()).alias("rate")) for c in RATE_CURRENCIES])
    )
    return daily.select("base", "last_update", stacked.alias("e")).select(
        "base", "e.currency", "last_update", "e.rate"
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each daily rate against the previous loaded date of the same base and currency.

    The window is partitioned by (base, currency), so a partition holds at most one
    row per calendar day.
    """
    w = Window.partitionBy("base", "currency").orderBy("last_update")
    long = daily_long(daily)
    with_prev = long.select(
        "base",
        "currency",
        "last_update",
        "rate",
        F.lag("last_update").over(w).alias("prev_update"),
        F.lag("rate").over(w).alias("prev_rate"),
    )
    change = F.when(
        F.col("prev_rate").isNotNull() & (F.col("prev_rate") != 0) & (F.col("rate") != 0),
        F.col("rate") / F.col("prev_rate") - 1,
    )
    return with_prev.withColumn("change", change)


def loaded_days(records: DataFrame) -> DataFrame:
    """Distinct (base, day) with a valid date."""
    return (
        records.select("base", valid_iso_date(F.col("last_update")).alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )


def missing_days(records: DataFrame) -> DataFrame:
    """Per base, calendar days strictly between its first and last loaded day that are not loaded.

    The candidate days of a base are bounded by its date span, not by the data volume.
    """
    days = loaded_days(records)
    span = days.groupBy("base").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    candidates = span.filter(F.datediff("hi", "lo") > 1).select(
        "base", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day")
    )
    return candidates.join(days, ["base", "day"], "left_anti").select("base", F.col("day").alias("missing_date"))


def monthly_coverage(records: DataFrame) -> DataFrame:
    """Per base and month of its loaded span: calendar days, loaded days and their ratio.

    The span runs from the base's first to its last loaded day, so the first and last
    months count only their days inside it. The day calendar is bounded by the span.
    """
    days = loaded_days(records)
    span = days.groupBy("base").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("base", F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = calendar.join(days.withColumn("loaded", F.lit(1)), ["base", "day"], "left")
    agg = marked.groupBy("base", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast(T.IntegerType()).alias("calendar_days"),
        F.count("loaded").alias("loaded_days"),
    )
    return agg.withColumn("coverage", F.col("loaded_days") / F.col("calendar_days"))


def record_conflicts(records: DataFrame) -> DataFrame:
    """(base, day) keys with two or more records: records, distinct rate tuples, rows with a seq."""
    d = dated_records(records)
    agg = d.groupBy("base", F.col("day").alias("last_update")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(*[F.col(c) for c in RATE_COLUMNS]).alias("versions"),
        F.count("seq").alias("with_seq"),
    )
    return agg.filter(F.col("records") >= 2)


def arrival_lag(payloads: DataFrame) -> DataFrame:
    """Valid payloads (repeats once) per base and days between the rate date and the fetch."""
    valid = valid_rate_payloads(payloads.dropDuplicates(["seq"]))
    lag = F.datediff(F.to_date("fetched_at"), F.col("rate_date")).cast(T.IntegerType())
    return valid.groupBy("base", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("payloads"))


def rate_calendar(daily: DataFrame, base: str, currency: str) -> DataFrame:
    """Every calendar day from a base's first loaded day to its last, with the as-of loaded day and rate.

    The calendar has one row per day of the rates' date span, so its size is bounded
    by the calendar, not by the number of orders it is joined to.
    """
    col = currency.lower()
    rows = daily.filter(F.col("base") == F.lit(base)).select("base", "last_update", F.col(col).alias("rate"))
    w = Window.partitionBy("base").orderBy("last_update")
    spans = rows.select(
        "last_update", "rate", F.lead("last_update").over(w).alias("next_update")
    )
    return spans.select(
        F.explode(
            F.sequence(
                F.col("last_update"),
                F.coalesce(F.date_sub("next_update", 1), F.col("last_update")),
            )
        ).alias("day"),
        F.col("last_update").alias("rate_date"),
        "rate",
    )


def attach_rate_as_of(orders: DataFrame, daily: DataFrame, base: str = "EUR", currency: str = "USD") -> DataFrame:
    """Each order with the latest loaded ``base`` rate day on or before its day and that day's rate.

    An as-of join as an equi-join: a calendar of days (bounded by the rates' date
    span) maps every day to its as-of rate day and is broadcast once proven small;
    days after the last loaded day take the last one.
    """
    calendar = broadcast_if_bounded(rate_calendar(daily, base, currency), 1_000_000)
    last = (
        daily.filter(F.col("base") == F.lit(base))
        .agg(F.max(F.struct("last_update", F.col(currency.lower()))).alias("w"))
        .select(F.col("w.last_update").alias("last_day"), F.col(f"w.{currency.lower()}").alias("last_rate"))
        .first()
    )
    o = orders.withColumn("day", F.to_date("created_at"))
    joined = o.join(calendar, "day", "left")
    if last is not None and last["last_day"] is not None:
        after = F.col("day") > F.lit(last["last_day"])
        rate_date = F.when(after, F.lit(last["last_day"])).otherwise(F.col("rate_date"))
        rate = F.when(after, F.lit(last["last_rate"]).cast(T.DoubleType())).otherwise(F.col("rate"))
    else:
        rate_date, rate = F.col("rate_date"), F.col("rate")
    return joined.select(
        "id",
        "created_at",
        "total",
        rate_date.cast(T.DateType()).alias("rate_date"),
        rate.cast(T.DoubleType()).alias(f"{base.lower()}_{currency.lower()}"),
    )
