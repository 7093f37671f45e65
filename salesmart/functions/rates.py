"""Column expressions for currency codes, rate maps and raw rate payloads.

Currency codes match regardless of case everywhere: a map key ``eur`` answers for
``EUR``. Lookups go through ``map_filter`` on the upper-cased key instead of
rewriting the keys, so a map that holds both spellings never raises a duplicate-key
error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import valid_iso_date
from salesmart.functions.text import trim_blanks
from salesmart.schemas import RATE_CURRENCIES, RATE_MAP

PAYLOAD_FIELDS = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("rates", RATE_MAP)]
)


def currency_code(column: Column) -> Column:
    """A currency code trimmed and upper-cased."""
    return F.upper(trim_blanks(column))


def split_pairs(column: Column) -> Column:
    """The blank-separated code list as an array of distinct upper-case codes; empty pieces dropped."""
    pieces = F.split(trim_blanks(column), r"\s+")
    codes = F.transform(pieces, lambda p: F.upper(trim_blanks(p)))
    return F.array_distinct(F.filter(codes, lambda c: c != F.lit("")))


def rate_for(rates: Column, code: str | Column) -> Column:
    """The value under ``code`` in a rate map, keys compared without case; null if absent or null."""
    wanted = F.lit(code) if isinstance(code, str) else code
    hits = F.map_values(F.map_filter(rates, lambda k, v: F.upper(k) == F.upper(wanted)))
    return F.try_element_at(hits, F.lit(1))


def has_code(rates: Column, code: Column) -> Column:
    """True when the map holds ``code`` as a key (any case), even with a null value."""
    return F.exists(F.map_keys(rates), lambda k: F.upper(k) == code)


def upper_keys(rates: Column) -> Column:
    """The map's keys, upper-cased."""
    return F.transform(F.map_keys(rates), lambda k: F.upper(k))


def zero_filled(column: Column) -> Column:
    """A rate with null (absent key, null value or null map) read as 0."""
    return F.coalesce(column, F.lit(0.0))


def flatten_rates(rates: Column, currencies: Iterable[str] = RATE_CURRENCIES, fill: bool = False) -> list[Column]:
    """One lower-case column per currency with the map's value for it (zero-filled on request)."""
    out = []
    for c in currencies:
        v = rate_for(rates, c)
        out.append((zero_filled(v) if fill else v).alias(c.lower()))
    return out


def select_pairs(rates: Column, pairs: Column) -> Column:
    """A map from each wanted code (upper case) to the rate's value for it; no other codes."""
    return F.map_from_arrays(pairs, F.transform(pairs, lambda c: rate_for(rates, c)))


def missing_pairs(codes: Column, pairs: Column) -> Column:
    """Wanted codes that are not among the upper-case ``codes`` of a payload."""
    return F.array_except(pairs, codes)


def parse_payload(body: Column) -> Column:
    """The payload's ``date`` text and ``rates`` map; fields are null when absent or not readable."""
    return F.from_json(body, PAYLOAD_FIELDS)


def is_json_object(body: Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar, cut-off text or text after the object).

    Parsers stop at the object's end, so the text is read as a list's only element too.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & body.rlike(r"\}\s*$") & F.coalesce(alone, F.lit(False))


def payload_columns(body: Column) -> dict[str, Column]:
    """Derived payload columns: object check, date text, valid rate date, rates map and its codes.

    ``codes`` are the upper-case keys of the rates object, also if its values are no numbers and
    ``rates`` is null; they are null if there is no such object.
    """
    parsed = parse_payload(body)
    rates = parsed.getField("rates")
    written = F.transform(F.json_object_keys(F.get_json_object(body, "$.rates")), lambda k: F.upper(k))
    return {
        "is_object": F.coalesce(is_json_object(body), F.lit(False)),
        "date_text": parsed.getField("date"),
        "rate_date": valid_iso_date(parsed.getField("date")),
        "rates": rates,
        "codes": F.coalesce(upper_keys(rates), written),
    }
