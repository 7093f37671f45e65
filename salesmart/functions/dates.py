"""Run dates and date expressions.

A run date is accepted only as ``YYYY-MM-DD`` text naming a real calendar date; it is
checked before anything is read or written. Date and time literals are cast to the
column's own type, so comparisons never cast the column and still push down to the
scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
# A text date is valid when it is written as four, two and two digits with dashes.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_run_date(value: str | dt.date) -> dt.date:
    """Validate a run date; raise ``ValueError`` unless it is a real ``YYYY-MM-DD`` date."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"run date must be a date, not a time: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE.match(value):
        raise ValueError(f"run date must be written YYYY-MM-DD: {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"run date is not a calendar date: {value!r}") from exc


def date_parts(run_date: str | dt.date) -> tuple[str, str, str]:
    """The zero-padded year, month and day strings of a run date."""
    d = parse_run_date(run_date)
    return f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"


def date_parts_columns(column: Column) -> dict[str, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` text columns of a date or timestamp column."""
    return {
        "year": F.date_format(column, "yyyy"),
        "month": F.date_format(column, "MM"),
        "day": F.date_format(column, "dd"),
    }


def literal_of_type(value: str, data_type: T.DataType) -> Column:
    """A literal of ``data_type`` built from ISO text, so Catalyst folds it and the column stays uncast."""
    if isinstance(data_type, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        return F.lit(value).cast(data_type)
    raise TypeError(f"not a date or time type: {data_type.simpleString()}")


def before_day_after(column: Column, data_type: T.DataType, run_date: str | dt.date) -> Column:
    """``column < start of the day after run_date``: the whole run date counts, nulls drop."""
    nxt = parse_run_date(run_date) + dt.timedelta(days=1)
    return column < literal_of_type(nxt.isoformat(), data_type)


def valid_iso_date(text: Column) -> Column:
    """The DATE written in ``text`` when it is a valid ``YYYY-MM-DD`` date, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def month_text(column: Column) -> Column:
    """``YYYY-MM`` of a date or timestamp column."""
    return F.date_format(column, "yyyy-MM")
