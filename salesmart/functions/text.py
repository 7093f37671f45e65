"""Text normalisation used by reports and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around keys: blank, tab, line feed, carriage return, form feed, vertical tab.
_BLANKS = " \t\n\r\f\u000b"


def trim_blanks(column: Column) -> Column:
    """Remove surrounding white space (not only blanks)."""
    return F.btrim(column, F.lit(_BLANKS))


def normalized_key(column: Column) -> Column:
    """Trimmed and lower-cased text: case and surrounding white space do not matter."""
    return F.lower(trim_blanks(column))


def payment_method(column: Column) -> Column:
    """Payment spellings unified: ``' cash'``, ``'Cash'`` and ``'CASH '`` all become ``'cash'``."""
    return normalized_key(column)


def email_key(column: Column) -> Column:
    """The comparable form of an email address; null stays null."""
    return normalized_key(column)


def shorten(column: Column, width: int = 20) -> Column:
    """Cells longer than ``width`` characters become their first ``width - 3`` and ``'...'``."""
    return F.when(
        F.char_length(column) > width, F.concat(F.substring(column, 1, width - 3), F.lit("..."))
    ).otherwise(column)
