"""Types of an undeclared CSV, found by looking at every field of every record.

A column has the first type in ``TYPES`` that all its filled fields fit. One pass computes all
columns at once, so a single odd value anywhere changes the type, and nothing is sampled. Each
field is tried only until a type fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import valid_iso_date

WHOLE = r"^[+-]?(0|[1-9][0-9]*)$"
NUMBER = r"^[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_AND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"

#: From the narrowest to the widest; text fits every field.
TYPES: dict[str, T.DataType] = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "date": T.DateType(), "timestamp": T.TimestampNTZType(), "string": T.StringType(),
}

#: Each of them fits all fields that fit one before it. No other two types but text fit the same field.
NUMBERS = ("int", "bigint", "double")


def fits(field: Column) -> dict[str, Column]:
    """Whether a filled field can be read as each type but text. Zero-led codes such as 007 are no numbers.

    A cast that fails costs far more than one that succeeds, so larger numbers are told from an int by their value.
    """
    return {
        "int": field.rlike(WHOLE) & field.try_cast("bigint").between(-(2**31), 2**31 - 1),
        "bigint": field.rlike(WHOLE) & field.try_cast("bigint").isNotNull(),
        "double": field.rlike(NUMBER),
        "date": valid_iso_date(field).isNotNull(),
        "timestamp": field.rlike(DATE_AND_TIME) & field.try_cast("timestamp_ntz").isNotNull(),
    }


def csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text. Quoted fields may hold separators, quotes and line breaks."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
    return reader.option("mode", "FAILFAST").csv(path)


def narrowest(field: Column) -> Column:
    """The place in ``TYPES`` of the first type that the field fits; null for a field that is not filled."""
    tried = [F.when(ok, list(TYPES).index(kind)) for kind, ok in fits(field).items()]
    return F.when(field != "", F.coalesce(*tried, F.lit(len(TYPES) - 1)))


def column_types(fields: DataFrame) -> DataFrame:
    """``column_name``, ``type`` and ``filled`` (fields neither null nor empty) of each text column.

    A column without filled fields is text.
    """
    places = fields.select(*(narrowest(F.col(f"`{name}`")).alias(name) for name in fields.columns))
    kinds, measured = F.array(*map(F.lit, TYPES)), []
    for name in fields.columns:
        place = F.col(f"`{name}`")
        first, last = F.min(place), F.max(place)
        all_fit = F.when((first == last) | (last < len(NUMBERS)), F.get(kinds, last))
        measured.append(F.struct(F.lit(name).alias("column_name"), F.coalesce(all_fit, F.lit("string")).alias("type"), F.count(place).alias("filled")))
    return places.agg(F.array(*measured).alias("c")).select(F.inline("c"))


def inferred_schema(types: DataFrame, names: list[str]) -> T.StructType:
    """The schema that ``column_types`` gives for the columns ``names``, in their order."""
    found = {r["column_name"]: TYPES[r["type"]] for r in types.collect()}
    return T.StructType([T.StructField(name, found[name]) for name in names])
