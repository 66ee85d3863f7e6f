"""Type classes: how each Spark type is summarised.

A column's *class* decides which summary it can get. By default only
``int`` and ``double`` are NUMBER, only ``date`` is DATE and only ``boolean``
is BOOLEAN; every other type (bigint, decimal, timestamps, arrays, structs,
...) is STRING and is ranked by its text. ``wide_types=True`` opts in to
histograms for every numeric type and for timestamps (binned by calendar day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER = "NUMBER"
DATE = "DATE"
BOOLEAN = "BOOLEAN"
STRING = "STRING"

# Spark type names (simpleString) that each class accepts.
DEFAULT_NUMBER_TYPES = ("int", "double")
WIDE_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
DEFAULT_DATE_TYPES = ("date",)
WIDE_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def type_name(dt: T.DataType) -> str:
    """Spark's SQL name of a type: ``bigint``, ``decimal(4,1)``, ``struct<a:int>``."""
    return dt.simpleString()


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, _NUMERIC)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def classify(dt: T.DataType, wide_types: bool = False) -> str:
    """Class of one Spark type."""
    name = type_name(dt)
    if wide_types:
        if is_numeric(dt):
            return NUMBER
        if name in WIDE_DATE_TYPES:
            return DATE
    else:
        if name in DEFAULT_NUMBER_TYPES:
            return NUMBER
        if name in DEFAULT_DATE_TYPES:
            return DATE
    if name == "boolean":
        return BOOLEAN
    return STRING


def classify_expr(spark_type: Column, wide_types: bool = False) -> Column:
    """The same rule as :func:`classify`, over a column of type names."""
    if wide_types:
        number = spark_type.isin(*WIDE_NUMBER_TYPES) | spark_type.startswith("decimal")
        date = spark_type.isin(*WIDE_DATE_TYPES)
    else:
        number = spark_type.isin(*DEFAULT_NUMBER_TYPES)
        date = spark_type.isin(*DEFAULT_DATE_TYPES)
    return (F.when(number, F.lit(NUMBER))
            .when(date, F.lit(DATE))
            .when(spark_type == "boolean", F.lit(BOOLEAN))
            .otherwise(F.lit(STRING)))
