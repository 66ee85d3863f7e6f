"""Scalar helpers shared by the operators, all built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.functions.types import is_floating, is_numeric

# Largest double below which not every double is a whole number (2^53).
_EXACT_INTEGER_LIMIT = 9007199254740992.0


def col_ref(name: str) -> Column:
    """A column by its exact stored name, even with dots or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_text_or_empty(c: Column) -> Column:
    """A value's text, with NULL shown as the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def merge_signed_zero(c: Column, dt: T.DataType) -> Column:
    """Adds a zero of the column's own type so that -0.0 and 0.0 become one value."""
    if is_floating(dt):
        return c + F.lit(0.0).cast(dt)
    return c


def is_blank(text: Column) -> Column:
    """True for text that is empty once leading and trailing U+0020 spaces go.

    Spark's ``trim`` strips only U+0020, so a tab or a no-break space is not blank.
    """
    return F.length(F.trim(text)) == 0


def is_finite(num: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))


def finite_or_null(num: Column) -> Column:
    return F.when(is_finite(num), num)


def share_pct(n: Column, rows: Column) -> Column:
    """``n`` as a percentage of ``rows`` to one decimal, rounded half up in integers.

    ``((2000 n + rows) div (2 rows)) / 10``; NULL when ``rows`` is 0.
    """
    n = n.cast("bigint")
    rows = rows.cast("bigint")
    top = F.lit(2000) * n + rows
    bottom = F.when(rows > 0, F.lit(2) * rows)
    # Integer division done exactly: (top - top mod bottom) is a multiple of bottom.
    tenths = (top - F.pmod(top, bottom)) / bottom
    return tenths.cast("double") / F.lit(10.0)


def floor_double(x: Column) -> Column:
    """``floor`` that stays a double, exact even beyond the bigint range."""
    return F.when(F.abs(x) < F.lit(_EXACT_INTEGER_LIMIT), F.floor(x).cast("double")).otherwise(x)


def ceil_double(x: Column) -> Column:
    """``ceil`` that stays a double, exact even beyond the bigint range."""
    return F.when(F.abs(x) < F.lit(_EXACT_INTEGER_LIMIT), F.ceil(x).cast("double")).otherwise(x)


def one_decimal(x: Column) -> Column:
    """A double printed with one decimal place, as ``%.1f`` prints it (-10.0, 0.0)."""
    return F.format_string("%.1f", x + F.lit(0.0))


def numeric_value(c: Column, dt: T.DataType) -> Column:
    """The value as a double for ordering and binning, or NULL for other types."""
    if is_numeric(dt):
        return c.cast("double") + F.lit(0.0)
    return F.lit(None).cast("double")
