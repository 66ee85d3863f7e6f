"""Equal-width numeric histograms and whole-day date histograms.

Numeric: over finite values, ``lo = floor(min / 10) * 10``, ``hi = ceil(max / 10) * 10``,
``w = (hi - lo) / 10`` (1 when ``hi == lo``). A value lies in bin
``floor((v - lo) / w)``; there are 11 bins, labelled by lower edge to one
decimal, and the last holds only values equal to ``hi``. NULL, NaN and
infinities are in no bin.

Date: ``span`` is the days from the first to the last date, ``w = max(1, span div 24)``,
a date lies in bin ``(d - first) div w`` and bins run from 0 to
``max(23, span div w)``, labelled by their first day. NULLs are left out.

Empty bins are listed with count 0. The builders work per group over a frame
with a value column and a weight (1 for raw rows, ``n`` for frequency rows),
and take the bounds from a one-row-per-group frame, so counting happens after
a map-side partial aggregation into at most a few dozen bins per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.functions.text import (
    ceil_double, finite_or_null, floor_double, is_finite, one_decimal, share_pct)
from tableprofile.operators.joins import join_on, join_spread
from tableprofile.session import materialize

NUMERIC_BINS = 10
ROUND_TO = 10
DATE_BINS = 24


def numeric_bounds(fmin: Column, fmax: Column, bins: int = NUMERIC_BINS,
                   round_to: float = ROUND_TO) -> list[Column]:
    """``lo``, ``hi`` and ``w`` from the finite minimum and maximum."""
    lo = floor_double(fmin / F.lit(float(round_to))) * F.lit(float(round_to)) + F.lit(0.0)
    hi = ceil_double(fmax / F.lit(float(round_to))) * F.lit(float(round_to)) + F.lit(0.0)
    w = F.when(hi == lo, F.lit(1.0)).otherwise((hi - lo) / F.lit(float(bins)))
    return [lo.alias("lo"), hi.alias("hi"), w.alias("w")]


def numeric_bin(value: Column, lo: Column, w: Column, bins: int = NUMERIC_BINS) -> Column:
    """Bin index of a finite value, 0 to ``bins``; NULL for NULL, NaN and infinities."""
    raw = floor_double((value - lo) / w)
    clamped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(float(bins)))
    return F.when(is_finite(value), clamped.cast("int"))


def numeric_edge(lo: Column, w: Column, pos: Column) -> Column:
    return lo + pos.cast("double") * w + F.lit(0.0)


def numeric_bucket_frame(bounds: DataFrame, keys: Sequence[str], bins: int = NUMERIC_BINS) -> DataFrame:
    """Every bin of every group: ``keys..., bucket_pos, edge, label`` (from ``lo``, ``w``)."""
    return (bounds.filter("lo is not null and w is not null")
            .select(*keys, "lo", "w",
                    F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("bucket_pos"))
            .withColumn("edge", numeric_edge(F.col("lo"), F.col("w"), F.col("bucket_pos")))
            .withColumn("label", one_decimal(F.col("edge"))))


def _with_bounds(values: DataFrame, bounds: DataFrame, keys: Sequence[str], value_col: str,
                 weight: Column) -> DataFrame:
    """Values with their weight ``__n`` and the bounds of their group.

    A group's equal values are counted together before they meet the bounds, and
    the distinct ones are spread over tasks, so no group is gathered in one.
    """
    if not keys:
        return values.withColumn("__n", weight).crossJoin(F.broadcast(bounds))
    return join_spread(values.groupBy(*keys, value_col).agg(F.sum(weight).alias("__n")), bounds, keys)


def numeric_counts(values: DataFrame, bounds: DataFrame, keys: Sequence[str], value_col: str,
                   weight: Column, bins: int = NUMERIC_BINS) -> DataFrame:
    """``keys..., bucket_pos, label, n`` for every bin, empty ones with n = 0.

    ``bounds`` has one row per group with ``lo`` and ``w``; groups without a finite
    value have no bounds row and so give no bins.
    """
    b = bounds.select(*keys, "lo", "w")
    counted = (_with_bounds(values, b, keys, value_col, weight)
               .withColumn("bucket_pos", numeric_bin(F.col(value_col), F.col("lo"), F.col("w"), bins))
               .filter(F.col("bucket_pos").isNotNull())
               .groupBy(*keys, "bucket_pos").agg(F.sum("__n").alias("n")))
    frame = numeric_bucket_frame(b, keys, bins)
    return (join_on(frame, counted, [*keys, "bucket_pos"], how="left")
            .select(*keys, F.col("bucket_pos").cast("int").alias("bucket_pos"), "label",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def date_bounds(dmin: Column, dmax: Column, bins: int = DATE_BINS) -> list[Column]:
    """``mn``, ``w`` (whole days) and ``last`` (the last bin) from the first and last date."""
    span = F.datediff(dmax, dmin)
    w = F.greatest(F.lit(1), F.floor(span / F.lit(bins)).cast("int"))
    last = F.greatest(F.lit(bins - 1), F.floor(span / w).cast("int"))
    return [dmin.alias("mn"), w.alias("w"), last.alias("last")]


def date_bin(day: Column, mn: Column, w: Column) -> Column:
    return F.floor(F.datediff(day, mn) / w).cast("int")


def date_bin_start(mn: Column, w: Column, pos: Column) -> Column:
    return F.date_add(mn, (pos * w).cast("int"))


def date_bucket_frame(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every bin of every group: ``keys..., bucket_pos, label`` (from ``mn``, ``w``, ``last``)."""
    return (bounds.filter("mn is not null")
            .select(*keys, "mn", "w", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("bucket_pos"))
            .withColumn("label", date_bin_start(F.col("mn"), F.col("w"), F.col("bucket_pos")).cast("string")))


def date_counts(values: DataFrame, bounds: DataFrame, keys: Sequence[str], day_col: str,
                weight: Column) -> DataFrame:
    """``keys..., bucket_pos, label, n`` for every date bin, empty ones with n = 0."""
    b = bounds.select(*keys, "mn", "w", "last")
    counted = (_with_bounds(values.filter(F.col(day_col).isNotNull()), b, keys, day_col, weight)
               .withColumn("bucket_pos", date_bin(F.col(day_col), F.col("mn"), F.col("w")))
               .groupBy(*keys, "bucket_pos").agg(F.sum("__n").alias("n")))
    frame = date_bucket_frame(b, keys)
    return (join_on(frame, counted, [*keys, "bucket_pos"], how="left")
            .select(*keys, F.col("bucket_pos").cast("int").alias("bucket_pos"), "label",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


# ---------------------------------------------------------------------------
# One-column operators over a DataFrame
# ---------------------------------------------------------------------------

def _finite_values(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(g) for g in group_cols],
                     finite_or_null(F.col(column).cast("double") + F.lit(0.0)).alias("__v")
                     ).filter(F.col("__v").isNotNull())


def numeric_bin_edges(df: DataFrame, columns: Sequence[str], bins: int = NUMERIC_BINS,
                      round_to: float = ROUND_TO) -> DataFrame:
    """``column_name, edge_pos, edge, label``: the ``bins + 1`` edges of each column.

    All columns' ranges come from one aggregate over the table. A column with no
    finite value gives no rows.
    """
    aggs = []
    for c in columns:
        v = finite_or_null(F.col(c).cast("double") + F.lit(0.0))
        aggs += [F.min(v).alias(f"__min_{len(aggs)}"), F.max(v).alias(f"__max_{len(aggs) + 1}")]
    ranges = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__min_{2 * i}").alias("fmin"),
                        F.col(f"__max_{2 * i + 1}").alias("fmax")) for i, c in enumerate(columns)]
    per_column = ranges.select(F.inline(F.array(*structs))).filter(F.col("fmin").isNotNull())
    bounds = per_column.select("column_name", *numeric_bounds(F.col("fmin"), F.col("fmax"), bins, round_to))
    frame = numeric_bucket_frame(bounds, ["column_name"], bins)
    return frame.select("column_name", F.col("bucket_pos").cast("int").alias("edge_pos"),
                        F.col("edge"), F.col("label"))


def numeric_ranges(df: DataFrame, column: str, group_cols: Sequence[str] = (),
                   bins: int = NUMERIC_BINS, round_to: float = ROUND_TO) -> DataFrame:
    """One row per group with ``lo, hi, w`` and ``total``, the finite non-null count."""
    values = _finite_values(df, column, group_cols)
    agg = values.groupBy(*group_cols).agg(F.min("__v").alias("fmin"), F.max("__v").alias("fmax"),
                                          F.count(F.lit(1)).alias("total"))
    return agg.select(*group_cols, "total", *numeric_bounds(F.col("fmin"), F.col("fmax"), bins, round_to))


def numeric_bin_assign(df: DataFrame, column: str, keep: Sequence[str] = (),
                       bins: int = NUMERIC_BINS, round_to: float = ROUND_TO) -> DataFrame:
    """Every row with ``bin`` and ``bin_start``, NULL for NULL, NaN and infinite values.

    The bounds are one row, broadcast to every task.
    """
    bounds = materialize(numeric_ranges(df, column, (), bins, round_to).select("lo", "w"))
    v = F.col(column).cast("double") + F.lit(0.0)
    b = numeric_bin(v, F.col("lo"), F.col("w"), bins)
    return (df.crossJoin(F.broadcast(bounds))
            .select(*keep, F.col(column),
                    b.alias("bin"),
                    F.when(b.isNotNull(), numeric_edge(F.col("lo"), F.col("w"), b)).alias("bin_start")))


def numeric_histogram(df: DataFrame, column: str, group_cols: Sequence[str] = (),
                      bins: int = NUMERIC_BINS, round_to: float = ROUND_TO,
                      pct_of: str = "finite") -> DataFrame:
    """``group..., bucket_pos, label, n, pct`` for one numeric column.

    ``pct`` is of the finite non-null count (``pct_of="finite"``) or of all rows
    (``pct_of="rows"``).
    """
    keys = list(group_cols)
    values = _finite_values(df, column, keys)
    # One pass for the ranges, kept, then one pass to count the bins.
    bounds = materialize(numeric_ranges(df, column, keys, bins, round_to))
    counts = numeric_counts(values, bounds, keys, "__v", F.lit(1), bins)
    if pct_of == "rows":
        totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    else:
        totals = bounds.select(*keys, "total")
    out = join_on(counts, totals, keys, how="inner", broadcast_right=not keys)
    return out.select(*keys, "bucket_pos", "label", "n", share_pct(F.col("n"), F.col("total")).alias("pct"))


def date_ranges(df: DataFrame, column: str, group_cols: Sequence[str] = (),
                bins: int = DATE_BINS) -> DataFrame:
    """One row per group with ``mn, w, last`` over the non-null days of ``column``."""
    day = F.col(column).cast("date")
    agg = (df.select(*group_cols, day.alias("__d")).filter(F.col("__d").isNotNull())
           .groupBy(*group_cols).agg(F.min("__d").alias("dmin"), F.max("__d").alias("dmax")))
    return agg.select(*group_cols, *date_bounds(F.col("dmin"), F.col("dmax"), bins))


def date_bin_assign(df: DataFrame, column: str, keep: Sequence[str] = (),
                    bins: int = DATE_BINS) -> DataFrame:
    """Every row with ``bin`` and ``bin_start`` of its day; NULL dates get NULL."""
    bounds = materialize(date_ranges(df, column, (), bins).select("mn", "w"))
    day = F.col(column).cast("date")
    b = date_bin(day, F.col("mn"), F.col("w"))
    return (df.crossJoin(F.broadcast(bounds))
            .select(*keep, F.col(column), b.alias("bin"),
                    date_bin_start(F.col("mn"), F.col("w"), b).alias("bin_start")))


def date_histogram(df: DataFrame, column: str, group_cols: Sequence[str] = (),
                   bins: int = DATE_BINS) -> DataFrame:
    """``group..., bucket_pos, label, n`` for one date (or timestamp, by calendar day) column."""
    keys = list(group_cols)
    values = df.select(*keys, F.col(column).cast("date").alias("__d"))
    # One pass for the spans, kept, then one pass to count the bins.
    bounds = materialize(date_ranges(df, column, keys, bins))
    return date_counts(values, bounds, keys, "__d", F.lit(1))
