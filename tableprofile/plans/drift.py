"""How far the distribution of each column moves from one period to the next.

The buckets are those of the whole table's distribution, so that periods can be
compared. The first pass over the table decides them; the second puts each value
into its bucket and counts, so only one row per period and bucket is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.operators.cells import columns_frame, frequency_table, to_cells
from tableprofile.operators.frequencies import ranked_values
from tableprofile.operators.histograms import date_bin, date_bounds, numeric_bin, numeric_bounds
from tableprofile.plans.profile import DATES, NUMERIC, TOP, VALUES, summarize
from tableprofile.session import cached, materialize


def _bucket(top: Column) -> Column:
    """Name of the bucket that a cell falls into; NULL if it has none."""
    route = F.col("__route")
    value = F.to_json(F.struct("text", "key"), {"ignoreNullFields": "false"})
    lo, _, width = numeric_bounds(F.col("fmin"), F.col("fmax"))
    first, days, _ = date_bounds(F.col("dmin"), F.col("dmax"))
    return (F.when(route == VALUES, value)
            .when(route == NUMERIC, numeric_bin(F.col("num"), lo, width).cast("string"))
            .when(route == DATES, date_bin(F.col("day"), first, days).cast("string"))
            .when(route == TOP, F.when(F.array_contains(top, value), value).otherwise(F.lit("Other"))))


def distribution_drift(df: DataFrame, period: Column, columns: Sequence[str] | None = None,
                       wide_types: bool = False, k: int = 3) -> DataFrame:
    """``period, column_pos, column_name, n, drift`` for each period in which a column has a value in a bucket.

    ``n`` counts the period's rows in buckets, and ``drift`` is half the sum of the
    differences between the buckets' shares in this period and in the latest earlier
    one with a row for the column: 0 for equal shares, 1 for no bucket in common. It
    is NULL for the first period. NULLs, NaN and infinities are in no bucket of a
    histogram. Columns without a distribution give no rows, nor do rows whose period is NULL.
    """
    infos = columns_frame(df.sparkSession, df.schema, columns, wide_types)
    with cached(frequency_table(to_cells(df, columns, wide_types))) as freq:
        summary = summarize(freq, infos).filter(F.col("__route").isNotNull())
        top = ranked_values(freq, (), k).groupBy("column_pos").agg(F.collect_list(
            F.to_json(F.struct("text", "key"), {"ignoreNullFields": "false"})).alias("top"))
        # One row for each column, with its ``k`` top values.
        routes = materialize(summary.join(top, "column_pos", "left").select(
            "column_pos", "column_name", "__route", "fmin", "fmax", "dmin", "dmax", "top"))

    dated = df.withColumn("__period", period)
    names = df.columns if columns is None else columns
    cells = to_cells(dated, names, wide_types, ["__period"]).withColumnRenamed("__group0", "period")
    counted = (cells.join(F.broadcast(routes), "column_pos").withColumn("bucket", _bucket(F.col("top")))
               .filter(F.col("bucket").isNotNull() & F.col("period").isNotNull())
               .groupBy("period", "column_pos", "column_name", "bucket").agg(F.count(F.lit(1)).alias("n")))
    counted = materialize(counted)

    column = ["column_pos", "column_name"]
    order = Window.partitionBy(*column).orderBy("period")
    totals = counted.groupBy("period", *column).agg(F.sum("n").alias("total")).select(
        "*", F.lead("period").over(order).alias("next"), F.lag("total").over(order).alias("total_before"))
    # Each count belongs to its own period and, as the one before, to the next.
    shares = counted.join(totals, ["period", *column]).select(
        *column, "bucket", F.inline(F.array(
            F.struct("period", (F.col("n") / F.col("total")).alias("share"), F.lit(0.0).alias("before")),
            F.struct(F.col("next").alias("period"), F.lit(0.0).alias("share"), (F.col("n") / F.col("total")).alias("before")))))
    moved = (shares.filter(F.col("period").isNotNull()).groupBy("period", *column, "bucket")
             .agg(F.abs(F.sum("share") - F.sum("before")).alias("change"))
             .groupBy("period", *column).agg((F.sum("change") / 2).alias("change")))
    return totals.join(moved, ["period", *column]).select(
        "period", *column, F.col("total").alias("n"),
        F.when(F.col("total_before").isNotNull(), F.least("change", F.lit(1.0))).alias("drift"))
