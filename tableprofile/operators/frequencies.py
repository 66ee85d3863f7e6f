"""Value counts, top values with an Other bucket, and their percentages.

These builders work on a frequency frame: ``group..., column_pos, text, key,
num, day, n`` (see :mod:`tableprofile.operators.cells`). Percentages are taken
of ``rows``, the row count of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.functions.text import is_blank, share_pct
from tableprofile.operators.cells import frequency_table, group_keys, named_groups, to_cells
from tableprofile.operators.joins import join_on, join_spread
from tableprofile.operators.ordinal import ordinal_within
from tableprofile.session import cached, materialize

BUCKET_COLUMNS = ("bucket_pos", "label", "is_null", "is_other", "n", "pct")
OTHER_LABEL = "Other"


def value_order(null_first: bool = True):
    """Typed order of values: NULL first, then numbers, dates, text, exact key."""
    return [F.col("text").isNull().desc() if null_first else F.col("text").isNull().asc(),
            F.col("num").asc_nulls_last(), F.col("day").asc_nulls_last(),
            F.col("text").asc_nulls_last(), F.col("key").asc_nulls_last()]


def _bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys, F.col("bucket_pos").cast("int").alias("bucket_pos"),
        F.coalesce(F.col("text"), F.lit("")).alias("label"),
        F.col("text").isNull().alias("is_null"), F.lit(False).alias("is_other"),
        F.col("n").cast("bigint").alias("n"),
        share_pct(F.col("n"), F.col("rows")).alias("pct"))


def value_count_buckets(freq: DataFrame, group_cols: Sequence[str] = (),
                        bounded: bool = True) -> DataFrame:
    """One bucket per distinct value, NULL first then by typed value.

    NULL is labelled ``""`` like an empty string, and told apart by ``is_null``.
    ``bounded`` says each (group, column) has few values, so a window may number
    them; otherwise positions come from a range-partitioned ordinal.
    """
    keys = [*group_cols, "column_pos"]
    if bounded:
        w = Window.partitionBy(*keys).orderBy(*value_order())
        numbered = freq.withColumn("bucket_pos", F.row_number().over(w) - 1)
    else:
        numbered = ordinal_within(freq, keys, value_order(), name="bucket_pos")
    return _bucket(numbered, keys)


def ranked_values(freq: DataFrame, group_cols: Sequence[str] = (), k: int = 3) -> DataFrame:
    """The ``k`` most frequent non-blank values per (group, column), with ``rank`` from 1.

    Count descending, ties by text ascending (code point order). NULL and values
    that are blank after trimming U+0020 cannot rank. ``row_number() <= k`` lets
    Spark keep only k rows per group in each task before the shuffle.
    """
    keys = [*group_cols, "column_pos"]
    candidates = freq.filter(F.col("text").isNotNull() & ~is_blank(F.col("text")))
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("text").asc(),
                                          F.col("key").asc_nulls_first())
    return (candidates.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def top_with_other_buckets(freq: DataFrame, totals: DataFrame, group_cols: Sequence[str] = (),
                           k: int = 3) -> DataFrame:
    """Top ``k`` values, then one Other bucket holding every remaining row.

    ``totals`` has one row per (group, column) with ``rows``, the row count.
    Other is always present, is last, and counts NULL and blank rows too. A real
    value spelled ``Other`` stays its own bucket; ``is_other`` tells them apart.
    """
    keys = [*group_cols, "column_pos"]
    # Ranked first, so only k rows of each group meet their total.
    top = join_on(ranked_values(freq.drop("rows"), group_cols, k), totals, keys)
    top_buckets = _bucket(top.withColumn("bucket_pos", F.col("rank") - 1), keys)
    taken = top.groupBy(*keys).agg(F.sum("n").alias("__taken"), F.count(F.lit(1)).alias("__k"))
    other = (join_on(totals, taken, keys, how="left")
             .select(*keys,
                     F.coalesce(F.col("__k"), F.lit(0)).cast("int").alias("bucket_pos"),
                     F.lit(OTHER_LABEL).alias("label"), F.lit(False).alias("is_null"),
                     F.lit(True).alias("is_other"),
                     (F.col("rows") - F.coalesce(F.col("__taken"), F.lit(0))).cast("bigint").alias("n"),
                     F.col("rows")))
    other = other.withColumn("pct", share_pct(F.col("n"), F.col("rows"))).drop("rows")
    return top_buckets.unionByName(other)


# ---------------------------------------------------------------------------
# One-column operators over a DataFrame
# ---------------------------------------------------------------------------

def _column_freq(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    keys = group_keys(group_cols)
    return frequency_table(to_cells(df, [column], group_cols=group_cols), keys)


def _totals(freq: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return freq.groupBy(*group_keys(group_cols), "column_pos").agg(F.sum("n").alias("rows"))


def value_counts(df: DataFrame, column: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``group..., bucket_pos, label, is_null, n, pct`` for every distinct value of ``column``.

    NULL first, then by typed value; ``pct`` of all rows (of the group). Any
    number of distinct values: positions come from a range-partitioned ordinal.
    """
    keys = group_keys(group_cols)
    with cached(_column_freq(df, column, group_cols)) as freq:
        totals = _totals(freq, group_cols)
        if keys:
            freq = join_spread(freq, totals, [*keys, "column_pos"])
        else:
            freq = join_on(freq, totals, ["column_pos"], broadcast_right=True)
        # Numbering stores the table once, in order.
        buckets = value_count_buckets(freq, keys, bounded=False)
    return buckets.select(*named_groups(group_cols), "bucket_pos", "label", "is_null", "n", "pct")


def top_with_other(df: DataFrame, column: str, k: int = 3, group_cols: Sequence[str] = ()) -> DataFrame:
    """``group..., bucket_pos, label, is_null, is_other, n, pct``: top ``k`` values and Other.

    ``pct`` is of all rows (of the group); the counts add up to the row count.
    """
    with cached(_column_freq(df, column, group_cols)) as freq:
        buckets = materialize(top_with_other_buckets(freq, _totals(freq, group_cols), group_keys(group_cols), k))
    return buckets.select(*named_groups(group_cols), "bucket_pos", "label", "is_null", "is_other", "n", "pct")


def top_k_values(df: DataFrame, column: str, k: int = 3, group_cols: Sequence[str] = ()) -> DataFrame:
    """``group..., rank, value, n``: the ``k`` most frequent non-blank values, most frequent first."""
    ranked = ranked_values(_column_freq(df, column, group_cols), group_keys(group_cols), k)
    return ranked.select(*named_groups(group_cols), F.col("rank").cast("int"), F.col("text").alias("value"),
                         F.col("n").cast("bigint"))
