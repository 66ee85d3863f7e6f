"""Column summaries, distributions and profiles of whole tables.

The plan (one scan, whatever the width of the table)::

    table -- cells -- frequency table --+-- summary (counts, ranges, summary kind)
                                        |
         frequency table x summary -----+-- value counts (few values)
                                        +-- top 3 + Other
                                        +-- numeric / date histogram
                                        `-- union -> distribution -> profile

Summary kind, the first that holds, with ``d`` the distinct count (NULL
counted as a value) and ``rows`` the row count:
``d == rows`` ALL_UNIQUE; ``d == 1`` ALL_SAME; ``d <= 3`` PIE; NUMBER or DATE
class COLUMN; otherwise TOP4. ALL_UNIQUE columns get no distribution; ALL_SAME,
PIE and COLUMN with fewer than 10 values get value counts; other COLUMN
columns get a histogram; TOP4 gets the top 3 values and Other.

Every function accepts ``group_cols`` to profile each group of rows as if it
were its own table (for instance one profile per class code, or per upload).

Long texts are counted by their digests. Only those that a distribution shows,
or that tie for a place in it, are looked up again in the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.functions.text import finite_or_null, is_blank, one_decimal, share_pct
from tableprofile.functions.types import DATE, NUMBER
from tableprofile.operators.cells import (
    beginning, columns_frame, frequency_table, group_keys, is_shortened, named_groups, shortened, to_cells,
    with_whole_texts)
from tableprofile.operators.frequencies import OTHER_LABEL, value_order
from tableprofile.operators.histograms import (
    NUMERIC_BINS, date_bin, date_bin_start, date_bounds, numeric_bin, numeric_bounds, numeric_edge)
from tableprofile.operators.joins import join_on, join_spread
from tableprofile.session import cached, materialize

ALL_UNIQUE = "ALL_UNIQUE"
ALL_SAME = "ALL_SAME"
PIE = "PIE"
COLUMN = "COLUMN"
TOP4 = "TOP4"

SUMMARY_COLUMNS = ["column_pos", "column_name", "spark_type", "data_type", "graph_type",
                   "distinct_count", "row_count"]
DISTRIBUTION_COLUMNS = ["column_pos", "column_name", "bucket_pos", "label", "is_null", "is_other",
                        "n", "pct"]
BUCKET_STRUCT = "struct<label:string,is_null:boolean,is_other:boolean,n:bigint,pct:double>"

# Routes of the distribution.
VALUES, TOP, NUMERIC, DATES = "values", "top", "numeric", "dates"


def graph_type(distinct: Column, rows: Column, data_type: Column) -> Column:
    """The summary kind of a column from its distinct count, row count and class."""
    return (F.when(distinct == rows, F.lit(ALL_UNIQUE))
            .when(distinct == 1, F.lit(ALL_SAME))
            .when(distinct <= 3, F.lit(PIE))
            .when(data_type.isin(NUMBER, DATE), F.lit(COLUMN))
            .otherwise(F.lit(TOP4)))


def _route(gt: Column, data_type: Column, distinct: Column) -> Column:
    return (F.when(gt.isin(ALL_SAME, PIE), F.lit(VALUES))
            .when((gt == COLUMN) & (distinct < 10), F.lit(VALUES))
            .when((gt == COLUMN) & (data_type == NUMBER), F.lit(NUMERIC))
            .when((gt == COLUMN) & (data_type == DATE), F.lit(DATES))
            .when(gt == TOP4, F.lit(TOP)))


def summarize(freq: DataFrame, columns: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Summary rows from a frequency table and the list of profiled columns.

    ``columns`` holds ``column_pos, column_name, spark_type, data_type``, and the
    group columns too when the columns differ from group to group (uploads
    with their own headers). Columns of an empty table still get a row, with
    zero counts. The result keeps the internal ranges (``fmin``, ``fmax``,
    ``dmin``, ``dmax``), the route for :func:`distribute` and whether any of the
    column's texts is shortened.
    """
    keys = [*group_cols, "column_pos"]
    stats = freq.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.sum("n").alias("row_count"),
        F.min(finite_or_null(F.col("num"))).alias("fmin"),
        F.max(finite_or_null(F.col("num"))).alias("fmax"),
        F.min("day").alias("dmin"),
        F.max("day").alias("dmax"),
        F.max(is_shortened()).alias("__shortened"))
    if not group_cols:
        base = join_on(F.broadcast(columns), stats, ["column_pos"], how="left")
    elif all(g in columns.columns for g in group_cols):
        base = join_on(columns, stats, keys, how="left")
    else:
        base = join_on(stats, columns, ["column_pos"], how="inner", broadcast_right=True)
    d = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    gt = graph_type(d, r, F.col("data_type"))
    return base.select(
        *group_cols, F.col("column_pos").cast("int").alias("column_pos"), "column_name",
        "spark_type", "data_type", gt.alias("graph_type"), d.alias("distinct_count"),
        r.alias("row_count"), "fmin", "fmax", "dmin", "dmax",
        _route(gt, F.col("data_type"), d).alias("__route"),
        F.coalesce("__shortened", F.lit(False)).alias("__shortened"))


def distribute(freq: DataFrame, summary: DataFrame, group_cols: Sequence[str] = (),
               k: int = 3) -> DataFrame:
    """Ordered buckets of every column, routed by its summary kind.

    One row per (group, column_pos, bucket_pos) with ``label, is_null, is_other,
    n, pct``; ``pct`` is of the (group's) row count.

    Value counts and both histograms share one aggregation: each frequency row
    becomes its value's bucket or its bin, and every bin of a histogram also
    enters with a count of 0, so empty bins need no join. One window then
    numbers the buckets (at most a few dozen per column). Top values take one
    ranking window, limited per task before the shuffle, and one more window
    for the Other bucket.
    """
    keys = [*group_cols, "column_pos"]
    lo, hi, nw = numeric_bounds(F.col("fmin"), F.col("fmax"))
    mn, dw, last = date_bounds(F.col("dmin"), F.col("dmax"))
    routes = summary.select(
        *keys, "__route", F.col("row_count").alias("rows"),
        F.when(F.col("__route") == NUMERIC, lo).alias("lo"),
        F.when(F.col("__route") == NUMERIC, nw).alias("w"),
        F.when(F.col("__route") == DATES, mn).alias("mn"),
        F.when(F.col("__route") == DATES, dw).alias("dw"),
        F.when(F.col("__route") == DATES, last).when(F.col("__route") == NUMERIC, F.lit(NUMERIC_BINS))
        .alias("last")).filter(F.col("__route").isNotNull())
    if group_cols:
        routed = join_spread(freq, routes, keys)
    else:
        routed = join_on(freq, routes, keys, how="inner", broadcast_right=True)

    # --- value counts and histograms: one aggregation, one numbering window ---
    route = F.col("__route")
    is_hist = route.isin(NUMERIC, DATES)
    bin_ = (F.when(route == NUMERIC, numeric_bin(F.col("num"), F.col("lo"), F.col("w")))
            .when(route == DATES, date_bin(F.col("day"), F.col("mn"), F.col("dw"))))
    shape = [*keys, "__route", "rows", "lo", "w", "mn", "dw"]
    observed = (routed.filter(route.isin(VALUES, NUMERIC, DATES))
                .select(*shape, bin_.alias("bin"),
                        *[F.when(~is_hist, F.col(c)).alias(c) for c in ("text", "key", "num", "day")],
                        "n")
                .filter(~is_hist | F.col("bin").isNotNull()))
    empty_bins = (routes.filter(is_hist)
                  .select(*shape, F.explode(F.sequence(F.lit(0), F.col("last"))).alias("bin"),
                          F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("key"),
                          F.lit(None).cast("double").alias("num"), F.lit(None).cast("date").alias("day"),
                          F.lit(0).cast("bigint").alias("n")))
    counted = (observed.unionByName(empty_bins)
               .groupBy(*shape, "bin", "text", "key", "num", "day").agg(F.sum("n").alias("n")))
    order = Window.partitionBy(*keys).orderBy(F.col("bin").asc_nulls_last(), *value_order())
    label = (F.when(route == NUMERIC, one_decimal(numeric_edge(F.col("lo"), F.col("w"), F.col("bin"))))
             .when(route == DATES, date_bin_start(F.col("mn"), F.col("dw"), F.col("bin")).cast("string"))
             .otherwise(F.coalesce(F.col("text"), F.lit(""))))
    plain = counted.select(
        *keys, (F.row_number().over(order) - 1).cast("int").alias("bucket_pos"), label.alias("label"),
        (~is_hist & F.col("text").isNull()).alias("is_null"), F.lit(False).alias("is_other"),
        F.col("n").cast("bigint").alias("n"), share_pct(F.col("n"), F.col("rows")).alias("pct"))

    # --- top values and Other ---
    ranking = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("text").asc(),
                                                F.col("key").asc_nulls_first())
    ranked = (routed.filter((route == TOP) & F.col("text").isNotNull() & ~is_blank(F.col("text")))
              .withColumn("__rank", F.row_number().over(ranking))
              .filter(F.col("__rank") <= k)
              .select(*keys, "rows", "__rank", "text", "n", F.lit(False).alias("__other")))
    placeholders = routes.filter(route == TOP).select(
        *keys, "rows", F.lit(None).cast("int").alias("__rank"), F.lit(None).cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("__other"))
    whole = Window.partitionBy(*keys)
    taken = F.sum(F.when(~F.col("__other"), F.col("n"))).over(whole)
    ranks = F.count(F.when(~F.col("__other"), F.lit(1))).over(whole)
    top_rows = ranked.unionByName(placeholders).select(
        *keys, "rows", "__other", "__rank", "text", "n",
        F.coalesce(taken, F.lit(0)).alias("__taken"), ranks.alias("__ranks"))
    n_top = F.when(F.col("__other"), F.col("rows") - F.col("__taken")).otherwise(F.col("n"))
    top = top_rows.select(
        *keys,
        F.when(F.col("__other"), F.col("__ranks")).otherwise(F.col("__rank") - 1).cast("int").alias("bucket_pos"),
        F.when(F.col("__other"), F.lit(OTHER_LABEL)).otherwise(F.col("text")).alias("label"),
        F.lit(False).alias("is_null"), F.col("__other").alias("is_other"),
        n_top.cast("bigint").alias("n"), share_pct(n_top, F.col("rows")).alias("pct"))
    return plain.unionByName(top)


def column_summary(df: DataFrame, columns: Sequence[str] | None = None, wide_types: bool = False,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """``group..., column_pos, column_name, spark_type, data_type, graph_type, distinct_count, row_count``."""
    keys = group_keys(group_cols)
    freq = frequency_table(shortened(to_cells(df, columns, wide_types, group_cols)), keys)
    cols = columns_frame(df.sparkSession, df.schema, columns, wide_types)
    return summarize(freq, cols, keys).select(*named_groups(group_cols), *SUMMARY_COLUMNS)


def _shown_whole(freq: DataFrame, summary: DataFrame, cells: DataFrame, group_cols: Sequence[str],
                 k: int) -> DataFrame:
    """The frequency table as :func:`distribute` needs it: with whole texts wherever it shows them.

    Of columns with long texts and top values, only values that can be among the
    top ``k`` stay: fewer than ``k`` others are more frequent, or as frequent and
    begin with a smaller text.
    """
    keys = [*group_cols, "column_pos"]
    affected = summary.filter(F.col("__shortened") & F.col("__route").isin(VALUES, TOP)).select(*keys, "__route")
    if affected.isEmpty():
        return freq
    by_column = not group_cols
    rest = join_on(freq, affected, keys, how="left_anti", broadcast_right=by_column)
    counted = (join_on if by_column else join_spread)(freq, affected, keys)
    ranking = Window.partitionBy(*keys).orderBy(F.col("n").desc(), beginning(F.col("text")).asc())
    leading = (counted.filter((F.col("__route") == TOP) & F.col("text").isNotNull() & ~is_blank(F.col("text")))
               .withColumn("__rank", F.rank().over(ranking)).filter(F.col("__rank") <= k))
    shown = materialize(counted.filter(F.col("__route") == VALUES).select(*freq.columns)
                        .unionByName(leading.select(*freq.columns)))
    return rest.select(*freq.columns).unionByName(with_whole_texts(shown, cells, group_cols))


def _described(cells: DataFrame, columns: DataFrame, group_cols: Sequence[str],
               k: int) -> tuple[DataFrame, DataFrame]:
    """The summary and the distribution of a table in cell form.

    Both are stored, at most a few dozen rows per column and group. The
    frequency table, which can be as large as the input, is only cached meanwhile.
    """
    with cached(frequency_table(shortened(cells), group_cols)) as freq:
        summary = materialize(summarize(freq, columns, group_cols))
        shown = _shown_whole(freq, summary, cells, group_cols, k)
        return summary, materialize(distribute(shown, summary, group_cols, k))


def _with_names(dist: DataFrame, summary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    names = summary.select(*group_cols, "column_pos", "column_name")
    return join_on(dist, names, [*group_cols, "column_pos"], how="inner",
                   broadcast_right=not group_cols)


def column_distribution(df: DataFrame, columns: Sequence[str] | None = None,
                        wide_types: bool = False, group_cols: Sequence[str] = (),
                        k: int = 3) -> DataFrame:
    """``group..., column_pos, column_name, bucket_pos, label, is_null, is_other, n, pct``."""
    keys = group_keys(group_cols)
    cols = columns_frame(df.sparkSession, df.schema, columns, wide_types)
    summary, dist = _described(to_cells(df, columns, wide_types, group_cols), cols, keys, k)
    return _with_names(dist, summary, keys).select(*named_groups(group_cols), *DISTRIBUTION_COLUMNS)


def assemble_profile(summary: DataFrame, dist: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One record per column: the summary plus ``graph_data``, its buckets in order.

    ``graph_data`` is NULL for ALL_UNIQUE columns. Each list is short (at most a
    few dozen buckets), so gathering it per column is bounded.
    """
    keys = [*group_cols, "column_pos"]
    lists = dist.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("bucket_pos", "label", "is_null", "is_other", "n",
                                             "pct"))).alias("__buckets"))
    graph_data = F.transform(
        F.col("__buckets"),
        lambda b: F.struct(b["label"].alias("label"), b["is_null"].alias("is_null"),
                           b["is_other"].alias("is_other"), b["n"].alias("n"),
                           b["pct"].alias("pct")))
    return (join_on(summary.select(*group_cols, *SUMMARY_COLUMNS), lists, keys, how="left")
            .select(*group_cols, *SUMMARY_COLUMNS,
                    F.when(F.col("graph_type") != ALL_UNIQUE, graph_data)
                    .cast(f"array<{BUCKET_STRUCT}>").alias("graph_data")))


def profile_table(df: DataFrame, columns: Sequence[str] | None = None, wide_types: bool = False,
                  group_cols: Sequence[str] = (), k: int = 3) -> DataFrame:
    """``group..., column summary fields, graph_data``: the full profile of each column.

    The frequency table feeds the summary and every kind of distribution, so it
    is computed once.
    """
    cols = columns_frame(df.sparkSession, df.schema, columns, wide_types)
    profile = profile_from_cells(to_cells(df, columns, wide_types, group_cols), cols, group_keys(group_cols), k)
    return profile.select(*named_groups(group_cols), *SUMMARY_COLUMNS, "graph_data")


def profile_from_cells(cells: DataFrame, columns: DataFrame, group_cols: Sequence[str],
                       k: int = 3) -> DataFrame:
    """The profile of a table already in cell form, with per-group columns.

    Used for many small tables at once, such as every uploaded file, where
    ``columns`` lists each group's own columns.
    """
    summary, dist = _described(cells, columns, group_cols, k)
    return assemble_profile(summary, dist, group_cols)


def profile_json(profile: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``group..., column_pos, column_name, profile_json``: each column profile as one JSON document.

    The document holds the summary fields and ``graphData``, the ordered list of
    buckets, for a charting front end. Field names follow the profile's columns.
    """
    doc = F.to_json(F.struct(
        F.col("column_name").alias("columnName"), F.col("spark_type").alias("sparkType"),
        F.col("data_type").alias("dataType"), F.col("graph_type").alias("graphType"),
        F.col("distinct_count").alias("distinctCount"), F.col("row_count").alias("rowSize"),
        F.col("graph_data").alias("graphData")), {"ignoreNullFields": "false"})
    return profile.select(*group_cols, "column_pos", "column_name", doc.alias("profile_json"))


def constant_and_unique(df: DataFrame, columns: Sequence[str] | None = None,
                        wide_types: bool = False) -> DataFrame:
    """``column_pos, column_name, graph_type, label, is_null, n`` for constant and all-unique columns.

    A constant (ALL_SAME) column reports its one value as text (``""`` for
    NULL, told apart by ``is_null``) and the row count; an all-unique column
    reports NULL label and ``is_null`` and its distinct count.
    """
    cols = columns_frame(df.sparkSession, df.schema, columns, wide_types)
    cells = to_cells(df, columns, wide_types)
    with cached(frequency_table(shortened(cells))) as freq:
        summary = materialize(summarize(freq, cols).filter(F.col("graph_type").isin(ALL_SAME, ALL_UNIQUE)))
        same = summary.filter(F.col("graph_type") == ALL_SAME).select("column_pos", "__shortened")
        values = join_on(freq, same, ["column_pos"], how="inner", broadcast_right=True)
        if not same.filter("__shortened").isEmpty():
            values = with_whole_texts(materialize(values), cells)
        values = materialize(values.select(
            "column_pos", F.coalesce(F.col("text"), F.lit("")).alias("label"),
            F.col("text").isNull().alias("is_null")))
    out = join_on(summary, values, ["column_pos"], how="left", broadcast_right=True)
    return out.select(
        "column_pos", "column_name", "graph_type",
        F.when(F.col("graph_type") == ALL_SAME, F.col("label")).alias("label"),
        F.when(F.col("graph_type") == ALL_SAME, F.col("is_null")).alias("is_null"),
        F.when(F.col("graph_type") == ALL_SAME, F.col("row_count"))
        .otherwise(F.col("distinct_count")).cast("bigint").alias("n"))
