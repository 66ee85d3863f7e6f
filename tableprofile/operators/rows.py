"""Row-level operators: counts, text rendering, blanks, pages, repeats, ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.functions.text import (
    as_text_or_empty, col_ref, finite_or_null, is_blank, merge_signed_zero, share_pct)
from tableprofile.functions.types import is_numeric
from tableprofile.operators.joins import join_spread


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, row_count``: all rows, repeats and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.col("row_count").cast("bigint"))


def stringify_rows(df: DataFrame) -> DataFrame:
    """Every cell as the text a cast to string gives it, NULL as ``""``; names kept."""
    return df.select(*[as_text_or_empty(col_ref(f.name)).alias(f.name) for f in df.schema.fields])


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor blank (empty after trimming U+0020)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~is_blank(c.cast("string")))


def page_rows(df: DataFrame, page: int, size: int, order_by: Sequence[str | Column],
              position: str = "row_pos") -> DataFrame:
    """Page ``page`` (from 0) of ``size`` rows in ``order_by`` order, with 1-based positions.

    ``ORDER BY ... OFFSET page * size LIMIT size``: each task keeps only its first
    ``(page + 1) * size`` rows, so a shallow page never sorts the whole table.
    The order should be total up to identical rows.
    """
    if page < 0 or size < 0:
        raise ValueError("page and size must not be negative")
    columns = list(df.columns)
    order = [col_ref(c) if isinstance(c, str) else c for c in order_by]
    if not order:
        # No order given: rows keep the order in which the input is read.
        df = df.withColumn("__seq", F.monotonically_increasing_id())
        order = [F.col("__seq")]
    picked = df.orderBy(*order).offset(page * size).limit(size)
    w = Window.orderBy(*order)
    return picked.select((F.row_number().over(w) + F.lit(page * size)).cast("bigint").alias(position),
                         *[col_ref(c) for c in columns])


def preview_rows(df: DataFrame, size: int = 100, order_by: Sequence[str | Column] = (),
                 ) -> DataFrame:
    """The first ``size`` rows as text, ``row_no`` from 1, NULL shown as ``""``."""
    page = page_rows(df, 0, size, order_by, position="row_no")
    return page.select("row_no", *[as_text_or_empty(col_ref(c)).alias(c) for c in df.columns])


def null_blank_rates(df: DataFrame) -> DataFrame:
    """``column_pos, column_name, row_count, null_count, blank_count, null_pct`` in one pass.

    A struct whose fields are NULL and an empty list are not NULL. Blanks are
    counted only for string columns: non-NULL text that is empty after trimming
    U+0020 spaces.
    """
    fields = df.schema.fields
    safe = df.toDF(*[f"__c{i}" for i in range(len(fields))])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"__c{i}")
        aggs.append(F.count_if(c.isNull()).alias(f"__null{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & is_blank(c)).alias(f"__blank{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__blank{i}"))
    counted = safe.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("column_pos"), F.lit(f.name).alias("column_name"),
                     F.col(f"__null{i}").alias("null_count"), F.col(f"__blank{i}").alias("blank_count"))
            for i, f in enumerate(fields)]
    return (counted.select(F.col("__rows").alias("row_count"), F.inline(F.array(*rows)))
            .select(F.col("column_pos").cast("int"), "column_name",
                    F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
                    F.col("blank_count").cast("bigint"),
                    share_pct(F.col("null_count"), F.col("row_count")).alias("null_pct")))


def _normalized(df: DataFrame) -> list[Column]:
    return [merge_signed_zero(col_ref(f.name), f.dataType) for f in df.schema.fields]


def exact_duplicate_rows(df: DataFrame, report: Sequence[str]) -> DataFrame:
    """``report..., copies`` for each distinct row that occurs at least twice.

    Rows are equal when every column is, NULL equal to NULL and NaN to NaN.
    A 64-bit fingerprint of each row is counted first, which shuffles a few
    bytes per row; only rows whose fingerprint repeats are then grouped by
    their full values, which decides exactly which of them are copies.
    """
    norm = _normalized(df)
    safe_names = [f"__c{i}" for i in range(len(norm))]
    base = df.select(*[c.alias(n) for c, n in zip(norm, safe_names)])
    fp = base.withColumn("__fp", F.xxhash64(*[F.col(n) for n in safe_names]))
    repeated = fp.groupBy("__fp").agg(F.count(F.lit(1)).alias("__cnt")).filter(F.col("__cnt") > 1)
    # Copies of one row share a fingerprint; their input partitions keep them apart here.
    candidates = join_spread(fp, repeated.select("__fp"), ["__fp"], salt=F.spark_partition_id())
    copies = (candidates.groupBy(*safe_names).agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    index = {f.name: i for i, f in enumerate(df.schema.fields)}
    return copies.select(*[F.col(f"__c{index[r]}").alias(r) for r in report],
                         F.col("copies").cast("bigint"))


def min_max(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, min_num, max_num, min_date, max_date`` for each column.

    NULL, NaN and infinities are ignored; -0.0 equals 0.0. Numbers fill the
    ``_num`` pair as doubles, dates the ``_date`` pair. One aggregate for all.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, c in enumerate(columns):
        dt = types[c]
        if is_numeric(dt):
            v = finite_or_null(F.col(c).cast("double") + F.lit(0.0))
            aggs += [F.min(v).alias(f"__a{i}"), F.max(v).alias(f"__b{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"__a{i}").alias("min_num"),
                                 F.col(f"__b{i}").alias("max_num"),
                                 F.lit(None).cast("date").alias("min_date"),
                                 F.lit(None).cast("date").alias("max_date")))
        else:
            v = F.col(c).cast("date")
            aggs += [F.min(v).alias(f"__a{i}"), F.max(v).alias(f"__b{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"),
                                 F.lit(None).cast("double").alias("min_num"),
                                 F.lit(None).cast("double").alias("max_num"),
                                 F.col(f"__a{i}").alias("min_date"), F.col(f"__b{i}").alias("max_date")))
    return df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.inline(F.array(*rows)))
