"""A landed table without repeated rows, blanks and spelling variants.

Values that differ in case only count as one once all take the most frequent
spelling. The spellings of all string columns are counted together in one pass;
only those that must change are looked up when the table is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.functions.text import col_ref
from tableprofile.plans.profile import profile_table
from tableprofile.session import materialize


def _trimmed(value: Column) -> Column:
    """Without U+0020 spaces at both ends; NULL if nothing is left."""
    return F.nullif(F.trim(value), F.lit(""))


def _spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, n, clean`` for each different value of the given string columns."""
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), col_ref(c).alias("value")) for c in columns]))).filter(F.col("value").isNotNull())
    counted = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("trimmed", _trimmed(F.col("value")))
    # Values that are equal but for spaces are one spelling, so their counts belong together.
    folded = [F.col("column"), F.lower("trimmed")]
    together = counted.withColumn("uses", F.sum("n").over(Window.partitionBy("column", F.lower("trimmed"), "trimmed")))
    by_use = Window.partitionBy(*folded).orderBy(F.desc("uses"), "trimmed")
    return together.select("column", "value", "n", F.when(F.col("trimmed").isNotNull(), F.first("trimmed").over(by_use)).alias("clean"))


def clean_table(df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned table, stored below ``root``, and ``column_name, changed_rows`` of its string columns.

    In this order: rows equal in every column are kept once (NULL equals NULL and NaN
    equals NaN); string values lose spaces at both ends; empty ones become NULL; and
    values of a column that are equal in lower case all take the most frequent
    spelling, at a tie the first in code point order. Other columns stay as they
    are, except that -0.0 becomes 0.0. ``root`` must be new; it keeps the distinct
    rows as ``distinct`` and the result as ``clean``.
    """
    spark = df.sparkSession
    df.dropDuplicates().write.parquet(f"{root}/distinct")
    kept = spark.read.schema(df.schema).parquet(f"{root}/distinct")
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    if not texts:
        kept.write.parquet(f"{root}/clean")
        return spark.read.parquet(f"{root}/clean"), spark.createDataFrame([], "column_name string, changed_rows bigint")

    changes = materialize(_spellings(kept, texts).filter(~F.col("value").eqNullSafe(F.col("clean"))))
    respelt = changes.filter(~_trimmed(F.col("value")).eqNullSafe(F.col("clean")))
    # One row for each column at most.
    looked_up = {r[0] for r in respelt.select("column").distinct().collect()}
    clean = kept
    for c in texts:
        value = col_ref(c)
        if c in looked_up:
            own = respelt.filter(F.col("column") == c).select(F.col("value").alias("__from"), F.col("clean").alias("__to"))
            clean = clean.join(own, value == F.col("__from"), "left").withColumn(
                c, F.coalesce("__to", _trimmed(value))).drop("__from", "__to")
        else:
            clean = clean.withColumn(c, _trimmed(value))
    clean.select(*map(col_ref, df.columns)).write.parquet(f"{root}/clean")
    changed = changes.groupBy(F.col("column").alias("column_name")).agg(F.sum("n").alias("changed_rows"))
    return spark.read.schema(df.schema).parquet(f"{root}/clean"), changed


def clean_and_profile(df: DataFrame, root: str) -> DataFrame:
    """The profile of the cleaned table, with ``changed_rows``: rows whose value cleaning changed."""
    clean, changed = clean_table(df, root)
    profile = profile_table(clean)
    # ``changed`` has a row for each string column at most.
    return profile.join(F.broadcast(changed), "column_name", "left").select(
        *profile.columns, F.coalesce("changed_rows", F.lit(0)).alias("changed_rows"))
