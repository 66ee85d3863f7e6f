"""Which columns can refer to a key column of another table.

Every table is read once. Its values are grouped together with those of all
other tables, so each value knows the set of columns that hold it. Many values
share the same set, so what is left to compare is a short list of sets with
their numbers of values: a column can refer to a key if every set with the
column also has the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts of more bytes than this are compared by their SHA-256, which is shorter to shuffle.
_LONG_TEXT = 64


def _identity(value: Column, kind: T.DataType) -> Column:
    """Text that is equal for equal values only: integers by value, strings exactly, never one for the other."""
    if isinstance(kind, T.IntegralType):
        return F.concat(F.lit("i"), value.cast("bigint").cast("string"))
    return F.when(F.octet_length(value) > _LONG_TEXT, F.concat(F.lit("h"), F.sha2(value, 256))).otherwise(
        F.concat(F.lit("s"), value))


def _held_values(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, list[tuple[int, str, str]]]:
    """``column, value`` for every integer and string cell, and the columns as (number, table, name)."""
    columns, cells = [], None
    for table, df in tables.items():
        plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
        held = []
        for i, field in enumerate(df.schema):
            if isinstance(field.dataType, T.IntegralType | T.StringType):
                held.append(F.struct(F.lit(len(columns)).alias("column"),
                                     _identity(F.col(f"c{i}"), field.dataType).alias("value")))
                columns.append((len(columns), table, field.name))
        if held:
            rows = plain.select(F.inline(F.array(*held)))
            cells = rows if cells is None else cells.unionByName(rows)
    if cells is None:
        raise ValueError("no table has an integer or string column")
    return cells, columns


def key_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each column and key column of another table that holds all of its values.

    ``from_table, from_column, to_table, to_column, from_values, to_values,
    fit_rank``. A key column has rows, no NULL and no value twice. Integers of any
    width and strings take part. ``from_values`` and ``to_values`` count distinct
    values, and ``fit_rank`` orders a column's keys by size, the closest fit first.
    NULLs of the referring column don't matter, but it must hold some value.
    Matches by chance, such as small numbers inside a long range, are listed too.
    """
    cells, columns = _held_values(tables)
    spark = cells.sparkSession
    counted = cells.groupBy("value", "column").agg((F.count(F.lit(1)) > 1).alias("again"))
    # At most one entry for each column, however common the value is.
    held = counted.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("column", "again"))).alias("held"))
    sets = held.groupBy(F.col("value").isNull().alias("none"), "held").agg(F.count(F.lit(1)).alias("n"))

    names = F.broadcast(spark.createDataFrame(columns, "column int, table string, name string"))
    single = sets.select("none", "n", F.inline("held"))
    sizes = single.groupBy("column").agg(
        F.sum(F.when(F.col("none"), 0).otherwise(F.col("n"))).alias("values"),
        F.bool_or(F.col("none") | F.col("again")).alias("no_key")).join(names, "column")
    source = sizes.select(F.col("column").alias("a"), F.col("table").alias("from_table"),
                          F.col("name").alias("from_column"), F.col("values").alias("from_values"))
    keys = sizes.filter(~F.col("no_key")).select(
        F.col("column").alias("b"), F.col("table").alias("to_table"), F.col("name").alias("to_column"),
        F.col("values").alias("to_values"))

    ids = sets.filter(~F.col("none")).select("n", F.col("held.column").alias("ids"))
    both = (ids.select("n", "ids", F.explode("ids").alias("a")).select("n", "a", F.explode("ids").alias("b"))
            .groupBy("a", "b").agg(F.sum("n").alias("shared")))
    # ``source`` and ``keys`` have a row for each column of the tables at most.
    fits = (both.join(F.broadcast(source), "a").join(F.broadcast(keys), "b")
            .filter((F.col("shared") == F.col("from_values")) & (F.col("from_table") != F.col("to_table"))))
    by_size = Window.partitionBy("from_table", "from_column").orderBy("to_values")
    return fits.select("from_table", "from_column", "to_table", "to_column", "from_values", "to_values",
                       F.rank().over(by_size).cast("int").alias("fit_rank"))
