"""The long *cell* form of a table and its frequency table.

Every statistic of the profiler -- row and distinct counts, ranges, value
counts, top values and histograms -- can be derived from one frequency table:
the count of each distinct value of each column. We build it in one pass over
the input, for all columns together, so the number of scans does not grow
with the width of the table:

    table -- inline(array(struct per column)) -- groupBy(group, column_pos, value).count()

Each cell carries
  ``text``  the value's text, NULL for NULL (its label, and its identity for plain types);
  ``key``   an exact identity where the text is not one (arrays, structs, maps, binary);
  ``num``   a double for physically numeric columns, for ordering and binning;
  ``day``   a date for DATE-class columns, for binning.
-0.0 is merged into 0.0 before anything is derived, and Spark's grouping treats
every NaN as one value, so ``distinct`` counts follow the profiler's rules.

Long texts are mostly different from each other, and counting them needs only to
know which are equal. :func:`shortened` cells carry their beginning and a SHA-256
digest, so the texts themselves are not shuffled; :func:`with_whole_texts` looks
up the few that a result shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.functions.text import is_blank, merge_signed_zero, numeric_value
from tableprofile.functions.types import DATE, classify, type_name
from tableprofile.operators.joins import join_on

CELL_FIELDS = ("text", "key", "num", "day")
#: Texts of more than ``LONG`` bytes are shortened to ``HEAD`` characters.
LONG, HEAD = 256, 64
#: What the key of a shortened cell begins with; no other key does.
DIGEST = "sha256:"
#: Most texts looked up by a broadcast join: about 10 MB of digests.
FEW_TEXTS = 100_000


def group_keys(group_cols: Sequence[str]) -> list[str]:
    """Working names of the group columns, which can't clash with the fields of a cell."""
    return [f"__group{i}" for i in range(len(group_cols))]


def named_groups(group_cols: Sequence[str]) -> list[Column]:
    """The group columns under their own names again."""
    return [F.col(k).alias(g) for k, g in zip(group_keys(group_cols), group_cols)]


def column_infos(schema: T.StructType, columns: Sequence[str] | None = None,
                 wide_types: bool = False) -> list[tuple[int, T.StructField]]:
    """(position, field) pairs for the chosen columns, in schema order."""
    fields = list(enumerate(schema.fields))
    if columns is None:
        return fields
    wanted = list(columns)
    by_name = {f.name: (i, f) for i, f in fields}
    missing = [c for c in wanted if c not in by_name]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return sorted((by_name[c] for c in wanted), key=lambda p: p[0])


def columns_frame(spark: SparkSession, schema: T.StructType, columns: Sequence[str] | None = None,
                  wide_types: bool = False) -> DataFrame:
    """One row per profiled column: its position, stored name, type name and class.

    Built from the schema alone, so it has as many rows as the table has columns.
    """
    rows = [(i, f.name, type_name(f.dataType), classify(f.dataType, wide_types))
            for i, f in column_infos(schema, columns, wide_types)]
    return spark.createDataFrame(
        rows, "column_pos int, column_name string, spark_type string, data_type string")


def _cell(field_ref: Column, dt: T.DataType, pos: int, wide_types: bool) -> Column:
    value = merge_signed_zero(field_ref, dt)
    text = value.cast("string")
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        key = F.to_json(value, {"ignoreNullFields": "false"})
    elif isinstance(dt, T.BinaryType):
        key = F.hex(value)
    else:
        key = F.lit(None).cast("string")
    num = numeric_value(value, dt)
    if classify(dt, wide_types) == DATE:
        day = value.cast("date")
    else:
        day = F.lit(None).cast("date")
    return F.struct(F.lit(pos).alias("column_pos"), text.alias("text"), key.alias("key"),
                    num.alias("num"), day.alias("day"))


def to_cells(df: DataFrame, columns: Sequence[str] | None = None, wide_types: bool = False,
             group_cols: Sequence[str] = ()) -> DataFrame:
    """The table as one row per (row, column): ``group..., column_pos, text, key, num, day``.

    Group columns come under the names of :func:`group_keys`. Columns are addressed by position, so names with dots, backticks or repeats
    are safe, and none of our working names can clash with a user column.
    """
    schema = df.schema
    picked = column_infos(schema, columns, wide_types)
    n = len(schema.fields)
    safe = [f"__c{i}" for i in range(n)]
    renamed = df.toDF(*safe)
    group_idx = []
    for g in group_cols:
        matches = [i for i, f in enumerate(schema.fields) if f.name == g]
        if len(matches) != 1:
            raise ValueError(f"group column {g!r} must name exactly one column")
        group_idx.append(matches[0])
    cells = [_cell(F.col(safe[i]), f.dataType, i, wide_types) for i, f in picked]
    if not cells:
        raise ValueError("no columns to profile")
    groups = [F.col(safe[i]).alias(k) for i, k in zip(group_idx, group_keys(group_cols))]
    return (renamed
            .select(*groups, F.inline(F.array(*cells))))


def frequency_table(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count of each distinct (group, column, value): ``group..., column_pos, text, key, num, day, n``.

    Partial aggregation before the shuffle absorbs hot values: a constant column
    leaves each task as a single row.
    """
    keys = [*group_cols, "column_pos", *CELL_FIELDS]
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def is_shortened() -> Column:
    return F.coalesce(F.col("key").startswith(DIGEST), F.lit(False))


def beginning(text: Column) -> Column:
    """The part of a text that shortening leaves, for comparing whole and shortened ones."""
    return F.substring(text, 1, HEAD)


def shortened(cells: DataFrame, *more: Column) -> DataFrame:
    """Cells with a digest as ``key`` in place of a long text; ``more`` columns of the whole cells are added.

    A text whose beginning is blank stays whole, so that blank texts can still be told.
    """
    size = F.greatest(F.octet_length("text"), F.coalesce(F.octet_length("key"), F.lit(0)))
    long = (size > LONG) & ~is_blank(beginning(F.col("text")))
    digest = F.concat(F.lit(DIGEST), F.sha2(F.coalesce("key", "text"), 256))
    changed = {"text": F.when(long, beginning(F.col("text"))).otherwise(F.col("text")),
               "key": F.when(long, digest).otherwise(F.col("key"))}
    return cells.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in cells.columns], *more)


def with_whole_texts(rows: DataFrame, cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows of a shortened frequency table with whole texts and keys again, looked up among ``cells``.

    ``rows`` should be stored: they are read three times. Only texts that they
    hold are shuffled, unless there are more than :data:`FEW_TEXTS` of them.
    """
    keys = [*group_cols, "column_pos", "key"]
    wanted = rows.filter(is_shortened()).select(*keys)
    few = wanted.count() <= FEW_TEXTS
    whole = shortened(cells, F.struct("text", "key").alias("__whole")).filter(is_shortened())
    found = (join_on(whole.select(*keys, "__whole"), wanted, keys, broadcast_right=few)
             .groupBy(*keys).agg(F.first("__whole").alias("__whole")))
    both = join_on(rows, found, keys, how="left")
    return both.select(*[F.when(F.col("__whole").isNotNull(), F.col("__whole")[c]).otherwise(F.col(c)).alias(c)
                         if c in ("text", "key") else F.col(c) for c in rows.columns])
