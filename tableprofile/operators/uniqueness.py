"""Minimal sets of one or two columns that identify every distinct row.

A set is unique when no two distinct rows agree on all of its columns, NULL
equal to NULL. Such a set gives a total order for paging.

* Single columns come from exact distinct counts: a column is unique alone when
  its distinct count (NULL counted as a value) equals the number of distinct rows.
* A pair can only be unique if the product of its two distinct counts reaches
  the number of distinct rows, and if no two distinct rows of a small slice of
  the table agree on it. The few candidates left are tested together on all rows, in
  one pass that counts, per pair, the distinct 96-bit fingerprints of its values.
  Fingerprints never split equal values, so a pair whose fingerprint count
  reaches the number of distinct rows is certainly unique; a different pair of
  values sharing a fingerprint is the only way to miss one, with a chance near
  ``rows^2 / 2^97``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.functions.text import col_ref, merge_signed_zero
from tableprofile.operators.rows import exact_duplicate_rows
from tableprofile.plans.profile import column_summary
from tableprofile.session import materialize


def _identity(c, dt: T.DataType):
    """Exact text of a value, marked so that NULL differs from every value.

    Spark's hashes skip NULL inputs, which would make (NULL, x) and (x, NULL)
    hash alike; the marker keeps them apart.
    """
    value = merge_signed_zero(c, dt)
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        text = F.to_json(value, {"ignoreNullFields": "false"})
    else:
        text = value.cast("string")
    return F.coalesce(F.concat(F.lit("v"), text), F.lit("n"))


def distinct_row_count(df: DataFrame, key_hint: str | None = None) -> int:
    """Number of distinct rows: all rows minus the surplus copies of repeated rows."""
    first = df.columns[0] if key_hint is None else key_hint
    total = df.count()
    dups = exact_duplicate_rows(df, [first]).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("extra")).first()["extra"]
    return total - int(dups)


def _still_unique(rows: DataFrame, pairs: list[tuple[int, int]], distinct_rows: int) -> list[tuple[int, int]]:
    """The pairs of ``__k`` columns with as many distinct values as there are distinct rows."""
    cells = [F.struct(F.lit(p).alias("pair"),
                      F.xxhash64(F.col(f"__k{a}"), F.col(f"__k{b}")).alias("h1"),
                      F.hash(F.col(f"__k{b}"), F.col(f"__k{a}")).alias("h2"))
             for p, (a, b) in enumerate(pairs)]
    if not cells:
        return []
    counts = (rows.select(F.inline(F.array(*cells)))
              .groupBy("pair", "h1", "h2").agg(F.count(F.lit(1)).alias("__rows"))
              .groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") == distinct_rows).select("pair").collect())
    return [pairs[p] for p in sorted(r["pair"] for r in counts)]


def minimal_unique_column_sets(df: DataFrame, slice_rows: int = 20_000) -> DataFrame:
    """``columns array<string>, size int``: unique single columns, then minimal unique pairs.

    ``slice_rows`` is about how many rows first rule pairs out; the answer doesn't depend on it.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    summary = column_summary(df).select("column_pos", "distinct_count").collect()
    distinct = {r["column_pos"]: r["distinct_count"] for r in summary}
    rows = distinct_row_count(df)
    singles = [i for i in range(len(fields)) if distinct[i] == rows]
    others = [i for i in range(len(fields)) if i not in singles]
    candidates = [(a, b) for a, b in combinations(others, 2) if distinct[a] * distinct[b] >= rows]
    found = [([fields[i].name], 1) for i in singles]
    if candidates and rows > 0:
        ids = [_identity(col_ref(f.name), f.dataType) for f in fields]
        safe = df.select(*[c.alias(f"__k{i}") for i, c in enumerate(ids)])
        some = materialize(safe.sample(min(1.0, slice_rows / rows), seed=1).distinct())
        candidates = _still_unique(some, candidates, some.count())
        found += [([fields[a].name, fields[b].name], 2) for a, b in _still_unique(safe, candidates, rows)]
    return spark.createDataFrame(found, "columns array<string>, size int")
