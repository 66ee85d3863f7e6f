"""One-pass estimates with small, bounded memory per column.

* distinct counts: an HLL sketch per column (exact while a column has few values);
* most frequent values: a frequent-items sketch;
* quartiles: Greenwald-Khanna quantile summaries.

Every estimate is a partial aggregate merged across tasks, so each task sends
one small sketch per column and nothing grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.functions.text import col_ref, finite_or_null, is_blank, merge_signed_zero

HLL_LG_K = 14           # 2^14 buckets: about 0.8% standard error, 16 KB per column
TOP_K_TRACKED = 10000   # frequent-items capacity: error about 0.03% of the row count
QUANTILE_ACCURACY = 10000


def _identity_text(c, dt: T.DataType):
    value = merge_signed_zero(c, dt)
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    if isinstance(dt, T.BinaryType):
        return F.hex(value)
    return value.cast("string")


def approx_distinct_count(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``column_pos, column_name, approx_distinct``: distinct non-NULL values per column.

    Strings compare by exact text, NaN is one value and -0.0 equals 0.0.
    """
    fields = df.schema.fields
    # The sketch skips empty strings, so every value gets a one-letter prefix.
    sketches = [F.hll_sketch_agg(F.concat(F.lit("v"), _identity_text(col_ref(f.name), f.dataType)),
                                 lg_k).alias(f"__s{i}")
                for i, f in enumerate(fields)]
    rows = [F.struct(F.lit(i).alias("column_pos"), F.lit(f.name).alias("column_name"),
                     F.hll_sketch_estimate(F.col(f"__s{i}")).cast("double").alias("approx_distinct"))
            for i, f in enumerate(fields)]
    return df.agg(*sketches).select(F.inline(F.array(*rows)))


def approx_top_k_values(df: DataFrame, column: str, k: int = 3,
                        tracked: int = TOP_K_TRACKED) -> DataFrame:
    """``rank, value, n``: the estimated ``k`` most frequent non-blank values.

    NULL and values blank after trimming U+0020 are left out. Ranks follow the
    estimated count, ties by value.
    """
    v = col_ref(column).cast("string")
    kept = df.select(v.alias("__v")).filter(F.col("__v").isNotNull() & ~is_blank(F.col("__v")))
    top = kept.agg(F.expr(f"approx_top_k(__v, {int(k)}, {int(tracked)})").alias("__top"))
    items = top.select(F.inline("__top"))
    item_col, count_col = items.columns[0], items.columns[1]
    ranked = items.select(F.col(item_col).alias("value"), F.col(count_col).cast("bigint").alias("n"))
    # At most k rows: the ranking window runs on the single merged sketch.
    order = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int")).select("rank", "value", "n")


def approx_quartiles(df: DataFrame, columns: Sequence[str],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``column_name, q25, q50, q75`` over the finite non-NULL values of each column.

    Each quartile is a value of the column whose rank is within ``1 / accuracy``
    of the count of the exact rank. A column with no finite value gives NULLs.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = [F.percentile_approx(finite_or_null(col_ref(c).cast("double") + F.lit(0.0)), probs,
                                accuracy).alias(f"__q{i}") for i, c in enumerate(columns)]
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"__q{i}")[0].alias("q25"), F.col(f"__q{i}")[1].alias("q50"),
                     F.col(f"__q{i}")[2].alias("q75")) for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
