"""Column names cleaned to letters, digits and single underscores, then made unique.

Cleaning, by Unicode code point:

1. a name that starts with a decimal digit gets a leading ``_``;
2. letters of any script and decimal digits are kept with their case;
3. each run of other characters, underscores included, becomes one ``_``;
4. one trailing ``_`` is dropped, a leading one kept;
5. an empty result becomes ``_c<pos>``.

Making unique, in column order and ignoring case: a name that is new keeps its
text; the n-th occurrence of a name (n >= 2) becomes ``name_n``; a first
occurrence that an earlier final name already holds becomes ``name_2``; and
the suffix rises until the name is free.

Both steps are Spark expressions over a column or an array of names, so they
run per table (or per uploaded file) inside the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def clean_name(name: Column, pos: Column) -> Column:
    """One cleaned name; ``pos`` (0-based) names an empty result."""
    prefixed = F.when(name.rlike(r'^\p{Nd}'), F.concat(F.lit("_"), name)).otherwise(name)
    collapsed = F.regexp_replace(prefixed, r'[^\p{L}\p{Nd}]+', '_')
    trimmed = F.regexp_replace(collapsed, r'_\z', '')
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0,
                  F.concat(F.lit("_c"), pos.cast("string"))).otherwise(trimmed)


def clean_names(names: Column) -> Column:
    """``array<string>`` of cleaned names, position by position."""
    return F.transform(names, lambda n, i: clean_name(n, i))


def unique_names(cleaned: Column) -> Column:
    """``array<string>``: cleaned names made unique ignoring case, in column order."""
    lowered = F.transform(cleaned, lambda c: F.lower(c))
    # Occurrence number of each name among the names up to and including it.
    occurrence = F.transform(
        cleaned, lambda c, i: F.size(F.filter(F.slice(lowered, 1, i + 1), lambda x: x == F.lower(c))))
    pairs = F.arrays_zip(cleaned.alias("name"), occurrence.alias("nth"))

    def step(acc, p):
        taken = F.transform(acc, lambda a: F.lower(a))
        name, nth = p["name"], p["nth"]
        keeps = (nth == 1) & ~F.array_contains(taken, F.lower(name))
        start = F.greatest(nth, F.lit(2))
        # Among size(acc) + 1 consecutive suffixes at least one is free.
        candidates = F.transform(F.sequence(start, start + F.size(acc)),
                                 lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(candidates, lambda c: ~F.array_contains(taken, F.lower(c)))
        chosen = F.when(keeps, name).otherwise(F.get(free, 0))
        return F.concat(acc, F.array(chosen))

    return F.aggregate(pairs, F.array().cast("array<string>"), step)


def normalize_columns(df: DataFrame) -> DataFrame:
    """The table with cleaned, unique column names, renamed by position."""
    spark: SparkSession = df.sparkSession
    names = spark.createDataFrame([(list(df.columns),)], "names array<string>")
    final = names.select(unique_names(clean_names(F.col("names"))).alias("n")).first()["n"]
    return df.toDF(*final)


def normalized_names(spark: SparkSession, names: Sequence[str]) -> list[str]:
    """Cleaned, unique names for a list of names (the same rules as for tables)."""
    frame = spark.createDataFrame([(list(names),)], "names array<string>")
    return list(frame.select(unique_names(clean_names(F.col("names"))).alias("n")).first()["n"])
