"""Positions within groups that stay distributed when one group is huge.

``row_number()`` over ``Window.partitionBy(group)`` sends each group to one
task. When a group may hold a large share of all rows, we instead
range-partition on (group, order), which splits a hot group across many
partitions, number rows inside each partition, and add the sizes of the same
group in earlier partitions. Only a table of (partition, group) counts is
aggregated; no group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.session import materialize


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordinal_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its group, by ``order``.

    ``order`` should be a total order within a group; rows that tie get
    distinct positions in some order.
    """
    n = _partitions(df, partitions)
    sort_keys = [*(F.col(g).asc_nulls_first() for g in group_cols), *order]
    # Range bounds come from a sample seeded per shuffle, and positions inside a
    # partition depend on it, so each row's partition and position are kept
    # once and read by both the counts and the final join.
    ranged = materialize(df.repartitionByRange(n, *sort_keys)
                         .sortWithinPartitions(*sort_keys)
                         .withColumn("__pid", F.spark_partition_id())
                         .withColumn("__mid", F.monotonically_increasing_id()))
    counts = ranged.groupBy("__pid", *group_cols).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__mid").alias("__first"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("__pid").alias("__opid"),
        *[F.col(g).alias(f"__og{i}") for i, g in enumerate(group_cols)],
        F.col("__first"),
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"))
    cond = [F.col("__pid") == F.col("__opid")]
    cond += [F.col(g).eqNullSafe(F.col(f"__og{i}")) for i, g in enumerate(group_cols)]
    joined = ranged.join(offsets, on=cond, how="inner").drop(
        "__opid", *[f"__og{i}" for i in range(len(group_cols))])
    return (joined
            .withColumn(name, (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("bigint"))
            .drop("__pid", "__mid", "__first", "__offset"))
