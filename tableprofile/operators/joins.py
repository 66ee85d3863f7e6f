"""Joins on group keys where NULL is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SALTS = 16


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
            broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL, keeping the left side's key columns.

    ``broadcast_right`` is for a right side whose size is bounded by the schema
    (one row per column, say) or was counted.
    """
    keys = list(keys)
    if keys == ["column_pos"]:
        # Column positions are never NULL, so a plain equi-join is the same.
        side = F.broadcast(right) if broadcast_right else right
        return left.join(side, on=keys, how=how)
    renamed = right.select(*[F.col(k).alias(f"__rk_{i}") for i, k in enumerate(keys)],
                           *[F.col(c) for c in right.columns if c not in keys])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    if not keys:
        return left.crossJoin(renamed)
    cond = [F.col(k).eqNullSafe(F.col(f"__rk_{i}")) for i, k in enumerate(keys)]
    return left.join(renamed, on=cond, how=how).drop(*[f"__rk_{i}" for i in range(len(keys))])


def join_spread(left: DataFrame, right: DataFrame, keys: Sequence[str], salt: Column | None = None,
                salts: int = SALTS) -> DataFrame:
    """Inner :func:`join_on` for a left side where one key may hold a large share of the rows.

    Each key of the left side is split into ``salts`` parts, and the right side,
    one small row per key, is sent to all of them. ``salt`` is any whole number
    that differs within a key; by default a hash of the left side's other columns.
    """
    if salt is None:
        salt = F.xxhash64(*[c for c in left.columns if c not in keys])
    dealt = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return join_on(left.withColumn("__salt", F.pmod(salt, F.lit(salts)).cast("int")), dealt,
                   [*keys, "__salt"]).drop("__salt")
