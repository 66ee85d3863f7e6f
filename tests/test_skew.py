"""Hot groups: a key holding a third of all rows still gets exact, distributed results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tableprofile.operators.frequencies import value_counts
from tableprofile.operators.ordinal import ordinal_within


def test_ordinal_within_hot_group(spark):
    rng = random.Random(5)
    # Enough rows that range bounds come from a sample, not from every row.
    rows = [("hot" if i % 3 == 0 else f"g{rng.randrange(40)}", rng.randrange(10**6), i) for i in range(30000)]
    df = spark.createDataFrame(rows, "grp string, t bigint, id int").repartition(6)
    out = ordinal_within(df, ["grp"], [F.col("t").asc(), F.col("id").asc()], partitions=8)
    got = {r["id"]: r["ordinal"] for r in out.collect()}
    by_group = {}
    for g, t, i in rows:
        by_group.setdefault(g, []).append((t, i))
    for members in by_group.values():
        for pos, (_, i) in enumerate(sorted(members)):
            assert got[i] == pos


def test_value_counts_of_many_values_in_typed_order(spark):
    values = [None] * 5 + [float(x % 997) for x in range(5000)] + [float("nan")] * 3 + [-0.0] * 2
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = value_counts(df, "v").orderBy("bucket_pos").collect()
    assert rows[0]["is_null"] and rows[0]["n"] == 5
    numbers = [float(r["label"]) for r in rows[1:]]
    assert numbers[:-1] == sorted(numbers[:-1]) and rows[-1]["label"] == "NaN"
    assert [r["bucket_pos"] for r in rows] == list(range(len(rows)))
    assert sum(r["n"] for r in rows) == len(values)
    zero = [r for r in rows if r["label"] == "0.0"][0]
    assert zero["n"] == 5000 // 997 + 1 + 2
