"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableprofile.operators.approx import approx_distinct_count, approx_quartiles, approx_top_k_values
from tableprofile.operators.frequencies import top_k_values
from tableprofile.plans.profile import column_summary


def test_distinct_estimates(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    est = {r["column_pos"]: r["approx_distinct"] for r in approx_distinct_count(g).collect()}
    nulls = {i: g.filter(F.col(f"`{c}`").isNull()).limit(1).count() for i, c in enumerate(g.columns)}
    for r in column_summary(g).collect():
        exact = r["distinct_count"] - nulls[r["column_pos"]]
        if exact <= 100:
            assert est[r["column_pos"]] == exact
        else:
            assert abs(est[r["column_pos"]] - exact) <= 0.05 * exact


def test_top_k_estimates(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    rows = g.count()
    exact = {r["value"]: r["n"] for r in top_k_values(g, "class_code", k=1000).collect()}
    third = sorted(exact.values(), reverse=True)[2]
    for r in approx_top_k_values(g, "class_code").collect():
        assert abs(r["n"] - exact[r["value"]]) <= 0.001 * rows
        assert exact[r["value"]] >= third - 0.002 * rows


def test_quartiles_are_values_with_close_ranks(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    for r in approx_quartiles(g, ["first_score", "attempt"]).collect():
        values = sorted(x for x in g.select(r["column_name"]).toPandas()[r["column_name"]].dropna()
                        if abs(x) != float("inf"))
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert got in values
            lo, hi = values.index(got), len(values) - values[::-1].index(got)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)
