"""Bin edges, bin tags and constant columns against plain Python, and groups that hold most rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from tableprofile.operators.frequencies import top_k_values, top_with_other, value_counts
from tableprofile.operators.histograms import (
    date_bin_assign, date_histogram, numeric_bin_assign, numeric_bin_edges, numeric_histogram)
from tableprofile.operators.rows import exact_duplicate_rows
from tableprofile.plans.ingest import stale_copy_audit
from tableprofile.plans.profile import column_summary, constant_and_unique, profile_table

VALUES = [3.0, -12.5, 47.0, 50.0, None, float("nan"), float("inf"), 0.0, 19.99]


def bounds(values):
    finite = [v for v in values if v is not None and math.isfinite(v)]
    lo, hi = math.floor(min(finite) / 10) * 10.0, math.ceil(max(finite) / 10) * 10.0
    return lo, (hi - lo) / 10 if hi > lo else 1.0


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_numeric_bin_edges(spark):
    df = spark.createDataFrame([(v, 7.0, None) for v in VALUES], "a double, same double, nothing double")
    got = {(r["column_name"], r["edge_pos"]): (r["edge"], r["label"])
           for r in numeric_bin_edges(df, ["a", "same", "nothing"]).collect()}
    want = {}
    for name, values in (("a", VALUES), ("same", [7.0])):
        lo, w = bounds(values)
        want |= {(name, i): (pytest.approx(lo + i * w), f"{lo + i * w:.1f}") for i in range(11)}
    assert got == want


def test_numeric_bin_assign(spark):
    df = spark.createDataFrame(list(enumerate(VALUES)), "id int, v double")
    lo, w = bounds(VALUES)
    for r in numeric_bin_assign(df, "v", keep=["id"]).collect():
        v = VALUES[r["id"]]
        if v is None or not math.isfinite(v):
            assert r["bin"] is None and r["bin_start"] is None
        else:
            assert r["bin"] == math.floor((v - lo) / w)
            assert r["bin_start"] == pytest.approx(lo + r["bin"] * w)


def test_date_bin_assign(spark):
    first = date(2020, 1, 1)
    days = [0, 1, 29, 30, 99, 100, None]
    rows = [(i, None if d is None else first + timedelta(days=d)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "id int, d date")
    width = 100 // 24
    got = {r["id"]: (r["bin"], r["bin_start"]) for r in date_bin_assign(df, "d", keep=["id"]).collect()}
    assert got == {i: (None, None) if d is None else (d // width, first + timedelta(days=d // width * width))
                   for i, d in enumerate(days)}


def test_constant_and_unique(spark):
    df = spark.createDataFrame([(i, "x", None, i % 2) for i in range(6)],
                               "id int, same string, nothing string, two int")
    got = {r["column_name"]: (r["graph_type"], r["label"], r["is_null"], r["n"])
           for r in constant_and_unique(df).collect()}
    assert got == {"id": ("ALL_UNIQUE", None, None, 6), "same": ("ALL_SAME", "x", False, 6),
                   "nothing": ("ALL_SAME", "", True, 6)}


def test_hot_group_equals_its_own_table(spark, no_broadcast):
    """Grouped results equal those of each group alone; the group column is called like a working column."""
    rows = [("hot" if i % 4 else None, f"v{i % 7}" if i % 5 else " ", float(i % 83),
             date(2021, 1, 1) + timedelta(days=i % 200)) for i in range(2000)]
    df = spark.createDataFrame(rows, "text string, word string, v double, d date").repartition(5)

    def plain(frame):
        return Counter(str(tuple(r[c] for c in frame.columns if c != "text")) for r in frame.collect())

    jobs = [lambda f, g: value_counts(f, "word", g), lambda f, g: top_with_other(f, "word", group_cols=g),
            lambda f, g: top_k_values(f, "word", group_cols=g), lambda f, g: numeric_histogram(f, "v", g),
            lambda f, g: date_histogram(f, "d", g), lambda f, g: column_summary(f, group_cols=g),
            lambda f, g: profile_table(f, group_cols=g)]
    for job in jobs:
        grouped = job(df, ["text"]).persist()
        for where in ("text is null", "text = 'hot'"):
            assert plain(grouped.filter(where)) == plain(job(df.filter(where), []))
        grouped.unpersist()


def test_much_repeated_row(spark, no_broadcast):
    df = spark.createDataFrame([(1, "a")] * 500 + [(None, "b")] * 2 + [(i, "c") for i in range(50)], "k int, t string")
    got = {(r["k"], r["t"]): r["copies"] for r in exact_duplicate_rows(df.repartition(6), ["k", "t"]).collect()}
    assert got == {(1, "a"): 500, (None, "b"): 2}


def test_much_reused_file_name(spark, no_broadcast):
    rows = [(f"u{i:03}", "hot.csv" if i % 3 else f"{i}.csv", i // 2, "a\n1" if i % 5 else "a\n2") for i in range(120)]
    df = spark.createDataFrame(rows, "upload_id string, file_name string, uploaded_at int, body string")
    hot = [r for r in rows if r[1] == "hot.csv"]
    got = {(r["upload_id"], r["first_upload_id"], r["uploads_before"], r["body_changed"])
           for r in stale_copy_audit(df).collect()}
    assert got == {(r[0], hot[0][0], n, r[3] != hot[0][3]) for n, r in enumerate(hot) if n}
