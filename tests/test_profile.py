"""Summary kinds, histograms and top values on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableprofile.operators import histograms
from tableprofile.operators.frequencies import top_with_other, value_counts
from tableprofile.plans.profile import column_distribution, column_summary, profile_table


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


KINDS = [
    ("int", [], 0, "ALL_UNIQUE"),
    ("int", [7], 1, "ALL_UNIQUE"),
    ("int", [1, 2, None], 3, "ALL_UNIQUE"),
    ("string", [None, None, None], 1, "ALL_SAME"),
    ("double", [0.0, -0.0], 1, "ALL_SAME"),
    ("boolean", [True, True, False, None], 3, "PIE"),
    ("string", [None, "", "a", "a"], 3, "PIE"),
    ("int", [1, 1, 2, 3, 10], 4, "COLUMN"),
    ("int", [1, 1, 2, 3, 4, 5, 6, 7, 8, 9], 9, "COLUMN"),
    ("int", [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, None], 10, "COLUMN"),
    ("string", ["a", "a", "b", "c", "d"], 4, "TOP4"),
]


@pytest.mark.parametrize("type_name,values,distinct,kind", KINDS)
def test_summary_kinds(spark, type_name, values, distinct, kind):
    row = column_summary(one_column(spark, values, type_name)).first()
    assert row["distinct_count"] == distinct
    assert row["row_count"] == len(values)
    assert row["graph_type"] == kind


def buckets(spark, values, type_name):
    rows = column_distribution(one_column(spark, values, type_name)).orderBy("bucket_pos").collect()
    return [(r["label"], r["is_null"], r["is_other"], r["n"]) for r in rows]


def test_value_count_buckets(spark):
    assert buckets(spark, [None, None, None], "string") == [("", True, False, 3)]
    assert buckets(spark, [0.0, -0.0], "double") == [("0.0", False, False, 2)]
    assert buckets(spark, [True, True, False, None], "boolean") == [
        ("", True, False, 1), ("false", False, False, 1), ("true", False, False, 2)]
    assert buckets(spark, [None, "", "a", "a"], "string") == [
        ("", True, False, 1), ("", False, False, 1), ("a", False, False, 2)]
    assert [b[0] for b in buckets(spark, [1, 1, 2, 3, 10], "int")] == ["1", "2", "3", "10"]


def test_histogram_when_null_is_tenth_value(spark):
    got = buckets(spark, [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, None], "int")
    assert len(got) == 11 and sum(b[3] for b in got) == 10


def hist(spark, values):
    rows = histograms.numeric_histogram(one_column(spark, values, "double"), "v").orderBy("bucket_pos").collect()
    return [r["label"] for r in rows], [r["n"] for r in rows]


def test_numeric_histogram_cases(spark):
    base = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 55.0, 100.0, None, None]
    labels, counts = hist(spark, base)
    assert labels == [f"{10.0 * i:.1f}" for i in range(11)]
    assert counts == [8, 0, 0, 0, 0, 1, 0, 0, 0, 0, 1]
    labels, counts = hist(spark, [-15.0, -10.0, -9.0, -1.0, 0.0, 1.0, 2.0, 3.0, 4.0, 12.0, None, None])
    assert labels[0] == "-20.0" and labels[-1] == "20.0"
    assert counts == [0, 1, 2, 0, 1, 4, 1, 0, 1, 0, 0]
    assert hist(spark, base + [float("nan")])[1] == counts_of(spark, base)
    assert hist(spark, base + [float("inf")])[1] == counts_of(spark, base)


def counts_of(spark, values):
    return hist(spark, values)[1]


def test_numeric_histogram_constant_column_uses_width_one(spark):
    labels, counts = hist(spark, [5.0, 5.0])
    assert labels[:2] == ["0.0", "1.0"] and sum(counts) == 2


def days(spark, offsets):
    start = dt.date(2024, 1, 1)
    values = [None if o is None else start + dt.timedelta(days=o) for o in offsets]
    rows = histograms.date_histogram(one_column(spark, values, "date"), "v").orderBy("bucket_pos").collect()
    return [r["label"] for r in rows], [r["n"] for r in rows]


def test_date_histogram_cases(spark):
    labels, counts = days(spark, [0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 48])
    assert len(counts) == 25 and counts[:5] == [4, 2, 2, 2, 1] and counts[-1] == 1
    assert labels[1] == "2024-01-03"
    labels, counts = days(spark, [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9])
    assert counts == [2] + [1] * 9 + [0] * 14
    assert days(spark, [0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 48, None])[1] == \
        days(spark, [0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 48])[1]
    labels, counts = days(spark, [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 47])
    assert len(counts) == 48 and counts[:9] == [2] + [1] * 8 and counts[-1] == 1


def top(spark, values, k=3):
    rows = top_with_other(one_column(spark, values, "string"), "v", k).orderBy("bucket_pos").collect()
    return [(r["label"], r["is_other"], r["n"], r["pct"]) for r in rows]


def test_top_values_cases(spark):
    values = ["a"] * 4 + ["b"] * 3 + ["c"] * 2 + ["d"] * 2 + [None] * 5 + ["  "] * 4
    assert top(spark, values) == [("a", False, 4, 20.0), ("b", False, 3, 15.0), ("c", False, 2, 10.0),
                                  ("Other", True, 11, 55.0)]
    values = ["Other"] * 5 + ["a"] * 3 + ["b"] * 2 + ["c"]
    assert top(spark, values) == [("Other", False, 5, 45.5), ("a", False, 3, 27.3), ("b", False, 2, 18.2),
                                  ("Other", True, 1, 9.1)]
    assert top(spark, ["a", "a", None, " ", "  "]) == [("a", False, 2, 40.0), ("Other", True, 3, 60.0)]


def test_tab_is_not_blank(spark):
    got = top(spark, ["\t", "\t", "x"])
    assert got[0][:3] == ("\t", False, 2)


def test_value_counts_sum_to_rows(spark):
    df = one_column(spark, ["b", "a", None, "a", "A", "a "], "string")
    rows = value_counts(df, "v").orderBy("bucket_pos").collect()
    assert [r["label"] for r in rows] == ["", "A", "a", "a ", "b"]
    assert rows[0]["is_null"] and sum(r["n"] for r in rows) == 6


def test_awkward_names_profile_like_plain_ones(spark):
    schema = ("`count` int, `offset` double, `section` double, `date_section` date, `a.b` string, "
              "n string, tags array<string>")
    data = [(i % 4, float(i), float(i % 3), dt.date(2024, 1, 1 + i % 20), f"s{i % 5}", None if i % 2 else "x",
             ["t", str(i % 2)]) for i in range(40)]
    awkward = spark.createDataFrame(data, schema)
    plain = awkward.toDF(*[f"c{i}" for i in range(7)])
    a = [r.asDict() for r in profile_table(awkward).orderBy("column_pos").collect()]
    p = [r.asDict() for r in profile_table(plain).orderBy("column_pos").collect()]
    for x, y in zip(a, p):
        x.pop("column_name"), y.pop("column_name")
    assert a == p


def test_empty_table_reports_every_column(spark):
    df = spark.createDataFrame([], "a int, b string")
    rows = profile_table(df).orderBy("column_pos").collect()
    assert [(r["row_count"], r["distinct_count"], r["graph_type"], r["graph_data"]) for r in rows] == \
        [(0, 0, "ALL_UNIQUE", None)] * 2


def test_profile_counts_add_up_and_grouping_matches(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    prof = profile_table(g).collect()
    for r in prof:
        if r["graph_data"] is None:
            continue
        total = sum(b["n"] for b in r["graph_data"])
        if r["graph_type"] == "COLUMN" and r["distinct_count"] >= 10:
            assert total <= r["row_count"]
        else:
            assert total == r["row_count"]
    one = g.filter(F.col("class_code") == "MATH-101")
    alone = {r["column_pos"]: r.asDict() for r in profile_table(one).collect()}
    grouped = profile_table(g, group_cols=["class_code"]).filter(F.col("class_code") == "MATH-101")
    for r in grouped.collect():
        d = r.asDict()
        d.pop("class_code")
        assert d == alone[d["column_pos"]]


def test_repartitioning_changes_nothing(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    a = sorted(map(str, column_distribution(g).collect()))
    b = sorted(map(str, column_distribution(g.repartition(13)).collect()))
    assert a == b


def test_routed_distribution_matches_one_column_operators(spark, sf001):
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    summary = {x["column_name"]: x for x in column_summary(r).collect()}
    dist = column_distribution(r).collect()
    rows = r.count()
    for name, s in summary.items():
        got = sorted((b["bucket_pos"], b["label"], b["n"]) for b in dist if b["column_name"] == name)
        kind, d = s["graph_type"], s["distinct_count"]
        if kind == "ALL_UNIQUE":
            assert got == []
            continue
        if kind in ("ALL_SAME", "PIE") or (kind == "COLUMN" and d < 10):
            want = value_counts(r, name).collect()
        elif kind == "TOP4":
            want = top_with_other(r, name).collect()
        elif s["data_type"] == "NUMBER":
            want = histograms.numeric_histogram(r, name).collect()
        else:
            want = histograms.date_histogram(r, name).collect()
        assert got == sorted((b["bucket_pos"], b["label"], b["n"]) for b in want), name
        if kind != "COLUMN" or d < 10:
            assert sum(b[2] for b in got) == rows


def test_grouped_histogram_matches_each_group_alone(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    grouped = histograms.numeric_histogram(g, "first_score", group_cols=["class_code"])
    for code in ("MATH-101", "BIO-101"):
        alone = histograms.numeric_histogram(g.filter(F.col("class_code") == code), "first_score").collect()
        mine = grouped.filter(F.col("class_code") == code).drop("class_code").collect()
        assert sorted(map(tuple, mine)) == sorted(map(tuple, alone))


def test_profile_json_documents_match_the_profile(spark, sf001):
    import json

    from tableprofile.plans.profile import profile_json

    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    prof = profile_table(g)
    records = {r["column_pos"]: r for r in prof.collect()}
    for row in profile_json(prof).collect():
        doc = json.loads(row["profile_json"])
        rec = records[row["column_pos"]]
        assert doc["columnName"] == rec["column_name"] == row["column_name"]
        assert (doc["graphType"], doc["distinctCount"], doc["rowSize"]) == \
            (rec["graph_type"], rec["distinct_count"], rec["row_count"])
        if rec["graph_data"] is None:
            assert doc["graphData"] is None
        else:
            assert [(b["label"], b["n"]) for b in doc["graphData"]] == \
                [(b["label"], b["n"]) for b in rec["graph_data"]]
