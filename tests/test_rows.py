"""Paging, previews, text rendering, blanks, repeats and storage on small tables built here."""

from __future__ import annotations

import datetime as dt


from tableprofile.operators import rows
from tableprofile.sources import parquet


def f8(spark):
    data = [(i, None if i % 2 == 0 else f"note {i}", dt.datetime(2024, 1, 1, 10)) for i in range(1, 251)]
    return spark.createDataFrame(data, "id int, note string, at timestamp")


def test_pages_are_disjoint_and_cover(spark):
    df = f8(spark)
    sizes = [rows.page_rows(df, p, 100, ["id"]).count() for p in range(4)]
    assert sizes == [100, 100, 50, 0]
    got = [r["id"] for p in range(3) for r in rows.page_rows(df, p, 100, ["id"]).collect()]
    assert sorted(got) == list(range(1, 251))
    page = rows.page_rows(df, 1, 100, ["id"]).orderBy("row_pos").collect()
    assert page[0]["row_pos"] == 101 and page[0]["id"] == 101


def test_preview(spark):
    prev = rows.preview_rows(f8(spark), 100, ["id"]).orderBy("row_no").collect()
    assert [r["row_no"] for r in prev] == list(range(1, 101))
    assert prev[1]["note"] == "" and prev[0]["at"] == "2024-01-01 10:00:00"


def test_stringify(spark):
    df = spark.createDataFrame([(1e7, -0.0, float("nan"), None, dt.date(2024, 9, 2))],
                               "a double, b double, c double, d int, e date")
    assert tuple(rows.stringify_rows(df).first()) == ("1.0E7", "-0.0", "NaN", "", "2024-09-02")


def test_null_blank_rates_brute_force(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    got = {r["column_name"]: r for r in rows.null_blank_rates(g).collect()}
    pdf = g.select("grade", "comment", "retake", "section").toPandas()
    for c in pdf.columns:
        s = pdf[c]
        assert got[c]["null_count"] == int(s.isna().sum())
        assert got[c]["blank_count"] == int(s.dropna().map(lambda x: x.strip(" ") == "").sum())


def test_exact_duplicates_brute_force(spark):
    data = [(1, "a", float("nan")), (1, "a", float("nan")), (2, None, 0.0), (2, None, -0.0), (3, "b", 1.0),
            (3, "b", 1.0), (3, "b", 1.0), (4, "c", 1.0)]
    df = spark.createDataFrame(data, "id int, s string, x double")
    got = {r["id"]: r["copies"] for r in rows.exact_duplicate_rows(df, ["id"]).collect()}
    assert got == {1: 2, 2: 2, 3: 3}


def test_write_if_absent_keeps_first(spark, tmp_path):
    target = str(tmp_path / "copy")
    first = spark.createDataFrame([(1,)], "a int")
    parquet.write_parquet(first, target, mode="ignore")
    parquet.write_parquet(spark.createDataFrame([("x",)], "b string"), target, mode="ignore")
    assert spark.read.parquet(target).collect() == first.collect()
    parquet.write_parquet(spark.createDataFrame([(2,)], "a int"), target, mode="overwrite")
    assert spark.read.parquet(target).first()["a"] == 2
    assert parquet.scan_sql(spark, target, "SELECT count(*) AS n FROM {t}").first()["n"] == 1


def test_min_max_ignores_non_finite(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-0.0,), (3.0,), (None,)], "v double")
    r = rows.min_max(df, "t", ["v"]).first()
    assert (r["min_num"], r["max_num"]) == (0.0, 3.0)


def test_drop_blank(spark):
    df = spark.createDataFrame([(1, "A"), (2, " "), (3, None), (4, "\t"), (5, "")], "id int, grade string")
    assert sorted(r["id"] for r in rows.drop_blank(df, "grade").collect()) == [1, 4]



def _write_csv(path, rows):
    path.write_text("id,note,at\n" + "".join(rows))


def test_csv_file_ingest_keeps_or_replaces_the_copy(spark, tmp_path):
    import pytest

    from tableprofile.plans.ingest import ingest_csv_file

    first = tmp_path / "a.csv"
    _write_csv(first, [f"{i},{'' if i % 2 == 0 else 'note ' + str(i)},2024-01-01 10:00:00\n" for i in range(1, 251)])
    target = str(tmp_path / "copy")
    profile, preview = ingest_csv_file(spark, str(first), target, order_by=["id"])
    rows_first = {r["column_name"]: r["row_count"] for r in profile.collect()}
    assert rows_first == {"id": 250, "note": 250, "at": 250}
    page = preview.orderBy("row_no").collect()
    assert len(page) == 100 and page[1]["note"] == "" and page[0]["at"] == "2024-01-01 10:00:00"
    second = tmp_path / "b.csv"
    _write_csv(second, ["1,x,2024-01-02 00:00:00\n"])
    profile, preview = ingest_csv_file(spark, str(second), target, order_by=["id"])
    assert profile.first()["row_count"] == 250 and preview.count() == 100
    profile, preview = ingest_csv_file(spark, str(second), target, mode="overwrite", order_by=["id"])
    assert profile.first()["row_count"] == 1 and preview.count() == 1
    with pytest.raises(Exception):
        ingest_csv_file(spark, str(tmp_path / "missing.csv"), str(tmp_path / "other"))


def test_preview_without_order_keeps_input_order(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(150)], "id int, s string").coalesce(1)
    prev = rows.preview_rows(df, 100).orderBy("row_no").collect()
    assert [r["id"] for r in prev] == [str(i) for i in range(100)]
    assert rows.page_rows(df, 1, 100, []).count() == 50
