"""CSV text parsing, type inference and column-name rules on small texts built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableprofile.functions.names import clean_names, normalized_names, unique_names
from tableprofile.plans import ingest
from tableprofile.sources.csv import (
    BIGINT, DECIMAL, DOUBLE, INT, STRING, has_records, parse_bodies, scan_fields, value_kind)


def uploads(spark, bodies):
    return spark.createDataFrame([(i, f"f{i}.csv", None, b) for i, b in enumerate(bodies)],
                                 "upload_id bigint, file_name string, uploaded_at timestamp_ntz, body string")


def fields(spark, body):
    rows = scan_fields(parse_bodies(uploads(spark, [body]))).orderBy("record_no", "field_pos").collect()
    out = {}
    for r in rows:
        out.setdefault(r["record_no"], []).append(r["value"])
    return [out[k] for k in sorted(out)]


def test_dialect(spark):
    body = ('﻿id,t\r\n1,"l1\nl2"\r\n2,"say ""hi"", ok"\n3,""\n4,\n5,"  "\n\n6\n7,a,extra\n'
            '8,"back\\"slash"')
    assert fields(spark, body) == [["1", "l1\nl2"], ["2", 'say "hi", ok'], ["3", None], ["4", None],
                                   ["5", "  "], ["6", None], ["7", "a"], ["8", 'back"slash']]


def test_empty_and_header_only(spark):
    assert fields(spark, "") == []
    assert fields(spark, "a,b\n") == []
    parsed = ingest.parse_uploads(uploads(spark, ["", "a,b"])).orderBy("upload_id").collect()
    assert parsed[0]["header"] is None and parsed[1]["names"] == ["a", "b"]
    assert parsed[1]["types"] == ["string", "string"]


def types_of(spark, body):
    return ingest.parse_uploads(uploads(spark, [body])).first()["types"]


def test_inferred_types(spark):
    body = ("i,l,dec,d,dt,ts,b,s,e,mix,nan\n"
            "1,3000000000,123456789012345678901,1.5,2024-01-01,2024-01-01 10:00:00,true,x,,1,NaN\n"
            "2,4,5,2,2024-01-02,2024-01-02 11:30:00,FALSE,y,,2.5,Infinity\n")
    assert types_of(spark, body) == ["int", "bigint", "decimal(21,0)", "double", "date", "timestamp",
                                     "boolean", "string", "string", "double", "double"]
    assert types_of(spark, "d\n2024-01-01\n2024-01-01 10:00:00\n") == ["timestamp"]
    assert types_of(spark, "d\n2024/01/01\n") == ["string"]
    assert types_of(spark, "d\n1\ntrue\n") == ["string"]


def test_header_repair_and_clean_names(spark):
    parsed = ingest.parse_uploads(uploads(spark, ["a,A,,a b,a b\n1,2,3,4,5\n"])).first()
    assert parsed["raw_names"] == ["a0", "A1", "_c2", "a b3", "a b4"]
    frame = spark.createDataFrame([(["Price ($)", "1st place", "a__b", "#id", "이름(한글)", "%", "temp °C"],)],
                                  "n array<string>")
    assert frame.select(clean_names(F.col("n"))).first()[0] == \
        ["Price", "_1st_place", "a_b", "_id", "이름_한글", "_c5", "temp_C"]


def test_unique_names(spark):
    assert normalized_names(spark, ["a b", "a-b", "a.b"]) == ["a_b", "a_b_2", "a_b_3"]
    assert normalized_names(spark, ["a b", "a-b", "a_b_2"]) == ["a_b", "a_b_2", "a_b_2_2"]
    assert normalized_names(spark, ["x y", "X-Y"]) == ["x_y", "X_Y_2"]
    assert normalized_names(spark, ["Unit Cost", "unit-cost", "Unit_Cost_2"]) == \
        ["Unit_Cost", "unit_cost_2", "Unit_Cost_2_2"]
    assert normalized_names(spark, ["temp °C", "temp-°C"]) == ["temp_C", "temp_C_2"]
    names = spark.createDataFrame([(["a", "a", "a_2", "A_2", "a_3"],)], "n array<string>")
    final = names.select(unique_names(F.col("n"))).first()[0]
    assert len({x.lower() for x in final}) == len(final)


def test_scan_matches_python_csv_on_uploads(spark, sf001):
    """Bodies without backslash escapes read the same as Python's csv module reads them."""
    import csv
    import io

    files = spark.read.parquet(f"{sf001}/csv_files.parquet")
    plain = files.filter(~F.col("body").contains("\\")).collect()
    for row in plain:
        body = row["body"].lstrip("﻿")
        records = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        got = fields(spark, row["body"])
        if not records:
            assert got == []
            continue
        width = len(records[0])
        want = [[(r[i] if i < len(r) and r[i] != "" else None) for i in range(width)] for r in records[1:]]
        assert got == want


def test_csv_files_read_with_inferred_types(spark, tmp_path):
    from tableprofile.functions.types import classify
    from tableprofile.sources.csv import read_csv

    path = tmp_path / "types.csv"
    path.write_text("i,l,dec,d,dt,ts,b,s,e\n"
                    "1,3000000000,123456789012345678901,1.5,2024-01-01,2024-01-01 10:00:00,true,x,\n"
                    "2,4,5,2,2024-01-02,2024-01-02 11:30:00,FALSE,y,\n")
    df = read_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "bigint", "decimal(21,0)", "double", "date", "timestamp", "boolean", "string", "string"]
    assert [classify(f.dataType) for f in df.schema.fields] == [
        "NUMBER", "STRING", "STRING", "NUMBER", "DATE", "STRING", "BOOLEAN", "STRING", "STRING"]
    multi = tmp_path / "multi.csv"
    multi.write_text('id,t\n1,"l1\nl2"\n3,""\n4,\n5,"  "\n6\n7,a,extra\n')
    rows = read_csv(spark, str(multi)).orderBy("id").collect()
    assert [r["t"] for r in rows] == ["l1\nl2", None, None, "  ", None, "a"]
    assert read_csv(spark, str(multi), multiLine=False).count() == 7


def test_integers_of_any_length_get_the_narrowest_kind(spark):
    kinds = {"999999999": INT, "-2147483648": INT, "2147483648": BIGINT, "+0000000000000000000000000012": INT,
             "-9223372036854775808": BIGINT, "9223372036854775808": DECIMAL, "0" * 40 + "2147483648": BIGINT,
             "1" * 38: DECIMAL, "1" * 39: DOUBLE, "-2147483648\r\n": INT, "1e5": DOUBLE, "xInf": STRING, "-Inf": DOUBLE}
    df = spark.createDataFrame([(v,) for v in kinds], "v string")
    assert {r.v: r.kind for r in df.select("v", value_kind(F.col("v")).alias("kind")).collect()} == kinds


def test_texts_without_records_are_told_without_splitting(spark):
    bodies = ["", "\n", "\r\n\r\n", "\r", "\r\r\n", "\ufeff", "\ufeff\r\n", "\n\ufeff\n", "\ufeff\ufeff", " ", "a", '"\n"', ",", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "upload_id long, body string")
    split = {r.upload_id for r in parse_bodies(df).filter("header is not null").collect()}
    assert {r.upload_id for r in df.filter(has_records(F.col("body"))).collect()} == split
    assert {bodies[i] for i in split} == {"\r\r\n", "\n\ufeff\n", "\ufeff\ufeff", " ", "a", '"\n"', ","}
