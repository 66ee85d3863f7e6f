"""State that jobs keep: separate runs, streams over part files, stored upload copies."""

from __future__ import annotations

from datetime import datetime

from tableprofile.jobs import streams, tables
from tableprofile.operators.histograms import date_histogram, numeric_histogram
from tableprofile.plans import ingest


def _upload(spark, rows):
    return spark.createDataFrame([(i, f"{i}.csv", datetime(2025, 1, 1), body) for i, body in rows],
                                 "upload_id long, file_name string, uploaded_at timestamp, body string")


def test_streams_read_a_folder_of_part_files_and_resume(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    readings.repartition(3).write.parquet(f"{folder}/readings.parquet")
    key = lambda r: (r.bucket_pos, str(r.label), r.n)
    whole = sorted(map(key, streams.status_value_counts_stream(spark, sf001).collect()))
    assert sorted(map(key, streams.status_value_counts_stream(spark, folder, state).collect())) == whole
    readings.limit(10).write.mode("append").parquet(f"{folder}/readings.parquet")
    again = streams.status_value_counts_stream(spark, folder, state).collect()
    assert sum(r.n for r in again) == readings.count() + 10


def test_two_jobs_never_share_a_stored_table(spark, sf001):
    first = tables.readings_stored_scan(spark, sf001)
    rows = first.count()
    tables.readings_stored_scan(spark, sf001).count()
    assert first.count() == rows


def test_columns_without_values_have_no_bins(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), None)], "x double, d date")
    assert numeric_histogram(df, "x").count() == 0
    assert date_histogram(df, "d").count() == 0


def test_an_upload_without_records_replaces_an_older_preview(spark, tmp_path):
    root = str(tmp_path / "store")
    ingest.ingest_and_profile(_upload(spark, [(1, "a\n1\n2\n"), (2, "b\n3\n")]), root)
    ingest.ingest_and_profile(_upload(spark, [(1, "a\n")]), root, overwrite=True)
    left = ingest.read_previews(spark, f"{root}/_previews").collect()
    assert [tuple(r) for r in left] == [(2, 1, 0, "b", "3")]


def test_previews_of_many_uploads_share_files(spark, tmp_path):
    root = str(tmp_path / "store")
    ingest.ingest_and_profile(_upload(spark, [(i, f"a\n{i}\n") for i in range(100)]), root)
    ingest.ingest_and_profile(_upload(spark, [(7, "a\nnew\n")]), root, overwrite=True)
    shown = ingest.read_previews(spark, f"{root}/_previews").collect()
    assert {r.upload_id: r.value for r in shown} == {i: "new" if i == 7 else str(i) for i in range(100)}
    assert len(shown) == 100
    assert len(list((tmp_path / "store" / "_previews").rglob("*.parquet"))) < 50


def test_writing_the_copy_again_replaces_it(spark, sf001, data_dir, tmp_path):
    target = str(tmp_path / "copy")
    tables.gradebook_parquet_copy(spark, sf001, target)
    smaller = str(data_dir / "odd")
    rows = tables.gradebook_parquet_copy(spark, smaller, target)
    assert rows.count() == spark.read.parquet(f"{smaller}/gradebook.parquet").count()
