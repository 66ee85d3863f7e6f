"""Streams survive restarts and end where a batch run over the same rows ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tableprofile.jobs import streams
from tableprofile.operators.frequencies import top_with_other_buckets
from tableprofile.operators.joins import join_on
from tableprofile.plans.profile import SUMMARY_COLUMNS, column_summary, summarize
from tableprofile.streaming.counts import current_frequencies, run_frequency_stream, stream_columns
from tableprofile.streaming.lateness import daily_counts_with_lateness


def test_frequency_stream_resumes_without_double_counting(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    landing = tmp_path / "landing"
    parts = readings.randomSplit([1.0, 1.0, 1.0], seed=7)
    checkpoint, output = str(tmp_path / "ck"), str(tmp_path / "out")

    def stream():
        return spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(str(landing))

    parts[0].coalesce(1).write.mode("append").parquet(str(landing))
    run_frequency_stream(stream(), checkpoint, output)
    # Rows that land while the job is stopped are picked up by the next run.
    parts[1].coalesce(1).write.mode("append").parquet(str(landing))
    parts[2].coalesce(1).write.mode("append").parquet(str(landing))
    run_frequency_stream(stream(), checkpoint, output)
    run_frequency_stream(stream(), checkpoint, output)
    got = summarize(current_frequencies(spark, output), stream_columns(spark, readings.schema))
    assert sorted(map(tuple, got.select(*SUMMARY_COLUMNS).collect())) == \
        sorted(map(tuple, column_summary(readings).collect()))

    device = current_frequencies(spark, output).filter(F.col("column_pos") == 1)
    totals = device.groupBy("column_pos").agg(F.sum("n").alias("rows"))
    streamed = top_with_other_buckets(join_on(device, totals, ["column_pos"]), totals).collect()
    assert sum(r["n"] for r in streamed) == readings.count()


def test_current_counts_are_read_from_the_last_snapshot(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / n) for n in ("in", "out", "ck"))
    rows = [("a",), ("b",), ("a",), (None,), ("a",), ("c",), ("b",)]

    def run():
        stream = spark.readStream.schema("x string").option("maxFilesPerTrigger", 1).parquet(landing)
        run_frequency_stream(stream, checkpoint, output, snapshot_every=3)

    for i, row in enumerate(rows):
        spark.createDataFrame([row], "x string").coalesce(1).write.mode("append").parquet(landing)
        if i in (3, 6):
            run()
    counts = current_frequencies(spark, output)
    assert {r.text: r.n for r in counts.collect()} == {"a": 3, "b": 2, "c": 1, None: 1}
    read = {f.split("kind=")[1].rsplit("/", 1)[0] for f in counts.inputFiles()}
    assert {"snapshot/batch=2", "snapshot/batch=5", "change/batch=6"} <= read
    # Changes before the last snapshot are no longer needed.
    for i in range(6):
        spark.createDataFrame([], counts.schema).write.mode("overwrite").parquet(f"{output}/kind=change/batch={i}")
    assert {r.text: r.n for r in current_frequencies(spark, output).collect()} == {"a": 3, "b": 2, "c": 1, None: 1}


def test_small_files_of_the_log_are_counted_in_one_batch(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    folder, state = str(tmp_path / "in"), tmp_path / "state"
    readings.repartition(5).write.parquet(f"{folder}/readings.parquet")
    top = streams.device_top_stream(spark, folder, str(state)).collect()
    assert sum(r.n for r in top) == readings.count()
    assert len(list((state / "changes" / "kind=change").glob("batch=*"))) == 1
    # Smaller batches take the same files one by one.
    stream = streams.readings_stream(spark, folder, batch_bytes=1)
    run_frequency_stream(stream, str(tmp_path / "ck"), str(tmp_path / "out"), ["device"])
    assert len(list((tmp_path / "out" / "kind=change").glob("batch=*"))) == 5


def test_summary_of_a_log_of_small_files_takes_one_batch(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    folder, state = str(tmp_path / "in"), tmp_path / "state"
    readings.repartition(4).write.parquet(f"{folder}/readings.parquet")
    got = streams.readings_summary_stream(spark, folder, str(state)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, column_summary(readings).collect()))
    assert len(list((state / "changes" / "kind=change").glob("batch=*"))) == 1


def test_value_counts_of_a_log_of_small_files_take_one_batch(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    folder, state = str(tmp_path / "in"), tmp_path / "state"
    readings.repartition(4).write.parquet(f"{folder}/readings.parquet")
    got = {None if r.is_null else r.label: r.n for r in streams.status_value_counts_stream(spark, folder, str(state)).collect()}
    assert got == {r.status: r["count"] for r in readings.groupBy("status").count().collect()}
    assert len(list((state / "changes" / "kind=change").glob("batch=*"))) == 1


def brute_force_lateness(rows, delay=dt.timedelta(hours=24)):
    """Each row against every row that arrived strictly before it."""
    counts, late = {}, 0
    for event, arrived in rows:
        earlier = [e for e, a in rows if a < arrived and e is not None]
        mark = max(earlier) - delay if earlier else None
        if event is None or (mark is not None and event < mark):
            late += 1
        else:
            counts[event.date()] = counts.get(event.date(), 0) + 1
    return counts, late


def test_lateness_matches_brute_force(spark):
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(200):
        arrived = base + dt.timedelta(minutes=30 * (i // 2))
        event = arrived - dt.timedelta(hours=(i * 37) % 90)
        rows.append((None if i % 41 == 0 else event, arrived))
    df = spark.createDataFrame(rows, "event_at timestamp_ntz, arrived_at timestamp_ntz")
    got = daily_counts_with_lateness(df.repartition(5)).collect()
    counts, late = brute_force_lateness(rows)
    assert {r["day"]: r["n"] for r in got if r["day"] is not None} == counts
    assert [r["n"] for r in got if r["day"] is None] == [late]


def test_lateness_on_readings_matches_running_maximum(spark, data_dir):
    readings = spark.read.parquet(str(data_dir / "odd" / "readings.parquet"))
    rows = [(r["read_at"], r["arrived_at"]) for r in readings.select("read_at", "arrived_at").collect()]
    rows.sort(key=lambda x: x[1])
    counts, late, best, i = {}, 0, None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][1] == rows[i][1]:
            j += 1
        mark = best - dt.timedelta(hours=24) if best is not None else None
        for event, _ in rows[i:j]:
            if event is None or (mark is not None and event < mark):
                late += 1
            else:
                counts[event.date()] = counts.get(event.date(), 0) + 1
        for event, _ in rows[i:j]:
            if event is not None and (best is None or event > best):
                best = event
        i = j
    got = daily_counts_with_lateness(readings.select(F.col("read_at").alias("event_at"), "arrived_at")).collect()
    assert {r["day"]: r["n"] for r in got if r["day"] is not None} == counts
    assert [r["n"] for r in got if r["day"] is None] == [late]
