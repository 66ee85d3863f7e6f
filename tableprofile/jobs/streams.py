"""Jobs that read the readings log as a stream and keep summaries current.

The log is read from its Parquet files as a file stream. Progress and state live
in the folder given as ``state``: running a job again with the same one resumes
where it stopped and never counts a row twice. Without it, each run has a new
folder under the session's shared one and reads the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.jobs.tables import read_table
from tableprofile.operators.frequencies import top_with_other_buckets, value_count_buckets
from tableprofile.operators.joins import join_on
from tableprofile.plans.profile import SUMMARY_COLUMNS, summarize
from tableprofile.session import run_dir
from tableprofile.streaming import BATCH_BYTES
from tableprofile.streaming.counts import current_frequencies, run_frequency_stream, stream_columns
from tableprofile.streaming.lateness import daily_counts_with_lateness, read_log, run_log_stream


_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB unless the session chose a provider.

    The state of a frequency stream grows with the number of distinct values,
    so it should live on disk rather than in executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


def readings_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The readings log as a streaming DataFrame, from one Parquet file or a folder of them.

    A micro-batch takes files of up to ``batch_bytes`` together, and at least one.
    """
    schema = read_table(spark, folder, "readings").schema
    # A pattern that fits this one name: a stream takes a single file only by pattern.
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{folder}/readings.parque[t]"))


def _frequencies(spark: SparkSession, folder: str, state: str | None, columns=None) -> DataFrame:
    base = state or run_dir(spark, "streams")
    _use_disk_state(spark)
    run_frequency_stream(readings_stream(spark, folder), f"{base}/checkpoint", f"{base}/changes",
                         columns)
    return current_frequencies(spark, f"{base}/changes")


def readings_summary_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Column summary of readings, kept current as the log streams in."""
    schema = read_table(spark, folder, "readings").schema
    freq = _frequencies(spark, folder, state)
    return summarize(freq, stream_columns(spark, schema)).select(*SUMMARY_COLUMNS)


def status_value_counts_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Value counts of the readings status word, kept current as the log streams in."""
    freq = _frequencies(spark, folder, state, ["status"])
    totals = freq.groupBy("column_pos").agg(F.sum("n").alias("rows"))
    return value_count_buckets(join_on(freq, totals, ["column_pos"]), bounded=False).select("bucket_pos", "label", "is_null", "n", "pct")


def device_top_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Top three devices plus Other, kept current as the log streams in."""
    freq = _frequencies(spark, folder, state, ["device"])
    totals = freq.groupBy("column_pos").agg(F.sum("n").alias("rows"))
    return top_with_other_buckets(freq, totals).select(
        "bucket_pos", "label", "is_null", "is_other", "n", "pct")


def daily_readings_with_lateness(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """On-time readings per event day and the number of late ones, from the streamed log."""
    base = state or run_dir(spark, "streams")
    run_log_stream(readings_stream(spark, folder), f"{base}/checkpoint", f"{base}/log",
                   "read_at", "arrived_at")
    return daily_counts_with_lateness(read_log(spark, f"{base}/log"))

