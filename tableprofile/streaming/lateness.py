"""Daily counts of a streamed log with a lateness rule.

Rows are taken in arrival order. The watermark of a row is the greatest event
time among rows that arrived strictly earlier, minus the allowed delay; a row
whose event time is NULL or before its watermark is late. On-time rows are
counted per calendar day of the event time, late rows in one row with day NULL.

The stream keeps its rows (with their arrival and event times) in a log folder,
one folder per micro-batch, replaced if a batch runs again, and its progress in
the checkpoint. The rule depends on every row that arrived earlier, including
rows that reach the log after later-arriving ones, so the counts are computed
from the whole log with a distributed running maximum: the log is
range-partitioned by arrival time, each partition takes the maximum of all
partitions before it, and rows within a partition see the running maximum of
the rows before them. No partition ever holds more than its share of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprofile.session import materialize

DEFAULT_DELAY_MICROS = 24 * 3600 * 1_000_000


def run_log_stream(stream: DataFrame, checkpoint: str, log: str, event_col: str, arrival_col: str,
                   available_now: bool = True) -> None:
    """Appends the event and arrival times of every streamed row to ``log``."""
    rows = stream.select(F.col(event_col).alias("event_at"), F.col(arrival_col).alias("arrived_at"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def late_flags(rows: DataFrame, event_col: str = "event_at", arrival_col: str = "arrived_at",
               delay_micros: int = DEFAULT_DELAY_MICROS, partitions: int | None = None) -> DataFrame:
    """Adds ``late``: whether each row is late under the arrival-order watermark."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    t = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col(arrival_col).cast("timestamp_ntz"))
    e = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col(event_col).cast("timestamp_ntz"))
    # Range bounds come from a sample seeded per shuffle, so the partition each
    # row landed in is kept once and read by both branches below.
    ranged = materialize(rows.withColumn("__t", t).withColumn("__e", e)
                         .repartitionByRange(n, "__t").withColumn("__pid", F.spark_partition_id()))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the running maximum over earlier partitions needs no big window.
    carry = (ranged.groupBy("__pid").agg(F.max("__e").alias("__pmax"))
             .withColumn("__carry", F.max("__pmax").over(before)).select("__pid", "__carry"))
    within = Window.partitionBy("__pid").orderBy("__t").rangeBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("__local", F.max("__e").over(within))
    joined = seen.join(F.broadcast(carry), on="__pid", how="inner")
    top = F.greatest(F.col("__local"), F.col("__carry"))
    late = F.col("__e").isNull() | (top.isNotNull() & (F.col("__e") < top - F.lit(delay_micros)))
    return joined.withColumn("late", late).drop("__t", "__e", "__pid", "__local", "__carry")


def daily_counts_with_lateness(rows: DataFrame, event_col: str = "event_at",
                               arrival_col: str = "arrived_at",
                               delay_micros: int = DEFAULT_DELAY_MICROS) -> DataFrame:
    """``day, n``: on-time rows per day of the event time, plus one row (day NULL) of late rows."""
    flagged = late_flags(rows, event_col, arrival_col, delay_micros)
    on_time = (flagged.filter(~F.col("late"))
               .groupBy(F.col(event_col).cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    late = flagged.agg(F.count_if(F.col("late")).alias("n")).select(
        F.lit(None).cast("date").alias("day"), F.col("n"))
    return on_time.unionByName(late).select("day", F.col("n").cast("bigint"))


def read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.parquet(log)
