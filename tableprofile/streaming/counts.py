"""Profiles kept current while a log is read as a stream.

The running state is the frequency table: a streaming ``groupBy(column, value).count()``
whose counts Spark keeps in its state store and checkpoint. Each micro-batch
writes the counts it changed to its own folder, replacing that folder if the
batch runs again after a restart, so no change is lost or applied twice::

    <output>/kind=change/batch=<id>     the counts that the batch changed
    <output>/kind=snapshot/batch=<id>   all counts as of the batch
    <output>/kind=done/batch=<id>       says that the snapshot is complete

Counts only grow, so the current frequency table is the largest count seen for
each value, and every summary is derived from it exactly as for a table at rest.
A reader takes the last snapshot and the changes after it, so reading takes no
longer however many batches there were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.operators.cells import CELL_FIELDS, columns_frame, to_cells

FREQ_SCHEMA = "column_pos int, text string, key string, num double, day date, n bigint"
#: Batches between two snapshots.
SNAPSHOT_EVERY = 50


def run_frequency_stream(stream: DataFrame, checkpoint: str, output: str,
                         columns: Sequence[str] | None = None, wide_types: bool = False,
                         available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Counts every value of every column of ``stream`` until the input is used up.

    ``stream`` is a streaming DataFrame. Progress and counts live in
    ``checkpoint``; changed counts go to ``output``. Running again with the same
    folders resumes where the last run stopped. Every ``snapshot_every`` batches
    all counts are written anew, from the snapshot before and the changes since.
    """
    cells = to_cells(stream, columns, wide_types)
    counts = cells.groupBy("column_pos", *CELL_FIELDS).agg(F.count(F.lit(1)).alias("n"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{output}/kind=change/batch={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            counts_now = _frequencies(spark, output, batch_id)
            counts_now.write.mode("overwrite").parquet(f"{output}/kind=snapshot/batch={batch_id}")
            spark.range(1).write.mode("overwrite").parquet(f"{output}/kind=done/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _frequencies(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """Counts from the last complete snapshot, of those earlier than batch ``before``, and the changes after it."""
    parts = spark.read.schema(FREQ_SCHEMA + ", kind string, batch bigint").parquet(output)
    done = parts.filter(F.col("kind") == "done")
    if before is not None:
        done = done.filter(F.col("batch") < before)
    last = done.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    since = parts.filter(((F.col("kind") == "snapshot") & (F.col("batch") == last))
                         | ((F.col("kind") == "change") & (F.col("batch") > last)))
    return since.groupBy("column_pos", *CELL_FIELDS).agg(F.max("n").alias("n"))


def current_frequencies(spark: SparkSession, output: str) -> DataFrame:
    """The frequency table as of the last finished micro-batch."""
    return _frequencies(spark, output)


def stream_columns(spark: SparkSession, schema: T.StructType, columns: Sequence[str] | None = None,
                   wide_types: bool = False) -> DataFrame:
    return columns_frame(spark, schema, columns, wide_types)
