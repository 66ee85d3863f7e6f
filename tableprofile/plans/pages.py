"""A table stored in order, so that any page opens without reading those before it.

Each stored file holds one range of the order, and a small table beside them
says at which row each file begins. A page is found from that table and read
from the one or two files that hold it, the last page as fast as the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tableprofile.functions.text import col_ref
from tableprofile.session import materialize


def store_sorted(df: DataFrame, key: str, root: str, partitions: int | None = None) -> None:
    """Stores ``df`` by ascending ``key``, NULL first, at ``root``, which must be new.

    ``<root>/rows`` holds the table and ``<root>/files`` the ``file_name``,
    ``first_row`` (from 0) and ``row_count`` of each of its files. Rows with equal
    keys lie in one file, in any order.
    """
    order = col_ref(key).asc_nulls_first()
    dealt = df.repartitionByRange(partitions, order) if partitions else df.repartitionByRange(order)
    dealt.sortWithinPartitions(order).write.parquet(f"{root}/rows")
    spark = df.sparkSession
    counted = spark.read.schema(df.schema).parquet(f"{root}/rows").groupBy(
        F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))
    # Files are numbered in the order of their ranges. There is one row for each.
    number = F.regexp_extract("file_name", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    counted.select("file_name", F.coalesce(F.sum("row_count").over(before), F.lit(0)).alias("first_row"), "row_count").write.parquet(
        f"{root}/files")


def _placed(spark: SparkSession, root: str, files: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Stored rows with ``__row``, their position from 0; of the named files only, if given."""
    schema = spark.read.parquet(f"{root}/rows").schema
    paths = [f"{root}/rows"] if names is None else [f"{root}/rows/{n}" for n in names]
    rows = spark.read.schema(schema).parquet(*paths).select(
        "*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__index"))
    starts = files.select(F.col("file_name").alias("__file"), "first_row")
    # One row for each stored file.
    return rows.join(F.broadcast(starts), "__file").withColumn("__row", F.col("first_row") + F.col("__index")).drop(
        "__file", "__index", "first_row")


def read_page(spark: SparkSession, root: str, page: int, size: int = 100) -> DataFrame:
    """Page ``page`` (from 0) of a table stored by :func:`store_sorted`, with ``row_pos`` from 1."""
    files = spark.read.parquet(f"{root}/files")
    first, end = page * size, (page + 1) * size
    names = [r.file_name for r in files.filter((F.col("first_row") < end) & (
        F.col("first_row") + F.col("row_count") > first)).select("file_name").collect()]
    placed = _placed(spark, root, files, names) if names else _placed(spark, root, files).limit(0)
    inside = placed.filter((F.col("__row") >= first) & (F.col("__row") < end))
    columns = [col_ref(c) for c in inside.columns if c != "__row"]
    return inside.select((F.col("__row") + 1).alias("row_pos"), *columns).orderBy("row_pos")


def list_pages(spark: SparkSession, root: str, key: str, size: int = 100) -> DataFrame:
    """``page, row_count, first_key, last_key, earlier_copies`` of every page of a stored table.

    ``earlier_copies`` is the number of rows on earlier pages whose key equals the
    page's first key. An empty table has no pages.
    """
    rows = _placed(spark, root, spark.read.parquet(f"{root}/files")).select(col_ref(key).alias("key"), "__row")
    page: Column = F.floor(F.col("__row") / size)
    pages = materialize(rows.groupBy(page.alias("page")).agg(
        F.count(F.lit(1)).cast("int").alias("row_count"), F.min_by("key", "__row").alias("first_key"),
        F.max_by("key", "__row").alias("last_key")))
    # Only keys that begin a page and end the one before it have copies on earlier pages.
    ends = pages.select((F.col("page") + 1).alias("page"), F.col("last_key").alias("key"), F.lit(True).alias("split"))
    split = pages.join(ends, "page").filter(F.col("first_key").eqNullSafe(F.col("key"))).select("page", "key")
    begins = rows.join(split.select(F.col("key").alias("begun")).distinct(), F.col("key").eqNullSafe(F.col("begun"))).groupBy(
        F.col("begun")).agg(F.min("__row").alias("begins"))
    earlier = split.join(begins, F.col("key").eqNullSafe(F.col("begun"))).select(
        "page", (F.col("page") * size - F.col("begins")).alias("earlier"))
    return pages.join(earlier, "page", "left").select(
        "page", "row_count", "first_key", "last_key", F.coalesce("earlier", F.lit(0)).alias("earlier_copies"))
