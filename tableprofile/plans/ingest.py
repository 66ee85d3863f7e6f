"""Upload ingest: CSV texts in; typed Parquet copies, profiles and previews out.

Each uploaded file is one row (``upload_id``, ``file_name``, ``uploaded_at``,
``body``). Parsing, type inference and renaming run per row inside the JVM
(:mod:`tableprofile.sources.csv`, :mod:`tableprofile.functions.names`), so the
only shuffles are the ones the profile itself needs.

Stored copies, profiles and previews of them: the copies are written first
(:mod:`tableprofile.plans.upload_store`), and profiles and previews are made by
reading them back, so they always describe what is stored.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.functions.names import clean_names, unique_names
from tableprofile.functions.types import classify_expr
from tableprofile.operators.joins import join_on, join_spread
from tableprofile.plans.profile import profile_from_cells
from tableprofile.plans.upload_store import store_uploads, stored_copies, stored_fields
from tableprofile.session import cached, materialize
from tableprofile.sources.csv import (
    has_records, header_names, identity_text, infer_types, padded, parse_bodies, typed_value)

PREVIEW_ROWS = 100


def name_uploads(uploads: DataFrame) -> DataFrame:
    """Per upload: ``upload_id, header, records, raw_names, clean_names, names``.

    Zero-byte bodies have a NULL header. ``names`` are the final column names.
    """
    return (parse_bodies(uploads)
            .withColumn("raw_names", header_names(F.col("header")))
            .withColumn("clean_names", clean_names(F.col("raw_names")))
            .withColumn("names", unique_names(F.col("clean_names"))))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """:func:`name_uploads` and ``types``, the inferred type names in header order."""
    return infer_types(name_uploads(uploads))


def _per_column(parsed: DataFrame, *fields: str) -> DataFrame:
    """One row per (upload, column) with the chosen per-column arrays' elements."""
    zipped = F.arrays_zip(*[F.col(f).alias(f) for f in fields])
    return (parsed.filter(F.col(fields[0]).isNotNull())
            .select("upload_id", F.posexplode(zipped).alias("column_pos", "__z"))
            .select("upload_id", F.col("column_pos").cast("int"),
                    *[F.col("__z")[f].alias(f) for f in fields]))


def inferred_schema(parsed: DataFrame) -> DataFrame:
    """``upload_id, column_pos, raw_name, spark_type``."""
    return _per_column(parsed, "raw_names", "types").select(
        "upload_id", "column_pos", F.col("raw_names").alias("raw_name"),
        F.col("types").alias("spark_type"))


def sanitized_names(parsed: DataFrame) -> DataFrame:
    """``upload_id, column_pos, raw_name, clean_name``."""
    return _per_column(parsed, "raw_names", "clean_names").select(
        "upload_id", "column_pos", F.col("raw_names").alias("raw_name"),
        F.col("clean_names").alias("clean_name"))


def deduped_names(parsed: DataFrame) -> DataFrame:
    """``upload_id, column_pos, clean_name, final_name``."""
    return _per_column(parsed, "clean_names", "names").select(
        "upload_id", "column_pos", F.col("clean_names").alias("clean_name"),
        F.col("names").alias("final_name"))


def ragged_records(parsed: DataFrame) -> DataFrame:
    """``upload_id, header_fields, records, short_records, long_records`` per upload with a header."""
    width = F.size("header")
    return parsed.filter(F.col("header").isNotNull()).select(
        "upload_id", width.cast("int").alias("header_fields"),
        F.size("records").cast("bigint").alias("records"),
        F.size(F.filter("records", lambda r: F.size(r) < width)).cast("bigint").alias("short_records"),
        F.size(F.filter("records", lambda r: F.size(r) > width)).cast("bigint").alias("long_records"))


def upload_columns(parsed: DataFrame, wide_types: bool = False) -> DataFrame:
    """``upload_id, column_pos, column_name, spark_type, data_type`` of every stored copy."""
    return _per_column(parsed, "names", "types").select(
        "upload_id", "column_pos", F.col("names").alias("column_name"),
        F.col("types").alias("spark_type"),
        classify_expr(F.col("types"), wide_types).alias("data_type"))


def _fields(parsed: DataFrame, max_records: int | None = None) -> DataFrame:
    """``upload_id, record_no, column_pos, column_name, spark_type, value``: every stored field."""
    with_header = parsed.filter(F.col("header").isNotNull())
    records = F.col("records")
    if max_records is not None:
        records = F.slice(records, 1, max_records)
    rows = with_header.select("upload_id", "names", "types", F.size("header").alias("__w"),
                              F.posexplode(records).alias("__r", "__rec"))
    cells = F.arrays_zip(F.col("names").alias("name"), F.col("types").alias("type"),
                         padded(F.col("__rec"), F.col("__w")).alias("value"))
    return rows.select("upload_id", (F.col("__r") + 1).cast("bigint").alias("record_no"),
                       F.posexplode(cells).alias("column_pos", "__c")).select(
        "upload_id", "record_no", F.col("column_pos").cast("int"),
        F.col("__c")["name"].alias("column_name"), F.col("__c")["type"].alias("spark_type"),
        F.col("__c")["value"].alias("value"))


def upload_cells(fields: DataFrame) -> DataFrame:
    """Fields in cell form (see :mod:`tableprofile.operators.cells`)."""
    v, t = F.col("value"), F.col("spark_type")
    typed = typed_value(v, t)
    key = F.lit(None).cast("string")
    return fields.select("upload_id", "column_pos", identity_text(v, t).alias("text"),
                         key.alias("key"), typed["num"].alias("num"), typed["day"].alias("day"))


def profile_uploads(parsed: DataFrame, wide_types: bool = False) -> DataFrame:
    """The profile of every upload's stored copy, as :func:`profile_table` gives it.

    One row per (upload, column) in header order; a header-only upload lists
    its columns with row count 0.
    """
    cols = upload_columns(parsed, wide_types)
    prof = profile_from_cells(upload_cells(_fields(parsed)), cols, ["upload_id"])
    return prof


def preview_uploads(parsed: DataFrame, size: int = PREVIEW_ROWS) -> DataFrame:
    """``upload_id, row_no, column_pos, column_name, value``: the first records as text.

    Values are the stored values' text as a cast to string gives it, NULL as
    ``""``; records keep file order.
    """
    return _as_preview(_fields(parsed, size))


def _as_preview(fields: DataFrame) -> DataFrame:
    text = typed_value(F.col("value"), F.col("spark_type"))["text"]
    return fields.select("upload_id", F.col("record_no").alias("row_no"), "column_pos",
                         "column_name", F.coalesce(text, F.lit("")).alias("value"))


# ---------------------------------------------------------------------------
# Stored copies
# ---------------------------------------------------------------------------

def store_missing(uploads: DataFrame, root: str) -> DataFrame:
    """Stores every upload that has no complete copy yet; returns the copies of all, as :func:`store_uploads`.

    Complete copies are looked up first, so that only the other texts are parsed.
    """
    there = stored_copies(uploads.sparkSession, root)
    missing = join_on(uploads, there.select("upload_id"), ["upload_id"], how="left_anti")
    with_header = uploads.filter(has_records(F.col("body"))).select("upload_id")
    kept = join_on(there, with_header, ["upload_id"], how="left_semi")
    return store_uploads(parse_uploads(missing), root).unionByName(kept)


def stored_schema_report(copies: DataFrame) -> DataFrame:
    """``upload_id, column_pos, raw_name, column_name, spark_type, stored_rows`` of stored copies."""
    cols = _per_column(copies, "raw_names", "names", "types")
    return cols.join(copies.select("upload_id", "stored_rows"), on="upload_id", how="inner").select(
        "upload_id", "column_pos", F.col("raw_names").alias("raw_name"),
        F.col("names").alias("column_name"), F.col("types").alias("spark_type"), "stored_rows")


def profile_copies(copies: DataFrame, root: str, wide_types: bool = False) -> DataFrame:
    """The profile of every stored copy, read back from the store; as :func:`profile_uploads`."""
    return profile_from_cells(upload_cells(stored_fields(copies, root)), upload_columns(copies, wide_types),
                              ["upload_id"])


def preview_copies(copies: DataFrame, root: str, size: int = PREVIEW_ROWS) -> DataFrame:
    """The first records of every stored copy as text; as :func:`preview_uploads`."""
    return _as_preview(stored_fields(copies, root, size))


def write_previews(copies: DataFrame, root: str, path: str, size: int = PREVIEW_ROWS) -> None:
    """Stores the text preview of every given copy at ``path``; those of other uploads stay.

    Each call adds one table, ``<path>/written=<time>``, so that the number of files
    does not grow with that of uploads; the latest preview of an upload counts. A copy
    without records gets one row of NULLs, so that it replaces an older preview too.
    :func:`read_previews` leaves out what was replaced.
    """
    shown = preview_copies(copies, root, size)
    without = copies.filter(F.col("stored_rows") == 0).select(
        "upload_id", *[F.lit(None).cast(kind).alias(c) for c, kind in shown.dtypes if c != "upload_id"])
    shown.unionByName(without).write.parquet(f"{path}/written={time.time_ns()}")


def read_previews(spark: SparkSession, path: str) -> DataFrame:
    """The previews stored at ``path``, as :func:`preview_uploads` gives them."""
    written = spark.read.parquet(path)
    latest = written.groupBy("upload_id").agg(F.max("written").alias("written"))
    return written.join(latest, ["upload_id", "written"]).filter(F.col("row_no").isNotNull()).select(
        "upload_id", "row_no", "column_pos", "column_name", "value")


def ingest_and_profile(uploads: DataFrame, root: str, wide_types: bool = False,
                       overwrite: bool = False) -> DataFrame:
    """Stores every upload, writes the previews and returns the profiles of the stored copies.

    An upload that already has a complete copy keeps it unless ``overwrite``. Any
    failure raises to the caller; nothing is reported as finished unless its copy
    and preview were written.
    """
    copies = store_uploads(parse_uploads(uploads), root, overwrite)
    write_previews(copies, root, f"{root}/_previews")
    return profile_copies(copies, root, wide_types)


def check_copies(uploads: DataFrame, copies: DataFrame, root: str) -> DataFrame:
    """The profile of every stored column, and whether it ``agrees`` with the upload's own text.

    ``upload_id``, the columns of :func:`profile_copies` and ``agrees``. A column
    that only one side has gives False; one that the store lacks keeps its name
    and has NULL for the rest.
    """
    keys = ["upload_id", "column_pos"]
    stored = profile_copies(copies, root)
    fields = [c for c in stored.columns if c not in keys]
    with cached(parse_uploads(uploads).select("upload_id", "header", "records", "names", "types")) as parsed:
        expected = profile_uploads(parsed).select(*keys, F.struct(*fields).alias("expected"))
    both = stored.select(*keys, F.struct(*fields).alias("stored")).join(expected, keys, "full_outer")
    name = F.coalesce("stored.column_name", "expected.column_name").alias("column_name")
    return both.select(*keys, *[name if c == "column_name" else F.col(f"stored.{c}") for c in fields],
                       F.col("stored").eqNullSafe(F.col("expected")).alias("agrees"))


# ---------------------------------------------------------------------------
# Audits of re-used file names
# ---------------------------------------------------------------------------

def stale_copy_audit(uploads: DataFrame) -> DataFrame:
    """``upload_id, file_name, first_upload_id, uploads_before, body_changed``.

    One row per upload whose file name (byte for byte) an earlier upload used,
    where a copy stored by file name would show stale data. Uploads are ordered
    by ``uploaded_at``, ties by ``upload_id``. A name used by a large share of
    uploads is never gathered in one task, and bodies are compared by SHA-256.
    """
    from tableprofile.operators.ordinal import ordinal_within

    slim = uploads.select("upload_id", "file_name", "uploaded_at", F.sha2("body", 256).alias("digest"))
    ordered = ordinal_within(slim, ["file_name"], [F.col("uploaded_at").asc(), F.col("upload_id").asc()],
                             name="uploads_before")
    first = ordered.filter(F.col("uploads_before") == 0).select(
        "file_name", F.col("upload_id").alias("first_upload_id"), F.col("digest").alias("first_digest"))
    return (join_spread(ordered.filter(F.col("uploads_before") > 0), first, ["file_name"])
            .select("upload_id", "file_name", "first_upload_id",
                    F.col("uploads_before").cast("bigint"),
                    (F.col("digest") != F.col("first_digest")).alias("body_changed")))


def profile_drift(uploads: DataFrame, wide_types: bool = False) -> DataFrame:
    """Column summaries of the two latest uploads of each re-used file name, compared.

    ``file_name, column_name, prev_upload_id, upload_id, status`` (added,
    removed, changed or same) and the spark type, summary kind, distinct and
    row counts from each side. Only uploads with a header take part. The two
    latest per name come from ``row_number() <= 2``, which Spark limits per task
    before the shuffle, so a much re-used name stays cheap.
    """
    from pyspark.sql import Window

    # A body has a header when it holds any character besides line ends and a byte-order mark.
    with_header = uploads.filter(F.length(F.regexp_replace("body", r"[\r\n\x{FEFF}]", "")) > 0)
    named = with_header.select("upload_id", "file_name", "uploaded_at")
    w = Window.partitionBy("file_name").orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc())
    latest = named.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= 2)
    pairs = (latest.groupBy("file_name")
             .agg(F.max(F.when(F.col("__rank") == 1, F.col("upload_id"))).alias("upload_id"),
                  F.max(F.when(F.col("__rank") == 2, F.col("upload_id"))).alias("prev_upload_id"))
             .filter(F.col("prev_upload_id").isNotNull()))
    pairs = materialize(pairs)
    chosen = pairs.select(F.explode(F.array("upload_id", "prev_upload_id")).alias("upload_id"))
    # Only the compared uploads are parsed, once each.
    parsed = parse_uploads(uploads.join(chosen, on="upload_id", how="left_semi")).persist()
    try:
        prof = profile_uploads(parsed, wide_types).select(
            "upload_id", "column_name", "spark_type", "graph_type", "distinct_count", "row_count")
    finally:
        parsed.unpersist()
    cur = pairs.join(prof, on="upload_id", how="inner")
    prev = pairs.join(prof.withColumnRenamed("upload_id", "prev_upload_id"), on="prev_upload_id",
                      how="inner").select(
        "file_name", "column_name", *[F.col(c).alias(f"prev_{c}") for c in
                                      ("spark_type", "graph_type", "distinct_count", "row_count")])
    both = cur.join(prev, on=["file_name", "column_name"], how="full_outer")
    ids = pairs.select("file_name", F.col("upload_id").alias("__u"), F.col("prev_upload_id").alias("__p"))
    both = both.join(ids, on="file_name", how="inner")
    status = (F.when(F.col("prev_spark_type").isNull() & F.col("spark_type").isNotNull(), F.lit("added"))
              .when(F.col("spark_type").isNull(), F.lit("removed"))
              .when((F.col("spark_type") != F.col("prev_spark_type"))
                    | (F.col("graph_type") != F.col("prev_graph_type"))
                    | (F.col("distinct_count") != F.col("prev_distinct_count")), F.lit("changed"))
              .otherwise(F.lit("same")))
    return both.select("file_name", "column_name", F.col("__p").alias("prev_upload_id"),
                       F.col("__u").alias("upload_id"), status.alias("status"),
                       "prev_spark_type", "spark_type", "prev_graph_type", "graph_type",
                       F.col("prev_distinct_count").cast("bigint"),
                       F.col("distinct_count").cast("bigint"),
                       F.col("prev_row_count").cast("bigint"), F.col("row_count").cast("bigint"))


def ingest_csv_file(spark: SparkSession, csv_path: str, parquet_path: str, mode: str = "ignore",
                    preview_size: int = PREVIEW_ROWS, order_by=None, **reader_options):
    """CSV files in; Parquet copy, profile and preview out: ``(profile, preview)``.

    Reads ``csv_path`` with a header row, inferred types and quoted fields that
    may span lines; renames the columns to clean, unique names; stores the table
    at ``parquet_path`` (``ignore`` keeps a copy already there, ``overwrite``
    replaces it); then profiles and previews the stored copy, so both always
    describe the same data. A missing input raises.
    """
    from tableprofile.functions.names import normalize_columns
    from tableprofile.operators.rows import preview_rows
    from tableprofile.plans.profile import profile_table
    from tableprofile.sources.csv import read_csv
    from tableprofile.sources.parquet import write_parquet

    table = normalize_columns(read_csv(spark, csv_path, **reader_options))
    write_parquet(table, parquet_path, mode=mode)
    stored = spark.read.parquet(parquet_path)
    return profile_table(stored), preview_rows(stored, preview_size, list(order_by or []))
