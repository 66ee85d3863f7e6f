"""Profiling jobs over the landed tables of the profiling service.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing runs until the
caller acts on it, except where a job must store a copy first.

Tables: ``gradebook`` (one landed upload of grade entries), ``readings`` (a
sensor log that users profile) and ``csv_files`` (the raw uploads).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.functions.names import normalize_columns
from tableprofile.functions.types import classify, type_name
from tableprofile.operators import approx, histograms, rows
from tableprofile.operators.frequencies import top_k_values, top_with_other, value_counts
from tableprofile.operators.uniqueness import minimal_unique_column_sets
from tableprofile.plans import profile
from tableprofile.plans.cleaning import clean_and_profile
from tableprofile.plans.drift import distribution_drift
from tableprofile.plans.pages import list_pages, store_sorted
from tableprofile.plans.references import key_references
from tableprofile.session import job_dir, run_dir
from tableprofile.sources import parquet

GRADEBOOK_NUMERIC = ["first_score", "final_pct", "hw_1", "hw_1_remark", "hw_2", "attendance_pct", "attempt"]
GRADEBOOK_RANGED = [*GRADEBOOK_NUMERIC, "term_start"]
READINGS_RANGED = ["read_on", "temp_c", "humidity"]
#: Tables of orders, customers and parts, which refer to each other.
ORDER_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _gradebook(spark, folder):
    return read_table(spark, folder, "gradebook")


def _readings(spark, folder):
    return read_table(spark, folder, "readings")


# --- summaries -------------------------------------------------------------

def gradebook_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type, class, distinct and row count and summary kind of every gradebook column."""
    return profile.column_summary(_gradebook(spark, folder))


def readings_column_summary_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Readings summarised with the wide classes, so bigint and timestamps get histograms."""
    return profile.column_summary(_readings(spark, folder), wide_types=True)


def readings_graph_types(spark: SparkSession, folder: str) -> DataFrame:
    """The summary kind of every readings column, with the counts it is chosen from."""
    return profile.column_summary(_readings(spark, folder)).select(
        "column_pos", "column_name", "data_type", "distinct_count", "row_count", "graph_type")


def gradebook_type_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each gradebook column's Spark type name and class, from the stored schema."""
    df = _gradebook(spark, folder)
    items = [(i, f.name, type_name(f.dataType), classify(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(items, "column_pos int, column_name string, spark_type string, data_type string")


def gradebook_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of every gradebook column, NULL counted as one value."""
    return profile.column_summary(_gradebook(spark, folder)).select(
        "column_pos", "column_name", "distinct_count")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of csv_files, gradebook and readings, repeats included."""
    out = None
    for name in ("csv_files", "gradebook", "readings"):
        part = rows.row_count(read_table(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def all_tables_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The column summary of csv_files, gradebook and readings, each over itself."""
    out = None
    for name in ("csv_files", "gradebook", "readings"):
        part = profile.column_summary(read_table(spark, folder, name)).select(
            F.lit(name).alias("table_name"), *profile.SUMMARY_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def constant_and_unique_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The value of each constant column and the distinct count of each all-unique one."""
    out = None
    for name in ("gradebook", "readings"):
        part = profile.constant_and_unique(read_table(spark, folder, name)).select(
            F.lit(name).alias("table_name"), "column_name", "graph_type", "label", "is_null", "n")
        out = part if out is None else out.unionByName(part)
    return out


def gradebook_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Finite ranges of the numeric and date columns of gradebook and readings."""
    g = rows.min_max(_gradebook(spark, folder), "gradebook", GRADEBOOK_RANGED)
    r = rows.min_max(_readings(spark, folder), "readings", READINGS_RANGED)
    return g.unionByName(r)


def gradebook_null_blank_rates(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank counts of every gradebook column."""
    return rows.null_blank_rates(_gradebook(spark, folder))


def gradebook_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Gradebook rows that occur more than once, with their number of copies."""
    return rows.exact_duplicate_rows(_gradebook(spark, folder), ["entry_id"])


def gradebook_unique_column_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal sets of one or two gradebook columns that identify every distinct row."""
    return minimal_unique_column_sets(_gradebook(spark, folder))


# --- distributions ---------------------------------------------------------

def readings_column_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every readings column's ordered distribution, by its summary kind."""
    return profile.column_distribution(_readings(spark, folder))


def gradebook_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile record per gradebook column with its ordered distribution."""
    return profile.profile_table(_gradebook(spark, folder))


def gradebook_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The gradebook profiled separately for every class code."""
    return profile.profile_table(_gradebook(spark, folder), group_cols=["class_code"])


def gradebook_profile_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each gradebook column profile as one JSON document for a charting front end."""
    return profile.profile_json(profile.profile_table(_gradebook(spark, folder)))


def grade_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each distinct grade, NULL first then by value."""
    return value_counts(_gradebook(spark, folder), "grade")


def grade_top_with_other(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent real grades and an Other bucket for every other row."""
    return top_with_other(_gradebook(spark, folder), "grade")


def grades_top_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per class code: its three most frequent real grades and Other."""
    return top_with_other(_gradebook(spark, folder), "grade", group_cols=["class_code"]).select(
        "class_code", "bucket_pos", "label", "is_other", "n", "pct")


def site_share_pct(spark: SparkSession, folder: str) -> DataFrame:
    """The top three sites of readings and Other, as percentages of all rows."""
    return top_with_other(_readings(spark, folder), "site").select(
        "bucket_pos", "label", "is_other", "n", "pct")


def class_code_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent non-blank class codes."""
    return top_k_values(_gradebook(spark, folder), "class_code")


def grade_drop_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Gradebook rows whose grade is neither NULL nor blank."""
    return rows.drop_blank(_gradebook(spark, folder), "grade").select("entry_id", "grade")


# --- histograms ------------------------------------------------------------

def gradebook_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The 11 histogram edges of every int or double gradebook column."""
    return histograms.numeric_bin_edges(_gradebook(spark, folder), GRADEBOOK_NUMERIC)


def first_score_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Every gradebook row tagged with the histogram bin of its first score."""
    return histograms.numeric_bin_assign(_gradebook(spark, folder), "first_score", keep=["entry_id"]
                                         ).select("entry_id", F.col("first_score").alias("score"),
                                                  "bin", "bin_start")


def read_on_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading tagged with the whole-day bin of its read_on date."""
    return histograms.date_bin_assign(_readings(spark, folder), "read_on", keep=["reading_id"]
                                      ).select("reading_id", "read_on", "bin", "bin_start")


def hw_1_remark_bin_fill(spark: SparkSession, folder: str) -> DataFrame:
    """hw_1_remark counted into all 11 bins, empty ones with 0."""
    return histograms.numeric_histogram(_gradebook(spark, folder), "hw_1_remark").select(
        F.col("bucket_pos").alias("edge_pos"), "label", "n")


def term_start_bin_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Gradebook rows per term_start date bin, every bin from first to last."""
    return histograms.date_histogram(_gradebook(spark, folder), "term_start").select(
        F.col("bucket_pos").alias("bin_pos"), "label", "n")


def first_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of first_score in 11 equal-width bins."""
    return histograms.numeric_histogram(_gradebook(spark, folder), "first_score")


def read_on_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of readings by read_on date in bins of a 24th of the span."""
    return histograms.date_histogram(_readings(spark, folder), "read_on")


def arrival_day_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of readings by the calendar day they arrived."""
    return histograms.date_histogram(_readings(spark, folder), "arrived_at")


def read_on_histogram_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Date histogram of readings per site, each over its own span."""
    return histograms.date_histogram(_readings(spark, folder), "read_on", group_cols=["site"])


def arrival_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of how many seconds readings took to arrive."""
    r = _readings(spark, folder).filter(F.col("read_at").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("read_at"), F.col("arrived_at")).cast("double") / F.lit(1e6)
    return histograms.numeric_histogram(r.select(lag.alias("lag")), "lag").select("bucket_pos", "label", "n")


# --- approximate -----------------------------------------------------------

def gradebook_approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every gradebook column, in one pass."""
    return approx.approx_distinct_count(_gradebook(spark, folder))


def class_code_approx_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated three most frequent class codes, in one pass with bounded memory."""
    return approx.approx_top_k_values(_gradebook(spark, folder), "class_code")


def gradebook_approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quartiles of every int or double gradebook column."""
    return approx.approx_quartiles(_gradebook(spark, folder), GRADEBOOK_NUMERIC)


# --- rows and pages --------------------------------------------------------

def gradebook_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 (from 0) of 100 gradebook rows in entry_id order."""
    return rows.page_rows(_gradebook(spark, folder), 2, 100, ["entry_id"])


def gradebook_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 gradebook rows in entry_id order, as text."""
    return rows.preview_rows(_gradebook(spark, folder), 100, ["entry_id"])


def readings_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every readings row rendered as text, NULL as the empty string."""
    return rows.stringify_rows(_readings(spark, folder))


# --- storage ---------------------------------------------------------------

def gradebook_parquet_copy(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The gradebook stored with cleaned names as Parquet, replacing the copy at ``target``, read back.

    By default every run replaces the same copy in the session's shared folder.
    """
    target = target or job_dir(spark, "gradebook_copy")
    parquet.write_parquet(normalize_columns(_gradebook(spark, folder)), target, mode="overwrite")
    return spark.read.parquet(target)


def readings_copy_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """readings stored at an empty target, then gradebook asked for the same target.

    The second request finds a table there and changes nothing.
    """
    target = run_dir(spark, "copy_if_absent")
    parquet.write_parquet(_readings(spark, folder), target, mode="ignore")
    parquet.write_parquet(_gradebook(spark, folder), target, mode="ignore")
    return spark.read.parquet(target)


def readings_stored_scan(spark: SparkSession, folder: str) -> DataFrame:
    """readings stored as Parquet, read back and queried by SQL under a private name."""
    target = run_dir(spark, "stored_scan")
    parquet.write_parquet(_readings(spark, folder), target, mode="overwrite")
    return parquet.scan_sql(spark, target, "SELECT * FROM {t}")


def first_score_histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """first_score histogram per class code, each class binned over its own finite range."""
    return histograms.numeric_histogram(_gradebook(spark, folder), "first_score", group_cols=["class_code"])


# --- between tables --------------------------------------------------------

def table_key_references(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the order tables that can refer to a key column of another one, to show how they join."""
    return key_references({name: read_table(spark, folder, name) for name in ORDER_TABLES})


# --- cleaning and change over time -----------------------------------------

def gradebook_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The gradebook stored without repeated rows, blanks and spelling variants, and the clean table's profile."""
    return clean_and_profile(_gradebook(spark, folder), run_dir(spark, "clean_gradebook"))


def readings_monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the distribution of every readings column moves from one month of arrival to the next."""
    month = F.trunc("arrived_at", "month")
    return distribution_drift(_readings(spark, folder), month).withColumnRenamed("period", "month")


def gradebook_sorted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The gradebook stored by entry_id, and the list of its pages of 100 rows, each of which opens by itself."""
    root = run_dir(spark, "sorted_gradebook")
    store_sorted(_gradebook(spark, folder), "entry_id", root)
    return list_pages(spark, root, "entry_id").withColumnsRenamed(
        {"first_key": "first_entry_id", "last_key": "last_entry_id"})
