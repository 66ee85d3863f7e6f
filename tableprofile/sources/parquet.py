"""Parquet copies: writing with an explicit mode, and reading back into SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = ("overwrite", "ignore", "error", "append")


def write_parquet(df: DataFrame, path: str, mode: str = "ignore") -> None:
    """Stores ``df`` as unpartitioned Parquet at ``path``.

    ``ignore`` (the default) writes only when nothing is stored there yet and
    otherwise leaves the existing copy untouched; ``overwrite`` replaces it.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    df.write.mode(mode).parquet(path)


def scan_sql(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Runs ``query`` over the Parquet copy at ``path``, named ``{t}`` in the text.

    The copy is bound to the query alone, never to a session-wide view, so jobs
    running at once cannot see each other's tables.
    """
    return spark.sql(query, t=spark.read.parquet(path))
