"""Small steps shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.session import work_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character unchanged.

    ``lower`` does the same for pure ASCII and is much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The text column as a string, null as the empty string."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of shared storage and read back.

    It cuts the lineage, so several readers get the same rows and a lost
    executor costs no more than reading files again.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
