"""From raw documents to a training mixture, in five stages.

Each stage is a function of (spark, docs, folder) that returns the documents it
keeps; the last also says how much of each is taken. Between stages the
documents are written as Parquet, so a stage can be run again by itself.

Columns other than ``doc_id`` and ``text`` pass through every stage unchanged,
whatever they are called. Without documents every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.llm.common import held_out, stored
from tableprofile.llm.decontamination import find_leaks
from tableprofile.llm.exact_dedup import drop_duplicates
from tableprofile.llm.jaccard_join import drop_near_duplicates
from tableprofile.llm.mixture import mix
from tableprofile.llm.quality import score_quality, train_quality
from tableprofile.llm.queries import GOOD_FROM, WEIGHTS, mixture_tree


def _apart(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns packed as ``own``, where an operator's results can't replace them."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("own"), "text")


def _whole(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` from rows of :func:`_apart`."""
    return [F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are judged as empty."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_quality(docs, labels, ~held_out(F.col("doc_id")))
    return score_quality(_apart(docs), model).filter(F.col("score") >= GOOD_FROM).select(*_whole(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts; null counts as empty."""
    return drop_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates; null and short texts are like no other."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_leaks(_apart(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.filter(F.size("leaks") == 0).select(*_whole(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that enter the mixture, with ``n_tokens``, ``epochs`` and ``tokens_taken``.

    Where documents have a column of such a name, it stays, and the new one is
    called ``mix_`` and its name.
    """
    mixed = mix(docs, mixture_tree(docs), 0.5, WEIGHTS).filter("tokens_taken > 0")
    added = [F.col(c).alias(f"mix_{c}" if c in docs.columns else c) for c in ("n_tokens", "epochs", "tokens_taken")]
    return mixed.select("doc.*", *added)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_version),
    ("benchmark decontamination", keep_unleaked),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
