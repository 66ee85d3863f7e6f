"""Ready-made corpus jobs over a folder of ``<table>.parquet`` files.

Each reads whole tables and whole texts and returns one row for each document
or page, with digests in place of long texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.llm.common import held_out
from tableprofile.llm.debruijn import cut_repeated_spans
from tableprofile.llm.decontamination import find_leaks
from tableprofile.llm.exact_dedup import mark_duplicates
from tableprofile.llm.jaccard_join import near_duplicates
from tableprofile.llm.licenses import find_licenses
from tableprofile.llm.mixture import mix
from tableprofile.llm.quality import score_quality, train_quality
from tableprofile.llm.resampling import resample
from tableprofile.llm.suffix_dedup import cut_repeats
from tableprofile.llm.tokens import encode_texts
from tableprofile.llm.toxicity import score_toxicity, train_toxicity
from tableprofile.llm.url_filter import judge_urls
from tableprofile.llm.vector_codes import compress
from tableprofile.operators.joins import join_on

#: From this score on a text counts as good.
GOOD_FROM = 0.3
#: Sources that are edited collections; all others are web crawls.
CURATED = tuple(f"src{i}" for i in range(10, 20))
#: The mixture's weights by level; other names have weight 1.
WEIGHTS = {"domain": {"web": 6, "curated": 4}, "language": {"en": 6, "de": 2, "fr": 2, "es": 2}}


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return mark_duplicates(_texts(spark, folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mixture_tree(documents: DataFrame) -> dict[str, Column]:
    """Domain, language and source of each document."""
    domain = F.when(documents["source"].isin(*CURATED), "curated").otherwise("web")
    return {"domain": domain, "language": documents["lang"], "origin": documents["source"]}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens to take from each document so that half of all tokens are mixed by weight."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    mixed = mix(documents, mixture_tree(documents), 0.5, WEIGHTS)
    return mixed.select("doc.doc_id", "domain", "language", "origin", "n_tokens", "epochs", "tokens_taken")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, and where."""
    return find_licenses(_texts(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that occur again, and what is left."""
    cut = cut_repeats(_texts(spark, folder), 200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learnt from four fifths of the labelled ones."""
    documents = _texts(spark, folder)
    model = train_quality(documents, _labels(spark, folder), ~held_out(F.col("doc_id")))
    return score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in windows of 35 words that occur again, and what is left."""
    cut = cut_repeated_spans(_texts(spark, folder), 35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each pair."""
    found = find_leaks(_texts(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits", "leak.end")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for its address and its aliases."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, with a lexicon learnt from four fifths of the labelled ones."""
    documents = _texts(spark, folder)
    model = train_toxicity(documents, _labels(spark, folder), ~held_out(F.col("doc_id")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document and its number of links."""
    return near_duplicates(_texts(spark, folder))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as eight codes of one byte, and how much is lost, alone and by label."""
    coded, codebooks = compress(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
    digits = F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    rows = coded.select("doc.vec_id", "doc.label", F.array_join(digits, "").alias("code"), "error")
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return join_on(rows, by_label, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_texts(_texts(spark, folder), tokenizer, decode=True)
    return coded.select("doc.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn so that their words resemble the benchmark's."""
    drawn = resample(_texts(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet").select("text"))
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")
