"""Documents drawn so that their words are spread like those of a target collection.

Words and pairs of neighbouring words are counted in hashed buckets, once for all
documents and once for the target. A bucket that is more common in the target
than in the documents speaks for a text. Adding random noise of the right shape
to each text's mean gain and keeping the highest sums draws without replacement,
with chances that follow the gains.

Texts are scanned by an automaton over the distinct words of each batch, every
word with a delimiter on both sides. It answers with the word's checksum and
length. The checksum of a pair follows from those of its two words, so no pair
is ever spelt out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import stored, text_of
from tableprofile.operators.ordinal import ordinal_within

#: Bytes to scan: capitals in lower case; all but digits, letters and non-ASCII bytes become spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Texts are scanned together up to this many bytes.
_TOGETHER = 4_000_000


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@lru_cache(maxsize=None)
def _longer(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes make of a checksum, for every value of each of its four bytes."""
    if power:
        half = _longer(power - 1)
        return _apply(half, half)
    return np.array([[zlib.crc32(b"\0", i << 8 * k) ^ zlib.crc32(b"\0") for i in range(256)] for k in range(4)])


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings one after the other, from that of each and the second one's length in bytes."""
    for power in range(int(length.max(initial=0)).bit_length()):
        left = np.where(length >> power & 1, _apply(_longer(power), left), left)
    return left ^ right


def _scan(texts: list[bytes], buckets: int) -> Iterator[tuple[int, bytes]]:
    """For each text its number of words, and the buckets of its words and pairs as 16-bit numbers."""
    texts = [b" %b " % t.translate(_FOLD) for t in texts]
    automaton = ahocorasick.Automaton()
    for word in set().union(*map(bytes.split, texts)):
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    if not len(automaton):
        yield from ((0, b"") for _ in texts)
        return
    automaton.make_automaton()
    found = [np.fromiter((p for _, p in automaton.iter(t.decode("latin-1"))), np.int64) for t in texts]
    payload = np.concatenate(found)
    crc, length = payload & 0xFFFFFFFF, payload >> 32
    spaced = joined_crc(crc[:-1], np.full(len(crc[1:]), zlib.crc32(b" ")), np.ones(len(crc[1:]), np.int64))
    pairs = (joined_crc(spaced, crc[1:], length[1:]) % buckets).astype("<u2")
    words = (crc % buckets).astype("<u2")
    start = 0
    for n in map(len, found):
        yield n, words[start:start + n].tobytes() + pairs[start:start + max(0, n - 1)].tobytes()
        start += n


def hashed_features(rows: DataFrame, buckets: int) -> DataFrame:
    """Replaces ``text`` by ``n_words`` and ``features``: a 16-bit bucket for each word and each pair of words."""
    if buckets > 1 << 16:
        raise ValueError("at most 65,536 buckets")
    rest = [c for c in rows.columns if c != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start = batch.column("text").cast(pa.binary()), 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size < _TOGETHER):
                    size += len(texts[end].as_buffer())
                    end += 1
                n, features = zip(*_scan([t.as_py() for t in texts[start:end]], buckets), strict=True)
                kept = [batch.column(c).slice(start, end - start) for c in rest]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(n, pa.int64()), pa.array(features, pa.binary())],
                                                 [*rest, "n_words", "features"])
                start = end

    return rows.mapInArrow(scan, rows.select(*rest).schema.add("n_words", "long").add("features", "binary"))


def bucket_counts(features: DataFrame, buckets: int) -> DataFrame:
    """``bucket, n`` for every bucket, those without features included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for f in batch.column("features"):
                total += np.bincount(np.frombuffer(f.as_buffer(), "<u2"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counted = features.select("features").mapInArrow(count, "bucket long, n long")
    every = features.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).cast("long").alias("n"))
    return counted.unionByName(every).groupBy("bucket").agg(F.sum("n").alias("n"))


def _gains(common: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target."""
    both = common.select("bucket", F.col("n").alias("s")).join(target.select("bucket", F.col("n").alias("t")), "bucket")
    sums = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = (F.col("t") + 1.0) * (F.col("all_s") + float(buckets)) / ((F.col("s") + 1.0) * (F.col("all_t") + float(buckets)))
    # One row for each bucket.
    found = both.crossJoin(F.broadcast(sums)).select("bucket", F.floor(F.log(ratio) * 1000).alias("gain")).collect()
    gains = np.zeros(buckets, np.int64)
    for r in found:
        gains[r.bucket] = r.gain
    return gains


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, fixed by ``seed`` and the id; a null id counts as empty."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.log(-F.log((number + 0.5) / 4294967296.0)) * -1000)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             seed: int = 7, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc, n_words, n_features, weight, score, rank`` for each document.

    ``doc`` holds all columns but the text. ``target`` has a column of the same
    name with the texts to resemble. ``weight`` is the mean gain of the words and
    pairs, rounded down (0 without any), and ``score`` adds the noise. Of the
    documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn: those of the highest score, ties to the smaller id. They are ranked
    from 1; ``rank`` is null for all others. Null texts count as empty. Without
    documents the result is empty; with an empty target the rarest words gain most.
    """
    rest = F.struct(*[documents[c] for c in documents.columns if c != text]).alias("doc")
    features = stored(hashed_features(documents.select(rest, text_of(documents, text).alias("text")), buckets), "features")
    wanted = hashed_features(target.select(text_of(target, text).alias("text")), buckets)
    gains = _gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(f.as_buffer(), "<u2") for f in batch.column("features")]
            n = [len(f) for f in own]
            weight = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in own]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("n_words"), pa.array(n, pa.int64()),
                                              pa.array(weight, pa.int64())], ["doc", "n_words", "n_features", "weight"])

    kind = features.select("doc", "n_words").schema.add("n_features", "long").add("weight", "long")
    own_id = F.col("doc").getField(doc_id)
    scored = features.mapInArrow(weigh, kind).withColumn("score", F.col("weight") + noise(own_id, seed))
    long_enough = F.col("n_words") >= least_words
    drawn = features.filter(long_enough).count() * percent // 100
    placed = ordinal_within(scored, [], [long_enough.desc(), F.desc("score"), own_id.asc_nulls_last()], "place")
    return placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
