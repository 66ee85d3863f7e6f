"""A quality score for web text, learnt from trusted positives and unlabelled text.

Trusted good documents are positives; the unlabelled text is drawn from all
documents, whether they have a label or not, and so is a mixture of good and bad in which the share of good ones (the class prior) is estimated.
The model minimises the non-negative unbiased risk of positive-unlabelled
learning: the risk of calling unlabelled text bad, less the part that good text
contributes to it, is never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import text_of
from tableprofile.llm.fingerprints import IS_SPACE

_BYTES = np.arange(256)
_GROUPS = np.stack([
    (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    _BYTES >= 128, IS_SPACE, np.isin(_BYTES, list(b".,;:'\"?-()")), np.isin(_BYTES, list(b"!")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~"))]).astype(float).T
FEATURES = len(_GROUPS[0]) + 6


def text_features(data: bytes) -> np.ndarray:
    """What a text is made of: shares of kinds of characters, and how much its words and lines repeat."""
    words = data.split()
    if not words:
        return np.zeros(FEATURES)
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _GROUPS / len(data)
    distinct = len(set(words))
    again = sum(a == b for a, b in zip(words, words[1:], strict=False)) / len(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    # By Heaps' law the number of distinct words of ordinary text grows about as a power of its length.
    variety = np.log1p(distinct) / np.log1p(len(words))
    return np.concatenate([np.sqrt(kinds), [
        variety, again, 1 - len(set(lines)) / len(lines), np.log1p(len(words)) / 10,
        min(len(data) / len(words), 40) / 40, 1 / len(words)]])


@dataclass
class QualityModel:
    """A small network over :func:`text_features`; picklable, a few hundred numbers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return _sigmoid(_forward((features - self.mean) / self.scale, self.weights)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(x: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    inner = np.tanh(x @ weights[0] + weights[1])
    return inner, inner @ weights[2] + weights[3]


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 600,
                rate: float = 0.02, seed: int = 0) -> QualityModel:
    """Non-negative positive-unlabelled learning with the logistic loss, by Adam on all rows at once."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES),
                            [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1),
                             np.array(np.log(prior / (1 - prior)))], prior)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    pos, unl = (positive - mean) / scale, (unlabelled - mean) / scale
    draw = np.random.default_rng(seed)
    weights = [draw.normal(0, 0.3, (pos.shape[1], hidden)), np.zeros(hidden), draw.normal(0, 0.3, hidden),
               np.array(np.log(prior / (1 - prior)))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    both = np.concatenate([pos, unl])
    for step in range(1, steps + 1):
        inner, z = _forward(both, weights)
        zp, zu = z[:len(pos)], z[len(pos):]
        bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        up, uu = _sigmoid(zp) / len(pos), _sigmoid(zu) / len(unl)
        if bad >= 0:
            slope = np.concatenate([-prior * (1 / len(pos) - up) - prior * up, uu])
        else:  # the estimate went below any real risk: step back from it
            slope = np.concatenate([prior * up, -uu])
        back = np.outer(slope, weights[2]) * (1 - inner ** 2)
        slopes = [both.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ slope + 1e-4 * weights[2],
                  np.array(slope.sum())]
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, weights, prior)


def good_share(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 0) -> float:
    """An estimate of the share of good texts among unlabelled ones, from trusted good texts alone.

    A model is fitted on half of the rows to tell the two apart and ranks the other
    half. Whatever it ranks highest is mostly good, so the share of unlabelled texts
    above a score, divided by that of good ones, can't be much less than the share
    wanted. The smallest such quotient, with a margin for chance, bounds it from above;
    the estimate is the lower of the bounds that the two halves give.
    """
    if len(positive) < 4 or len(unlabelled) < 4:
        return 0.5
    bounds = []
    for half in (0, 1):
        model = fit_quality(positive[half::2], unlabelled[half::2], 0.5, steps=300, seed=seed)
        good, mixed = np.sort(model.score(positive[1 - half::2])), np.sort(model.score(unlabelled[1 - half::2]))
        above_good = 1 - np.arange(len(good)) / len(good)
        above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
        margin = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
        best = ((above_mixed + margin) / above_good).argmin()
        bounds.append(above_mixed[best] / above_good[best])
    return float(np.clip(min(bounds), 0.01, 0.99))


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column, sample: int = 6_000,
                  text: str = "text", doc_id: str = "doc_id", seed: int = 0) -> QualityModel:
    """Fits the model on at most ``sample`` trusted positives and ``sample`` documents taken as unlabelled.

    ``labels`` has ``doc_id`` and ``quality``; ``usable`` says, from ``doc_id``,
    which documents may be learnt from. The unlabelled sample comes from all of
    these, labelled ones included, so a document can be in both. Both samples are
    the rows smallest by a seeded hash of the id. Only positive labels are used; the
    class prior is estimated from the two samples (see :func:`good_share`). Without
    positives every text gets the score 0.5.
    """
    known = labels.filter("quality = 1").select(F.col("doc_id").alias("id")).distinct()
    ids = documents.select(documents[doc_id].alias("doc_id")).filter(usable).select(F.col("doc_id").alias("id"))
    known = known.join(ids, "id", "left_semi")
    order = F.xxhash64("id", F.lit(seed))
    trusted = known.orderBy(order).limit(sample)
    rest = ids.orderBy(order).limit(sample)
    chosen = trusted.withColumn("good", F.lit(True)).unionByName(rest.withColumn("good", F.lit(False)))
    # At most 2 * sample ids.
    rows = documents.select(documents[doc_id].alias("id"), text_of(documents, text).cast("binary").alias("data"))
    rows = rows.join(F.broadcast(chosen), "id").select("good", "data")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array([text_features(x.as_py()).tolist() for x in batch.column("data")],
                                                pa.list_(pa.float64()))], ["good", "features"])

    got = rows.mapInArrow(measure, "good boolean, features array<double>").collect()
    got.sort(key=lambda r: (r.good, r.features))
    of = lambda good: np.array([r.features for r in got if r.good == good]).reshape(-1, FEATURES)
    # The rows are sorted by their features, so either half holds every kind of text.
    return fit_quality(of(True), of(False), good_share(of(True), of(False), seed), seed=seed)


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds ``score``: the probability from 0 to 1 that the text is good; null counts as empty."""
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("doc"),
                            text_of(documents, text).cast("binary").alias("data"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(x.as_py()) for x in batch.column("data")]).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(model.score(features))], ["doc", "score"])

    scored = rows.mapInArrow(score, rows.select("doc").schema.add("score", "double"))
    return scored.select(*[F.col("doc").getField(c).alias(c) for c in documents.columns if c != "score"], "score")
