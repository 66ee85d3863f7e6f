"""A toxicity score from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding undoes common disguises: look-alike letters of other scripts, digits and
signs that stand for letters, capitals, accents on look-alikes and punctuation
between words. The weight of all matches, without those inside exception
phrases, is set against the length of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import text_of
from tableprofile.session import cached

#: Cyrillic and Greek letters and the Latin letters that they look like.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһкмтвնαοριεντκυ", "aeopcyxijsdhkmtbnaopievtku", strict=True))
#: Digits and signs used in place of letters, inside words only.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))
#: Common English insults, with the weight that each has before anything is learnt.
BASE_LEXICON = {"idiot": 3.0, "moron": 3.0, "scum": 3.0, "stupid": 2.5, "loser": 2.5, "pathetic": 2.0,
                "worthless": 2.0, "disgusting": 2.0, "trash": 2.0, "clown": 2.0}
#: Harmless phrases that hold a word of the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "class clown", "clown fish", "sore loser rule", "pond scum")

_LOOK_ALIKES = re.compile(f"[{''.join(HOMOGLYPHS)}]")
_SIGNS = str.maketrans(SUBSTITUTES)
_STAND_INS = re.compile(r"[0134578@$]+")
#: ASCII bytes other than letters and digits become spaces.
_GAPS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _letter(found: re.Match) -> str:
    """Letters for digits beside a letter, and for a single sign between two letters."""
    text, before, after = found.string, found.start() - 1, found.end()
    left, right = before >= 0 and text[before].isalpha(), after < len(text) and text[after].isalpha()
    change = left and right and len(found[0]) == 1 if found[0][0] in "@$" else left or right
    return found[0].translate(_SIGNS) if change else found[0]


def folded(text: str) -> str:
    """``text`` in lower case without disguises: words between single spaces, with one at each end."""
    text = text.lower()
    if not text.isascii():
        text = _LOOK_ALIKES.sub(lambda m: HOMOGLYPHS[m[0]], text)
    text = _STAND_INS.sub(_letter, text)
    return f" {b' '.join(text.encode().translate(_GAPS).split()).decode()} "


@dataclass
class ToxicityModel:
    """Weights by pattern (a word after a space; whole words also end in one) and the scale of the score."""

    lexicon: dict[str, float]
    slope: tuple[float, float, float] = (-2.0, 1.0, 0.5)
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def matches(self, text: str) -> tuple[float, int]:
        """The weight of all matches in a folded text, and its number of words.

        Of patterns that begin at the same place the heaviest counts; matches
        inside an exception phrase don't count.
        """
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (None, len(phrase) + 2))
            for pattern, weight in self.lexicon.items():
                self._automaton.add_word(pattern, (weight, len(pattern)))
            self._automaton.make_automaton()
        found: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (weight, size) in self._automaton.iter(text):
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            else:
                found[start] = max(found.get(start, 0.0), weight)
        total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in spared)) if spared else sum(
            found.values())
        return total, max(1, text.count(" ") - 1)

    def features(self, text: str) -> list[float]:
        total, words = self.matches(folded(text))
        return [1.0, math.log1p(total), math.log1p(100 * total / words)]

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, float(np.dot(self.slope, self.features(text)))))))


def _patterns(text: str, shortest: int) -> set[str]:
    """Whole words and their beginnings: other languages build many forms on one insulting stem."""
    found = set()
    for word in set(text.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(shortest, min(len(word), 13)))
    return found


def _counted(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of each batch hold each pattern."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, bad in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            (toxic if bad else clean).update(_patterns(folded(text.as_py()), shortest))
        patterns = list(toxic | clean)
        yield pa.RecordBatch.from_arrays(
            [pa.array(patterns, pa.string()), *[pa.array([c[p] for p in patterns], pa.int64()) for c in (toxic, clean)]],
            ["pattern", "toxic", "clean"])


def learn_lexicon(texts: DataFrame, n_toxic: int, n_clean: int, shortest: int = 5, least: int = 3) -> dict[str, float]:
    """Weights of all patterns that speak for toxicity, counted by Spark over ``text`` and ``toxic``.

    A pattern enters when it stands in at least ``least`` toxic texts, in more than
    twice as many of them as of others, and its share of toxic texts is far above
    the usual one even after allowing for chance.
    """
    counts = (texts.mapInArrow(lambda batches: _counted(batches, shortest), "pattern string, toxic long, clean long")
              .groupBy("pattern").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
              .filter((F.col("t") >= least) & (F.col("t") > 2 * F.col("c"))))
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    odds = F.log(t / (n_toxic + 1)) - F.log(c / (n_clean + 1))
    weighed = counts.select("pattern", (odds - 1.64 * F.sqrt(1 / t + 1 / c)).alias("weight")).filter("weight > 0.5")
    return {r.pattern: r.weight for r in weighed.collect()}


def fit_slope(features: list[tuple[float, ...]], toxic: list[bool]) -> tuple[float, ...]:
    """The scale of the score: logistic regression by Newton's method, lightly pulled to the default."""
    x, y = np.array(features), np.array(toxic, dtype=float)
    usual = np.array(ToxicityModel({}).slope)
    slope = usual
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ slope, -30, 30)))
        slope = slope - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3),
                                        x.T @ (p - y) + 0.1 * (slope - usual))
    return tuple(float(v) for v in slope)


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learns the lexicon and the scale of the score from ``text`` and ``toxic``, one row a labelled text.

    Spark's driver gets the lexicon and three numbers a text, never the texts. With
    labels of one kind only, or none, the model is the usual lexicon.
    """
    base = {f" {w} ": weight for w, weight in BASE_LEXICON.items()}
    with cached(texts) as texts:
        n_toxic, n_clean = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
        if not n_toxic or not n_clean:
            return ToxicityModel(base)
        learnt = learn_lexicon(texts, n_toxic, n_clean)
        model = ToxicityModel({p: max(learnt.get(p, 0.0), base.get(p, 0.0)) for p in sorted({*learnt, *base})})

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [model.features(x.as_py()) for x in batch.column("text")]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")],
                                                 ["features", "toxic"])

        rows = sorted((tuple(r.features), r.toxic)
                      for r in texts.mapInArrow(measure, "features array<double>, toxic boolean").collect())
    model.slope = fit_slope([f for f, _ in rows], [bad for _, bad in rows])
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, sample: int = 8_000,
                   text: str = "text", doc_id: str = "doc_id", seed: int = 0) -> ToxicityModel:
    """Fits the model on at most ``sample`` labelled documents, those smallest by a seeded hash of the id.

    ``labels`` has ``doc_id`` and ``toxic``; ``usable`` says, from ``doc_id``,
    which may be learnt from. Null texts count as empty.
    """
    known = labels.filter("toxic is not null").filter(usable).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id", F.lit(seed))).limit(sample)
    rows = documents.select(documents[doc_id].alias("id"), text_of(documents, text).alias("text"))
    return fit_toxicity(rows.join(F.broadcast(known), "id").select("text", (F.col("toxic") == 1).alias("toxic")))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score``: how toxic each whole text is, from 0 to 1; null counts as empty."""
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("doc"),
                            text_of(documents, text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(x.as_py()) for x in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), scores], ["doc", "score"])

    scored = rows.mapInArrow(score, rows.select("doc").schema.add("score", "double"))
    return scored.select(*[F.col("doc").getField(c).alias(c) for c in documents.columns if c != "score"], "score")
