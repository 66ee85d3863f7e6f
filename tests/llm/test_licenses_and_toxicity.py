"""Licence search and toxicity score as whole Spark jobs, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tableprofile.llm.licenses import PHRASES, SENTENCES, WORD, find_licenses
from tableprofile.llm.toxicity import _patterns, fit_toxicity, folded, learn_lexicon, score_toxicity, train_toxicity


def _found_by_reading(text):
    """Every template compared at every word of the text."""
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for template in PHRASES + SENTENCES:
        own = template.text.split()
        for s in range(len(words)):
            here = words[s:s + len(own)]
            share = sum(a == b for a, b in zip(here, own)) / len(own)
            keys = [k.split() for k in template.keys]
            at = [next(i for i in range(len(own)) if own[i:i + len(k)] == k) for k in keys]
            held = all(here[o:o + len(k)] == k for o, k in zip(at, keys))
            if share == 1 or template.keys and held and share >= 0.8:
                found.append((template, s, share))
    base = [s for t, s, _ in found if t.base]
    labels = [",".join(sorted({t.label for t, _, _ in found if t.base or not only})) for only in (True, False)]
    return (len(words), len(base), min(base, default=None), max(base, default=None), *labels,
            pytest.approx(max((x for *_, x in found), default=0.0)))


def test_licences_equal_a_comparison_at_every_word(spark):
    dice = random.Random(4)
    vocabulary = sorted({w for t in PHRASES + SENTENCES for w in t.text.split()})
    texts = [None, "", "cc cc by by", "license gnu general public license license"]
    for _ in range(120):
        parts = []
        for _ in range(dice.randrange(6)):
            words = dice.choice(PHRASES + SENTENCES).text.split()
            for _ in range(dice.choice((0, 0, 1, 2))):
                words[dice.randrange(len(words))] = dice.choice(vocabulary)
            parts += words[dice.choice((0, 0, 0, 1)):] + dice.choices(vocabulary, k=dice.randrange(3))
        texts.append(" ".join(parts))
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == \
            _found_by_reading(texts[r.doc_id]), texts[r.doc_id]


def test_licences_of_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _insults(n):
    dice = random.Random(1)
    common = [f"word{i}" for i in range(60)]
    return [(" ".join(dice.choices(common, k=20) + (["grumblefink", "zorp"] if i % 3 == 0 else [])), i % 3 == 0)
            for i in range(n)]


def test_the_lexicon_equals_a_count_of_all_patterns(spark):
    rows = _insults(90)
    bad, good = ([_patterns(folded(t), 5) for t, toxic in rows if toxic is which] for which in (True, False))
    expected = {}
    for p in set().union(*bad):
        t, c = (sum(p in text for text in texts) for texts in (bad, good))
        weight = math.log((t + .5) / (len(bad) + 1)) - math.log((c + .5) / (len(good) + 1)) - 1.64 * math.sqrt(
            1 / (t + .5) + 1 / (c + .5))
        if t >= 3 and t > 2 * c and weight > 0.5:
            expected[p] = pytest.approx(weight)
    texts = spark.createDataFrame(rows, "text string, toxic boolean").repartition(5)
    assert " zorp " in expected and learn_lexicon(texts, len(bad), len(good)) == expected


def test_toxicity_is_learnt_from_some_documents_and_scores_all(spark):
    rows = [(i, text, 7) for i, (text, _) in enumerate(_insults(150))]
    odd = [(None, None, 7), (900, "", 7), (901, "a " * 50_000, 7), (901, "a " * 50_000, 7)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] + [(900, None), (None, 1), (901, 0)],
                                   "doc_id long, toxic int")
    model = train_toxicity(documents, labels, F.col("doc_id") % 5 != 0)
    got = score_toxicity(documents, model)
    assert got.columns == ["doc_id", "text", "score"] and got.count() == len(rows) + len(odd)
    held_out = [r for r in got.collect() if r.doc_id is not None and r.doc_id < 150 and r.doc_id % 5 == 0]
    assert len(held_out) == 30 and all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held_out)
    assert all(r.score < 0.5 for r in got.filter("doc_id is null or doc_id >= 900").collect())
    nothing = train_toxicity(documents.limit(0), labels, F.lit(True))
    assert nothing == fit_toxicity(spark.createDataFrame([("a", True)], "text string, toxic boolean"))
    assert score_toxicity(documents.limit(0), nothing).count() == 0
