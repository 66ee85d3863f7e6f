"""Vector codes, token ids and target-like samples against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableprofile.llm.resampling import resample
from tableprofile.llm.tokens import decode_ids, encode_texts
from tableprofile.llm.vector_codes import Tree, compress, nearest

NAN, INF = float("nan"), float("inf")


def _vectors(n: int, width: int, seed: int) -> list[list[float]]:
    """Clusters, exact copies and coordinates on a coarse grid, so that many distances tie."""
    draw = random.Random(seed)
    centres = [[draw.randint(-8, 8) / 8 for _ in range(width)] for _ in range(9)]
    return [[c + draw.choice([0, 0, 1, -1]) / 64 for c in draw.choice(centres)] for _ in range(n)]


def _plain_codes(rows, parts, entries, rounds):
    """The same clustering by comparing every part with every entry, in Python's whole numbers."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(best(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(x) // len(own[k]) for x in zip(*own[k], strict=True)] if k in own else e
                        for k, e in enumerate(book)]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n", [1, 5, 700])
def test_vector_codes(spark, n):
    rows = list(enumerate(_vectors(n, 12, n)))
    odd = [(9001, None), (9002, []), (9003, [1.0] * 11 + [None]), (9004, [NAN] * 12), (9005, [INF] * 12), (9006, [1.0] * 9)]
    given = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, code string")
    coded, books = compress(given.repartition(5), parts=4, entries=8, rounds=4)
    codes, expected = _plain_codes(rows, 4, 8, 4)
    assert {r.doc.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    assert books.tolist() == expected
    assert coded.select("doc.code").distinct().count() == 1  # the column of that name is kept


def test_no_vectors(spark):
    coded, books = compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.size == 0


def test_boxes_decide_most_points():
    points = np.array(_vectors(4000, 4, 1)) * 4096
    tree = Tree.over(points.astype(np.int64), 32)
    single = sum(len(nodes) for level, nodes, _ in nearest(tree, tree.points[:: len(tree.points) // 9][:9]) if level is None)
    assert single < len(tree.points) / 2


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_ids_and_back(spark, tokenizer):
    draw = random.Random(4)
    word = "".join(draw.choice("etaoinshrdlu") for _ in range(3000))
    texts = [None, "", " \n", "Straße, don't STOP!", "one " * 900, word, word, f"lead {word}\t{word}é tail", "한글" * 400,
             f"{word}<|endoftext|>{word}", "x<|startoftext|>y <|ENDOFTEXT|>", "a1-" * 500, "é ́x", "　" * 700]
    given = spark.createDataFrame([(i, t, "n", None) for i, t in enumerate(texts)],
                                  "doc_id long, text string, name string, ids string")
    plain = Tokenizer.from_file(tokenizer)
    for section in (50, 200, 100_000):
        coded = encode_texts(given, tokenizer, section=section, decode=section == 200)
        rows = (coded if section == 200 else decode_ids(coded, tokenizer)).collect()
        assert sorted(r.doc.doc_id for r in rows) == list(range(len(texts)))
        for r in rows:
            ids = plain.encode(texts[r.doc.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == plain.decode(ids, skip_special_tokens=False)
            assert r.doc.name == "n"


def test_no_texts(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, tokenizer), tokenizer).count() == 0
    assert resample(none, none).count() == 0


def _features(text: str | None) -> list[int]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(f.encode()) % 1000 for f in words + [" ".join(p) for p in zip(words, words[1:], strict=False)]]


def test_sample_like_a_target(spark):
    draw = random.Random(5)
    names = ["Apple", "pear", "ÉTÉ", "naïve", "x", "2024", "w" * 300, "fig", "to", "be"]
    texts = ["".join(draw.choice(names) + draw.choice([" ", ", ", "\n\n", "_"]) for _ in range(draw.randint(0, 60)))
             for _ in range(300)]
    texts += [None, "", "...", "x", texts[0], texts[0]]
    target = ["apple pear fig", "to be or not to be", None]
    given = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {r.doc.doc_id: r for r in resample(
        given.repartition(7), spark.createDataFrame([(t,) for t in target], "text string"), buckets=1000).collect()}

    s, t = Counter(), Counter()
    for x in texts:
        s.update(_features(x))
    for x in target:
        t.update(_features(x))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 1000) / ((s[b] + 1) * (t.total() + 1000))))
            for b in range(1000)]
    score = {}
    for i, x in enumerate(texts):
        own = _features(x)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(own), weight, score[i])
        assert found[i].doc.score == i % 3
    long = [i for i, x in enumerate(texts) if len(_features(x)) >= 2 * 20 - 1]
    drawn = sorted(long, key=lambda i: (-score[i], i))[:len(long) * 25 // 100]
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: k for k, i in enumerate(drawn, 1)}
