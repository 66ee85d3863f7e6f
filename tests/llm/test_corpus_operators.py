"""Corpus operators against brute force on small tables; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableprofile.llm.components import components
from tableprofile.llm.debruijn import cut_repeated_spans
from tableprofile.llm.decontamination import find_leaks
from tableprofile.llm.exact_dedup import block_names, drop_duplicates, mark_duplicates
from tableprofile.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tableprofile.llm.licenses import find_licenses
from tableprofile.llm.mixture import mix
from tableprofile.llm.quality import FEATURES, score_quality, train_quality
from tableprofile.llm.suffix_dedup import cut_repeats
from tableprofile.llm.toxicity import fit_toxicity, folded
from tableprofile.llm.url_filter import judge_urls

KIND = "doc_id long, text string, key string, name int, row string"


def _prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, a shared passage, repeats within a text, and odd rows."""
    base, passage = _prose(120, 1), _prose(60, 2)
    near = base.split()
    near[60] = "changed"
    return [(1, base), (2, base), (3, base.upper()), (4, " ".join(near)), (5, _prose(30, 3) + " " + passage),
            (6, passage + " " + _prose(40, 4)), (7, _prose(50, 5)), (8, "la " * 300), (9, "é" * 500), (10, ""),
            (11, None), (12, "  \n"), (None, _prose(45, 6)), (7, _prose(50, 5)), (14, "one two three"),
            (15, _prose(5000, 7))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns named like the operators' working columns."""
    return spark.createDataFrame([(i, t, "k", 1, None) for i, t in texts], KIND)


def _covered(sequences: list, size: int) -> list[list[bool]]:
    seen = Counter(tuple(s[i:i + size]) for s in sequences for i in range(len(s) - size + 1))
    marks = [[False] * len(s) for s in sequences]
    for s, mark in zip(sequences, marks, strict=True):
        for i in range(len(s) - size + 1):
            if seen[tuple(s[i:i + size])] > 1:
                mark[i:i + size] = [True] * size
    return marks


def test_repeated_byte_strings(documents, texts):
    data = [(t or "").encode() for _, t in texts]
    want = sorted((str(i), len(b), sum(m), bytes(x for x, gone in zip(b, m, strict=True) if not gone))
                  for (i, _), b, m in zip(texts, data, _covered(data, 200), strict=True))
    got = cut_repeats(documents, 200).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want


def test_repeated_word_spans(documents, texts):
    data = [(t or "").encode().split() for _, t in texts]
    want = sorted((str(i), len(w), sum(m), b" ".join(x for x, gone in zip(w, m, strict=True) if not gone).decode())
                  for (i, _), w, m in zip(texts, data, _covered(data, 35), strict=True))
    got = cut_repeated_spans(documents, 35).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == want


def test_exact_duplicates(spark, documents, texts):
    low = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups: dict[str, list] = {}
    for i, t in texts:
        groups.setdefault(low(t), []).append(i)
    got = mark_duplicates(documents).collect()
    want = sorted((str(i), str(max((x for x in g if x is not None), default=None)), len(g),
                   hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    kept = drop_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert mark_duplicates(documents.limit(0)).count() == 0
    # Blocks of four characters need several rounds of pairing.
    rows = spark.createDataFrame([(0, "abcdefghijklm"), (1, "abcdefghijklm"), (2, "abcdefghijklx"), (3, "abcd")],
                                 "row long, text string")
    names = {r["row"]: (r["blocks"], r["name"]) for r in block_names(rows, 4).collect()}
    assert names[0] == names[1] and len(set(names.values())) == 3


def test_near_duplicates(documents):
    got = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert {got[i].class_id for i in (1, 2, 3, 4)} == {1}
    # 116 runs of five words, five of them changed: 111 / 121 are shared.
    assert got[4].copy_id == 4 and got[4].n_links == 2 and got[1].n_links == 2
    assert got[5].class_id == 5 and got[6].n_links == 0 and got[10].n_links == 0
    assert drop_near_duplicates(documents).filter("doc_id in (1, 2, 3, 4)").count() == 1
    assert near_duplicates(documents.limit(0)).count() == 0


def test_unlike_texts_with_null_or_equal_ids_all_stay(spark):
    near = _prose(100, 30)
    rows = [(None, _prose(40, 31)), (None, _prose(40, 32)), (None, _prose(40, 33)), (5, _prose(40, 34)),
            (5, _prose(40, 35)), (None, f"{near} one"), (None, f"{near} two"), (5, f"{near} three")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} >= set(rows[:5])
    assert len(kept) == 6


def test_large_groups_of_near_copies_lose_no_link(spark):
    words = _prose(100, 11).split()
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(60)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), slice_size=7).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}


def test_benchmark_leaks(spark, documents):
    item, other = _prose(30, 20), _prose(30, 21)
    edited = item.split()
    edited[12] = "x" + edited[12][1:]
    rows = [(100, f"{_prose(50, 22)} {item.upper()}, {_prose(9, 23)}"), (101, " ".join(edited)), (102, _prose(500, 24))]
    known = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in find_leaks(docs, known).collect() if r.leaks}
    assert got == {100: [(1, 0)], 101: [(1, 1)]}
    blocks = find_leaks(docs, known, block_bytes=50)
    assert {r.doc_id for r in blocks.filter(F.size("leaks") > 0).collect()} == {100, 101}


def test_short_benchmark_items_are_found_between_word_borders(spark):
    known = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "7 x 8"), (3, "?!"), (4, _prose(30, 20))],
                                  "item_id long, text string")
    rows = [(1, "Q: who wrote Emma"), (2, "who wrote emmas"), (3, "is 7 x 8 56? 7 x 8"), (4, "17 x 8"), (5, "?!"),
            (6, f"7 x 8 {_prose(30, 20)}"), (7, None)]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {r.doc_id: sorted((x.item_id, x.edits, x.end) for x in r.leaks) for r in got if r.leaks} == {
        1: [(1, 0, 16)], 3: [(2, 0, 8)], 6: [(2, 0, 5), (4, 0, 6 + len(_prose(30, 20)))]}


def test_mixture_gives_shortages_to_siblings_first(spark):
    rows = [(i, "w " * 10, s) for i, s in enumerate(["a1"] * 2 + ["a2"] * 50 + ["b1"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tree = {"domain": F.substring(docs.source, 1, 1), "origin": docs.source}
    got = mix(docs, tree, 405, {"domain": {"a": 2, "b": 1}}, epochs=1)
    taken = {r.origin: r.n for r in got.groupBy("origin").agg(F.sum("tokens_taken").alias("n")).collect()}
    assert taken == {"a1": 20, "a2": 250, "b1": 135}
    again = mix(docs, tree, 405, {"domain": {"a": 2, "b": 1}}, epochs=1)
    assert sorted(r.doc.doc_id for r in got.filter("tokens_taken > 0").collect()) == sorted(
        r.doc.doc_id for r in again.filter("tokens_taken > 0").collect())
    assert mix(docs.limit(0), tree, 0.5).count() == 0


def test_licenses(spark):
    rows = [(1, "GNU General-Public License, gnu general public license"), (2, "the MIT, License"), (3, None),
            (4, "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"),
            (5, "general public license"), (6, "é mit license")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 0, 4, "gpl")
    assert (got[2].first_word, got[2].labels, got[3].n_words, got[3].first_word) == (1, "mit", 0, None)
    assert got[4].n_base == 0 and got[4].labels == "mit" and 0.8 <= got[4].score < 1
    assert got[5].labels == "" and got[5].score == 0 and got[6].first_word == 1


def test_short_names_of_restricted_licenses(spark):
    rows = [(1, "Licensed under CC BY-NC-SA 4.0"), (2, "CC BY-NC 4.0"), (3, "text: cc-by-sa"), (4, "CC BY 4.0")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {1: "cc-by,cc-by-nc", 2: "cc-by,cc-by-nc", 3: "cc-by,cc-by-sa", 4: "cc-by"}


def test_url_rules_reach_aliases(spark):
    link = '<link rel="canonical" href="http://bad.net/es/1">'
    rows = [(1, "http://bad.net/es/1", None), (2, "http://mirror.org/x", link), (3, "HTTP://WWW.Example.com/en/2", ""),
            (4, "nothing", None), (5, None, None), (6, "https://m.mirror.org/x.html?a=1", None), (7, "http://a.org", "")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].verdict for i in range(1, 8)] == ["block", "block", "allow", "allow", "allow", "block", "allow"]
    assert got[3].rule == "www.example.com/en/" and got[2].rule is None and (got[4].host, got[5].path) == ("", "")


def test_relative_links_join_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [("http://bad.net/es/1", ""), ("http://bad.net/a", link.format("/es/1")),
            ("http://mirror.org/x", link.format("//bad.net/es/1")), ("http://bad.net/b/c/d", link.format("../.././es/1?q=http://a.org")),
            ("http://bad.net", '<meta http-equiv="refresh" content="0; url=es/1">'), ("http://bad.net/e", link.format("?page=2")),
            ("http://good.org/y", link.format("/es/1")), ("http://good.org/z", link.format("mailto:a"))]
    got = judge_urls(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.url for r in got if r.verdict == "block"} == {url for url, _ in rows[:5]}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and roots[100] == roots[101] != roots[0]


def test_toxicity_sees_through_disguises(spark):
    assert folded("You 1d10t!") == " you idiot "
    rows = [(f"{_prose(20, i)} you idiot {_prose(5, i + 500)}", True) for i in range(30)]
    rows += [(_prose(25, i + 1000), False) for i in range(90)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic boolean"))
    assert model.score(f"{_prose(20, 9)} IDI0T") > 0.5 > model.score(_prose(20, 9))
    assert model.score("put it in the trash can " + _prose(20, 8)) == pytest.approx(model.score(_prose(26, 8)), abs=0.05)


def test_quality_from_positives_and_unlabelled(spark):
    good = [(i, _prose(80, i)) for i in range(200)]
    junk = [(1000 + i, " ".join(f"{w}$$$" for w in _prose(80, i + 300).split())) for i in range(100)]
    docs = spark.createDataFrame(good + junk + [(5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(1000 + i, 0) for i in range(50)],
                                   "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels, F.lit(True))).collect()}
    right = sum(scored[i] >= 0.3 for i in range(100, 200)) + sum(scored[1000 + i] < 0.3 for i in range(50, 100))
    assert right >= 140 and 0 <= scored[5000] <= 1 and FEATURES > 0


def test_quality_when_every_document_has_a_label(spark):
    good = [(i, _prose(80, i)) for i in range(100)]
    junk = [(1000 + i, " ".join(f"{w}$$$" for w in _prose(80, i + 300).split())) for i in range(100)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    scored = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels, F.lit(True))).collect()}
    assert sum((scored[i] >= 0.5) == (i < 1000) for i in scored) >= 190


@pytest.mark.parametrize("junk", [30, 150])
def test_quality_without_negative_labels(spark, junk):
    rows = [(i, _prose(80, i)) for i in range(300)]
    rows += [(1000 + i, " ".join(f"{w}$$$" for w in _prose(80, i + 300).split())) for i in range(junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_quality(docs, docs.filter("doc_id < 200").select("doc_id", F.lit(1).alias("quality")), F.lit(True))
    assert model.prior == pytest.approx(300 / len(rows), abs=0.08)
    scored = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert sum((scored[i] >= 0.3) == (i < 1000) for i in scored) >= 0.95 * len(rows)
    assert score_quality(docs.limit(0), train_quality(docs.limit(0), docs.limit(0).selectExpr("doc_id", "1 as quality"), F.lit(True))).count() == 0
