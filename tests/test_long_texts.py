"""Long texts are counted by digest and shown whole, as a count of the texts themselves gives."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tableprofile.plans import profile
from tableprofile.plans.profile import column_summary, constant_and_unique, profile_table

SAME_START = "the same beginning " * 20


def _rows():
    """Made-up texts: repeats, ties that differ late, blank starts, empty and null ones."""
    often = [SAME_START + "b"] * 4 + [SAME_START + "a"] * 4 + ["x" * 300] * 4 + ["x" * 299 + "w"] * 4
    return [*often, *[SAME_START + f"{i:03d}" for i in range(40)], " " * 400, " " * 300 + "late", "", None, None,
            *["short"] * 2, "é" * 200]


def _top(texts, k=3):
    counts = Counter(t for t in texts if t is not None and t.strip(" "))
    return sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:k]


def test_profile_of_long_texts_equals_a_count_of_the_texts(spark):
    texts = _rows()
    rows = [(i % 2, t, [t], "one " * 100, bytearray(b"\xff" * 300)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "g int, text string, list array<string>, same string, raw binary").repartition(3)
    got = {r.column_name: r for r in profile_table(table).collect()}
    assert got["text"].distinct_count == got["list"].distinct_count == len(set(texts))
    shown = [(b.label, b.n) for b in got["text"].graph_data]
    assert shown == [*_top(texts), ("Other", len(texts) - sum(n for _, n in _top(texts)))]
    assert [(b.label, b.n) for b in got["same"].graph_data] == [("one " * 100, len(texts))]
    grouped = {(r.g, r.column_name): r for r in profile_table(table, group_cols=["g"]).collect()}
    for g in (0, 1):
        part = texts[g::2]
        assert grouped[g, "text"].distinct_count == len(set(part))
        assert [(b.label, b.n) for b in grouped[g, "text"].graph_data][:-1] == _top(part)
    constant = {r.column_name: r for r in constant_and_unique(table).collect()}
    assert (constant["same"].label, constant["same"].n) == ("one " * 100, len(texts))


def test_few_long_values_are_listed_in_order(spark):
    table = spark.createDataFrame([(SAME_START + t,) for t in "caabbb"], "text string")
    assert [(b.label[-1], b.n) for b in profile_table(table).first().graph_data] == [("a", 2), ("b", 3), ("c", 1)]


def test_more_texts_than_a_broadcast_takes_are_joined(spark, monkeypatch):
    monkeypatch.setattr("tableprofile.operators.cells.FEW_TEXTS", 0)
    texts = _rows()
    got = profile_table(spark.createDataFrame([(t,) for t in texts], "text string")).first()
    assert [(b.label, b.n) for b in got.graph_data][:-1] == _top(texts)


def test_a_summary_shuffles_no_long_text(spark):
    table = spark.range(200).select(F.concat(F.lit("x" * 5000), F.col("id").cast("string")).alias("text"))
    counted = []
    original = profile.frequency_table
    profile.frequency_table = lambda cells, keys=(): counted.append(cells) or original(cells, keys)
    try:
        assert column_summary(table).first().graph_type == profile.ALL_UNIQUE
    finally:
        profile.frequency_table = original
    longest = counted[0].select(F.max(F.length("text") + F.length("key"))).first()[0]
    assert longest < 200
