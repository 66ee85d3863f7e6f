"""Every stage of the corpus pipeline over small documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

KIND = "doc_id long, text string, lang string, source string, n_tokens string, score string, leaks string, epochs int"
ITEM = "Which of these rivers crosses the old town before it reaches the northern harbour and the sea?"


def _prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    known = ["river", "morning", "garden", "letter", "the", "of", "quiet", "under", "window", "carried", "small", "and"]
    return " ".join(draw.choice(known) + ("." if i % 9 == 8 else "") for i in range(words)).capitalize() + "."


def _rows() -> list[tuple]:
    texts = {i: _prose(i) for i in range(40)}
    texts |= {40: None, 41: "", 42: _prose(1), 43: _prose(1).upper(), 44: _prose(2, 79) + " changed",
              45: f"{_prose(7)} {ITEM} {_prose(8)}", 46: "#$% 0101 {{}} ;; " * 60, 47: "long words follow " * 20_000}
    rows = [(i, t, [None, "en", "de"][i % 3], f"src{i % 12}", "own", "own", None, i) for i, t in texts.items()]
    return rows + [rows[3], rows[3], (None, _prose(99), None, None, "own", "own", None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, int(i != 46), 0) for i in range(48)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(_rows(), KIND).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.mark.parametrize("name, stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_stage(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {tuple(r) for r in docs.collect()}
    found = stage(spark, docs, folder)
    rows = [tuple(r)[:len(docs.columns)] for r in found.collect()]
    assert found.columns[:len(docs.columns)] == docs.columns and len(set(found.columns)) == len(found.columns)
    assert rows and set(rows) <= given
    ids = [r[0] for r in rows]
    if stage is pipeline.keep_one_copy:
        assert sorted(i for i in ids if i in (1, 40, 41, 42, 43, 3)) == [3, 41, 43]
    if stage is pipeline.keep_one_version:
        assert {1, 2, None} <= set(ids) and not {42, 44} & set(ids)
    if stage is pipeline.keep_unleaked:
        assert len(rows) == docs.count() - 1 and 45 not in ids
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    kept = pipeline.run(spark, folder)
    assert {"mix_n_tokens", "mix_epochs", "tokens_taken"} <= set(kept.columns)
    assert kept.filter("n_tokens != 'own' or tokens_taken <= 0").count() == 0
    assert not {42, 44, 45} & {r.doc_id for r in kept.collect()}
