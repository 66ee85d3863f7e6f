"""Budgets over random trees, and documents whose columns are called like an operator's results."""

from __future__ import annotations

import random

import pytest

from tableprofile.llm.debruijn import cut_repeated_spans
from tableprofile.llm.licenses import find_licenses
from tableprofile.llm.mixture import share_budget
from tableprofile.llm.suffix_dedup import cut_repeats

TREE = ["domain", "language", "origin"]


def _shared(leaves: dict[tuple, int], weights: dict, budget: float, depth: int = 0) -> dict[tuple, float]:
    """The budget of each leaf: what a branch can't use is offered to its siblings until none can take more."""
    if depth == len(TREE):
        return {next(iter(leaves)): budget}
    kids: dict = {}
    for path, tokens in leaves.items():
        kids.setdefault(path[depth], {})[path] = tokens

    def weight(level, name):
        return weights[level].get(name, 1)

    def room(below):
        return sum(2 * t for path, t in below.items() if all(weight(TREE[d], path[d]) > 0 for d in range(depth, len(TREE))))

    given, open_kids, left = {k: 0.0 for k in kids}, {k for k in kids if room(kids[k])}, budget
    while open_kids:
        unit = left / sum(weight(TREE[depth], k) for k in open_kids)
        full = {k for k in open_kids if room(kids[k]) <= unit * weight(TREE[depth], k)}
        for k in full or open_kids:
            given[k] = room(kids[k]) if full else unit * weight(TREE[depth], k)
        if not full:
            break
        left -= sum(given[k] for k in full)
        open_kids -= full
    return {p: b for k in kids for p, b in _shared(kids[k], weights, given[k], depth + 1).items()}


@pytest.mark.parametrize("seed", range(6))
def test_budgets_of_random_trees(spark, seed):
    draw = random.Random(seed)
    leaves = {(draw.choice("abc"), draw.choice("xyz"), f"s{i}"): draw.choice([0, 5, 40, 300, 2000]) for i in range(25)}
    weights = {"domain": {"a": draw.choice([0, 2]), "b": 3}, "language": {"x": 0, "y": 5},
               "origin": {f"s{i}": draw.choice([0, 1, 4]) for i in range(12)}}
    budget = draw.choice([50, 3000, 20_000])
    rows = spark.createDataFrame([(*k, t) for k, t in leaves.items()], "domain string, language string, origin string, tokens long")
    found = {tuple(r)[:3]: r.budget for r in share_budget(rows, TREE, budget, weights, 2).collect()}
    assert found == pytest.approx(_shared(leaves, weights, budget))


def test_columns_named_like_results(spark):
    rows = [(i, text, "own", 7) for i, text in enumerate([None, "", "mit license", "mit license", "one two three " * 60])]
    for operate, names in ((find_licenses, ["score", "n_words"]), (cut_repeats, ["kept", "n_bytes"]),
                           (cut_repeated_spans, ["kept", "n_words"])):
        docs = spark.createDataFrame(rows, f"doc_id long, text string, {names[0]} string, {names[1]} long")
        found = operate(docs)
        assert len(found.columns) == len(set(found.columns)) and found.count() == len(rows)
        assert "own" not in {str(r[0]) for r in found.select(names[0]).collect()}
        assert operate(docs.limit(0)).count() == 0
