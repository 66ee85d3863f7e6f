"""Cleaned tables and drift between periods against plain Python; the rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tableprofile.plans.cleaning import clean_and_profile, clean_table
from tableprofile.plans.drift import distribution_drift
from tableprofile.plans.profile import column_distribution, profile_table

NAN = float("nan")


def cleaned(rows: list[tuple], texts: list[int]) -> tuple[list[tuple], list[int]]:
    """Clean rows and the number of changed ones for each column, step by step."""
    kept = list({repr(r): r for r in rows}.values())
    out = [list(r) for r in kept]
    for i in texts:
        for r in out:
            r[i] = (r[i] or "").strip(" ") or None
        uses = Counter(r[i] for r in out if r[i])
        best = {}
        for v in sorted(uses, key=lambda v: (-uses[v], v.encode())):
            best.setdefault(v.lower(), v)
        for r in out:
            r[i] = best[r[i].lower()] if r[i] else None
    changed = [sum(repr(a[i]) != repr(b[i]) for a, b in zip(kept, out, strict=True)) for i in range(len(rows[0]))]
    return [tuple(r) for r in out], changed


def test_clean_table(spark, tmp_path):
    draw = random.Random(8)
    names = ["a", "A", "A ", " a", "É", "é", "\ta", "", "  ", None, "ß", "b`c", "B`C"]
    rows = [(i, draw.choice(names), draw.choice([1.5, NAN, None]), draw.choice(names)) for i in range(200)]
    rows += rows[:30]
    df = spark.createDataFrame(rows, "id int, `odd.name` string, x double, value string").repartition(5)
    expected, changed = cleaned(rows, [1, 3])
    clean, _ = clean_table(df, str(tmp_path / "one"))
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, expected))
    profile = clean_and_profile(df, str(tmp_path / "two")).orderBy("column_pos").collect()
    assert [r.changed_rows for r in profile] == changed
    assert [tuple(r)[:-1] for r in profile] == [tuple(r) for r in profile_table(clean).orderBy("column_pos").collect()]
    again, nothing = clean_table(clean, str(tmp_path / "three"))
    assert nothing.count() == 0 and again.exceptAll(clean).count() == clean.exceptAll(again).count() == 0


@pytest.mark.parametrize("kind", ["string", "double"])
def test_clean_table_without_rows_or_texts(spark, tmp_path, kind):
    clean, changed = clean_table(spark.createDataFrame([], f"a {kind}"), str(tmp_path / "t"))
    assert (clean.count(), changed.count()) == (0, 0)


def test_drift(spark):
    draw = random.Random(9)
    months = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 5, 1), date(2025, 6, 1)]
    rows = [(i, draw.choice(months), draw.choice([NAN, None, float("inf"), *range(0, 100, 7)]),
             draw.choice(["u", "v", "w", "x", " ", None, "Other"]), draw.choice([True, None])) for i in range(300)]
    rows += [(300, None, 5.0, "u", True)]
    rows = [r if r[1] != months[2] else (*r[:2], None, *r[3:]) for r in rows]  # one month without numbers
    df = spark.createDataFrame([(a, b, None if c is None else float(c), d, e) for a, b, c, d, e in rows],
                               "id int, month date, x double, word string, flag boolean")
    buckets = {}
    for r in column_distribution(df).collect():
        buckets.setdefault(r.column_name, []).append(r)

    def bucket(column, v):
        if column == "x":
            return None if v is None or not math.isfinite(v) else max(r.bucket_pos for r in buckets["x"] if float(r.label) <= v)
        if column == "word":
            return v if v in {r.label for r in buckets["word"] if not r.is_other} else "the rest"
        return str(v)

    expected = {}
    for i, column in ((2, "x"), (3, "word"), (4, "flag")):
        before = None
        for month in months:
            n = Counter(b for r in rows if r[1] == month and (b := bucket(column, r[i])) is not None)
            if n:
                share = {b: k / n.total() for b, k in n.items()}
                drift = before and sum(abs(share.get(b, 0) - before.get(b, 0)) for b in share | before) / 2
                expected[month, column] = (n.total(), drift)
                before = share
    found = {(r.period, r.column_name): (r.n, r.drift) for r in distribution_drift(df, F.col("month"), ["id", "x", "word", "flag"]).collect()}
    assert found.keys() == expected.keys() and (months[2], "x") not in found
    for key, (n, drift) in expected.items():
        assert found[key] == (n, None if drift is None else pytest.approx(drift)), key
