"""Minimal unique column sets against DuckDB counting every single column and pair."""

from __future__ import annotations

from itertools import combinations

import duckdb
import pytest

from tableprofile.operators.uniqueness import minimal_unique_column_sets


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_unique_sets_brute_force(spark, data_dir, dataset):
    path = data_dir / dataset / "gradebook.parquet"
    g = spark.read.parquet(str(path))
    got = sorted((tuple(r["columns"]), r["size"]) for r in minimal_unique_column_sets(g).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT DISTINCT * FROM read_parquet('{path}')")
    rows = con.execute("SELECT count(*) FROM t").fetchone()[0]
    cols = g.columns

    def distinct(*names):
        tup = ", ".join(f'"{n}"' for n in names)
        return con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {tup} FROM t)").fetchone()[0]

    singles = [c for c in cols if distinct(c) == rows]
    pairs = [(a, b) for a, b in combinations(cols, 2)
             if a not in singles and b not in singles and distinct(a, b) == rows]
    want = sorted([((c,), 1) for c in singles] + [((a, b), 2) for a, b in pairs])
    assert got == want
