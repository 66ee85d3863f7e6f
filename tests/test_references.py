"""Columns that can refer to keys, against sets of values in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from tableprofile.jobs.tables import ORDER_TABLES, read_table, table_key_references
from tableprofile.plans.references import key_references


def by_sets(tables) -> set[tuple]:
    """The same answer from the set of values of every column."""
    columns = {}
    for name, df in tables.items():
        kinds = dict(df.dtypes)
        rows = df.collect()
        for i, c in enumerate(df.columns):
            if kinds[c] in ("smallint", "int", "bigint", "string"):
                columns[name, c] = [r[i] for r in rows]
    keys = {c: set(v) for c, v in columns.items() if v and None not in v and len(set(v)) == len(v)}
    found = set()
    for c, values in columns.items():
        own = {v for v in values if v is not None}
        fits = [(k, len(v)) for k, v in keys.items() if own and k[0] != c[0] and own <= v]
        sizes = Counter(n for _, n in fits)
        for k, n in fits:
            found.add((*c, *k, len(own), n, 1 + sum(m for size, m in sizes.items() if size < n)))
    return found


def test_small_tables(spark):
    long = "x" * 200
    tables = {
        "a": spark.createDataFrame([(1, "k", None), (2, "K", None), (3, long, None)], "id int, code string, none string"),
        "b": spark.createDataFrame([(1, "k", "1"), (1, None, "2"), (None, long, "3")], "a_id bigint, code string, digits string"),
        "c": spark.createDataFrame([(i, str(i)) for i in range(1, 6)], "id smallint, `odd name` string"),
        "empty": spark.createDataFrame([], "id int, code string"),
    }
    found = {tuple(r) for r in key_references(tables).collect()}
    assert found == by_sets(tables)
    assert ("b", "a_id", "a", "id", 1, 3, 1) in found and ("b", "a_id", "c", "id", 1, 5, 2) in found
    assert ("b", "code", "a", "code", 2, 3, 1) in found and not any(r[0] == "empty" or r[2] == "empty" for r in found)


def test_no_column_fits(spark):
    with pytest.raises(ValueError):
        key_references({"a": spark.createDataFrame([(1.5,)], "x double")})


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_order_tables(spark, data_dir, dataset):
    folder = str(data_dir / dataset)
    found = {tuple(r) for r in table_key_references(spark, folder).collect()}
    assert found == by_sets({t: read_table(spark, folder, t) for t in ORDER_TABLES})
