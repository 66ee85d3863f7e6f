"""Pages of a table stored in order."""

from __future__ import annotations

import pytest

from tableprofile.jobs.tables import gradebook_page
from tableprofile.plans.pages import list_pages, read_page, store_sorted


def _check(spark, df, key, root, size):
    store_sorted(df, key, root, 5)
    keys = sorted((r[0] for r in df.select(f"`{key}`").collect()), key=lambda k: (k is not None, k))
    pages = {r.page: r for r in list_pages(spark, root, key, size).collect()}
    assert sorted(pages) == list(range(-(-len(keys) // size)))
    for p, r in pages.items():
        own = keys[p * size:(p + 1) * size]
        assert (r.row_count, r.first_key, r.last_key) == (len(own), own[0], own[-1])
        assert r.earlier_copies == keys[:p * size].count(own[0])
    for p in {0, len(pages) // 2, len(pages) - 1} & pages.keys():
        rows = read_page(spark, root, p, size).collect()
        assert [r[key] for r in rows] == keys[p * size:(p + 1) * size]
        assert [r.row_pos for r in rows] == list(range(p * size + 1, p * size + 1 + len(rows)))
    assert read_page(spark, root, len(pages), size).count() == 0


@pytest.mark.parametrize("keys", [[], [3], [None, 5, None, 1, *[7] * 25, 9, *range(30), 7]])
def test_small_tables(spark, tmp_path, keys):
    df = spark.createDataFrame([(k, str(k)) for k in keys], "`a.key` long, text string").repartition(3)
    _check(spark, df, "a.key", str(tmp_path / "t"), 10)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_gradebook(spark, data_dir, tmp_path, dataset):
    folder, root = str(data_dir / dataset), str(tmp_path / "t")
    _check(spark, spark.read.parquet(f"{folder}/gradebook.parquet"), "entry_id", root, 100)
    assert sorted(map(str, read_page(spark, root, 2).collect())) == sorted(map(str, gradebook_page(spark, folder).collect()))


def test_a_page_reads_only_its_files(spark, tmp_path):
    root = str(tmp_path / "t")
    store_sorted(spark.range(1000).withColumnRenamed("id", "k"), "k", root, 10)
    assert len(read_page(spark, root, 42, 10).inputFiles()) <= 2 < len(spark.read.parquet(f"{root}/rows").inputFiles())
