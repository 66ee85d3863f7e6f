"""Plan checks: no Python in the executed plans, and one scan whatever the width."""

from __future__ import annotations

import pytest

from tableprofile.jobs import tables
from tableprofile.operators.cells import frequency_table, to_cells

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    tables.gradebook_profile, tables.readings_column_distribution, tables.gradebook_profile_by_class,
    tables.grade_value_counts, tables.grade_top_with_other, tables.first_score_histogram,
    tables.read_on_histogram_by_site, tables.gradebook_duplicate_rows, tables.gradebook_null_blank_rates,
    tables.gradebook_approx_distinct, tables.gradebook_preview,
    
])
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_one_scan_whatever_the_width(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    for cols in (["grade"], ["grade", "section", "hw_1"], g.columns):
        text = plan_text(frequency_table(to_cells(g.select(*cols))))
        assert text.count("FileScan parquet") == 1
        assert "struct<" in text and all(c in text for c in cols)


def test_one_column_scan_reads_one_column(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gradebook.parquet")
    text = plan_text(frequency_table(to_cells(g, ["grade"])))
    assert "ReadSchema: struct<grade:string>" in text
