"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement sits in its own ``.sql`` file beside this module, named for what
it computes; tables are visible under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"

# Registered query name -> file of the SQL that states its result.
SQL_FILES = {
    "value_counts": "grade_value_counts.sql",
    "top_with_other": "grade_top_with_other.sql",
    "top_grades_by_class": "grades_top_by_class.sql",
    "top_k_values": "class_code_top_k.sql",
    "drop_blank": "grade_drop_blank.sql",
    "row_count": "table_row_counts.sql",
    "numeric_histogram": "first_score_histogram.sql",
    "numeric_bin_fill": "hw_1_remark_bin_fill.sql",
    "date_bin_fill": "term_start_bin_fill.sql",
    "timestamp_day_histogram": "arrival_day_histogram.sql",
    "date_histogram_by_site": "read_on_histogram_by_site.sql",
    "exact_duplicate_rows": "gradebook_duplicate_rows.sql",
    "page_rows": "gradebook_page.sql",
    "min_max": "gradebook_min_max.sql",
    "distinct_count": "gradebook_distinct_counts.sql",
    "arrival_lag_histogram": "arrival_lag_histogram.sql",
}


def load_sql(file_name: str) -> str:
    return (_HERE / file_name).read_text()


def reference_sql() -> dict[str, str]:
    return {name: load_sql(f) for name, f in SQL_FILES.items()}
