"""Each job with a ``<NAME>_SQL`` reference beside it returns the same rows as that SQL
(DuckDB over the same Parquet tables)."""

from __future__ import annotations


import pytest

from cropspark.plans import downloads, history, landing, sheets
from tests.compare import compare, duck

SHARED = {"PUBLISHED_SQL", "_PRIOR_SQL", "_LATEST_SQL", "_WORKBOOKS_SQL", "_IS_WORKBOOK_SQL"}


def _pairs():
    out = []
    for module in (history, sheets, landing, downloads):
        for attr in dir(module):
            if attr.endswith("_SQL") and attr not in SHARED:
                name = attr[: -len("_SQL")].lower()
                out.append(pytest.param(module, name, attr, id=name))
    return out


@pytest.mark.parametrize("module,name,attr", _pairs())
def test_job_matches_reference_sql(spark, small_dir, module, name, attr):
    df = getattr(module, name)(spark, small_dir)
    problems = compare(df, duck(small_dir), getattr(module, attr), ordered=name == "sort_dataset")
    assert not problems, problems
