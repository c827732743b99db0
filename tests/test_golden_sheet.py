from __future__ import annotations

import pytest

from cropspark.operators.blocks import parse_reports
from cropspark.operators.vocab import Lookups
from tests.sheets import GOLDEN, GOLDEN_RECORDS, rows_df, sheet_rows


def _records(spark, vocab, block_rows):
    rows = rows_df(spark, sheet_rows("2025/a.xlsx", GOLDEN, width=6))
    out = parse_reports(rows, Lookups(*vocab), block_rows=block_rows).orderBy("row_idx").collect()
    return out


@pytest.mark.parametrize("block_rows", [1 << 15, 4, 1])
def test_golden_sheet_records(spark, vocab, block_rows):
    out = _records(spark, vocab, block_rows)
    got = [
        (
            r.row_idx,
            r.report_date,
            r.crop,
            r.activity,
            r.state,
            r.state_code,
            r.progress_pct,
            r.prev_week_pct,
            r.prev_year_pct,
            r.five_year_avg_pct,
        )
        for r in out
    ]
    assert got == GOLDEN_RECORDS
    for r in out:
        assert r.crop_season == "2024/25"
        assert r.source_file == "a.xlsx"
        assert r.week_end == r.report_date
        assert (r.report_date - r.week_start).days == 6
        assert r.is_total == (r.row_idx == 10)


def test_empty_input_gives_typed_empty_dataset_and_writes_nothing(spark, vocab, tmp_path):
    from cropspark.functions.cells import ROWS_SCHEMA
    from cropspark.operators.blocks import RECORD_COLUMNS
    from cropspark.plans.jobs import publish

    empty = spark.createDataFrame([], ROWS_SCHEMA)
    records = parse_reports(empty, Lookups(*vocab))
    assert records.count() == 0
    out = publish(records, str(tmp_path / "out"))
    assert out.dataset.count() == 0 and out.dataset.columns == RECORD_COLUMNS
    assert out.parquet_path is None and out.csv_path is None
    assert not (tmp_path / "out").exists()
