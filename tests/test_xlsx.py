from __future__ import annotations

import datetime as dt

from cropspark.operators.blocks import parse_reports
from cropspark.operators.vocab import Lookups
from cropspark.sources.xlsx import decode, decode_workbooks, is_date_format, workbook_rows
from tests.sheets import GOLDEN, GOLDEN_RECORDS
from tests.xlsx_writer import workbook_bytes

D = dt.date


def test_cell_types_dimension_and_width():
    grid = [["Soja - Safra 2024/25"], [None, "Estado", 0.5, True, D(2025, 1, 5)]]
    rows = list(decode("a.xlsx", workbook_bytes([grid])))
    assert [r[1] for r in rows] == [1, 2]
    # the declared last column is E (5 columns)
    assert rows[1][2] == 5
    assert rows[1][3] == [
        (None, None, None),
        ("Estado", None, None),
        (None, 0.5, None),
        (None, 1.0, None),
        (None, None, D(2025, 1, 5)),
    ]
    assert all(r[4] is None for r in rows)


def test_active_sheet_1904_inline_and_narrow_sheet():
    first = [["ignored"]]
    second = [[None, "x", D(2024, 2, 29)], [None, None, None]]
    data = workbook_bytes([first, second], active=1, date1904=True, inline=True)
    rows = list(decode("b.xlsx", data))
    assert len(rows) == 2
    # declared width 3 is under 4, so the row is read 10 columns wide
    assert rows[0][2] == 10 and len(rows[0][3]) == 10
    assert rows[0][3][1] == ("x", None, None)
    assert rows[0][3][2] == (None, None, D(2024, 2, 29))


def test_no_dimension_reads_rows_present():
    data = workbook_bytes([[["a"], [], [None, "b"]]], dimension=False)
    rows = list(decode("c.xlsx", data))
    assert [r[1] for r in rows] == [1, 2, 3]
    assert rows[2][3][1] == ("b", None, None)
    assert rows[1][3] == [(None, None, None)] * 10


def test_unreadable_files_give_one_error_row():
    # made-up corrupt content: random-looking bytes and a truncated workbook
    bad = list(decode("bad.xlsx", b"\x00\x01not a zip at all"))
    assert len(bad) == 1 and bad[0][1] is None and bad[0][4]
    good = workbook_bytes([[["a"]]])
    cut = list(decode("cut.xlsx", good[: len(good) // 2]))
    assert len(cut) == 1 and cut[0][4]


def test_date_format_detection():
    assert is_date_format("dd/mm/yyyy")
    assert is_date_format("[$-416]d-mmm-yy")
    assert is_date_format("h:mm")
    assert is_date_format("[h]:mm:ss")
    assert not is_date_format("0.0%")
    assert not is_date_format("General")
    assert not is_date_format('"dias" 0')


def test_golden_workbook_bytes_parse_like_rows(spark, vocab):
    data = workbook_bytes([GOLDEN])
    files = spark.createDataFrame(
        [("2025/a.xlsx", bytearray(data)), ("2025/broken.xlsx", bytearray(b"junk"))],
        "path string, content binary",
    )
    decoded = decode_workbooks(files)
    errors = decoded.filter("error is not null").select("path").collect()
    assert [r.path for r in errors] == ["2025/broken.xlsx"]
    out = parse_reports(workbook_rows(decoded), Lookups(*vocab)).orderBy("row_idx").collect()
    got = [
        (r.row_idx, r.report_date, r.crop, r.activity, r.state, r.state_code, r.progress_pct,
         r.prev_week_pct, r.prev_year_pct, r.five_year_avg_pct)
        for r in out
    ]
    assert got == GOLDEN_RECORDS


def test_backfill_year_order_decides_duplicates(spark, vocab, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from cropspark.plans.landing import backfill_dataset

    def sheet(value):
        grid = [row[:] for row in GOLDEN[:10]]
        grid[6] = [None, "Mato Grosso", 0.9, 0.95, value, 0.98]
        return workbook_bytes([grid])

    ts = dt.datetime(2025, 1, 1)
    files = [("2024/late.xlsx", sheet(0.4)), ("2025/early.xlsx", sheet(0.7))]
    pq.write_table(
        pa.table(
            {
                "path": [p for p, _ in files],
                "modified_at": [ts] * 2,
                "length": [len(c) for _, c in files],
                "content": [c for _, c in files],
            }
        ),
        tmp_path / "landing_files.parquet",
    )
    for name, df in zip(("crop_names", "state_names"), vocab):
        df.toPandas().to_parquet(tmp_path / f"{name}.parquet")
    out = backfill_dataset(spark, str(tmp_path), years=[2025, 2024])
    mt = [r for r in out.collect() if r.state_code == "MT"]
    assert len(mt) == 1 and mt[0].progress_pct == 0.7 and mt[0].source_file == "early.xlsx"
    default = [r for r in backfill_dataset(spark, str(tmp_path)).collect() if r.state_code == "MT"]
    assert default[0].source_file == "late.xlsx"


def test_trailing_rows_without_cells_are_not_rows():
    data = workbook_bytes([[["a"], [], [None, "b"], [], []]], dimension=False)
    rows = list(decode("d.xlsx", data))
    assert [r[1] for r in rows] == [1, 2, 3]
