"""Publishing on change, leaving out misplaced records, refreshing years.  All figures are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from cropspark.operators import dataset as ds
from cropspark.operators.blocks import RECORD_COLUMNS, parse_with_misplaced
from cropspark.operators.vocab import Lookups
from cropspark.plans import jobs, sheets
from cropspark.sources.sinks import RECORD_SCHEMA, read_csv
from tests.sheets import GOLDEN, rows_df, sheet_rows

DAY = dt.date(2025, 1, 4)


def record(state: str, progress: float | None, source: str = "2025/a.xlsx", row: int = 1, day: dt.date = DAY, prev: float | None = None) -> tuple:
    return (day, day - dt.timedelta(6), day, "rice", "2024/25", "harvest", state, "", False, progress, prev, None, None, os.path.basename(source), source, row)


def records(spark, rows: list[tuple], path: str = "path"):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
    return spark.createDataFrame(rows, f"{schema}, {path} string, row_idx int")


def test_only_changed_datasets_are_published(spark, tmp_path):
    old = [record("same", 0.5), record("null", None), record("gone", 0.1), record("value", 0.2), record("to null", 0.3), record("other", 0.4, prev=0.1)]
    new = [record("same", 0.5, row=9), record("null", None), record("new", None), record("value", 0.25), record("to null", None), record("other", 0.4, prev=0.2)]
    # A later workbook repeats a record with another value; the first one counts.
    new.append(record("same", 0.9, "2025/b.xlsx"))
    random.Random(1).shuffle(new)
    published = ds.dedup_first(records(spark, old, "source_path"))
    changes = jobs.publish_if_changed(records(spark, new), published, str(tmp_path / "out"))
    assert {(r.state, r.change, r.old_progress, r.new_progress, r.old_source_file, r.new_source_file) for r in changes.collect()} == {
        ("gone", "removed", 0.1, None, "a.xlsx", None),
        ("new", "added", None, None, None, "a.xlsx"),
        ("value", "changed", 0.2, 0.25, "a.xlsx", "a.xlsx"),
        ("to null", "changed", 0.3, None, "a.xlsx", "a.xlsx"),
        ("other", "changed", 0.4, 0.4, "a.xlsx", "a.xlsx"),
    }
    written = spark.read.parquet(str(tmp_path / "out" / "records.parquet"))
    assert sorted(r.state for r in written.collect()) == ["new", "null", "other", "same", "to null", "value"]
    assert read_csv(spark, str(tmp_path / "out" / "records.csv")).exceptAll(written).isEmpty()

    again = jobs.publish_if_changed(records(spark, new), written, str(tmp_path / "again"))
    assert again.isEmpty() and again.columns == changes.columns and not (tmp_path / "again").exists()
    failed = jobs.publish_if_changed(records(spark, []), written, str(tmp_path / "failed"))
    assert failed.isEmpty() and not (tmp_path / "failed").exists()


@pytest.mark.parametrize("block_rows", [1 << 15, 3])
def test_records_of_unknown_crops_are_replaced_or_removed(spark, vocab, tmp_path, block_rows):
    day = dt.date(2024, 12, 29)
    later = [
        ["Soja - Safra 2024/25"], [None, "Colheita"], [None, "Estado"], [None, None, None, None, day],
        [None, "Goiás", 0.1, 0.2, 0.25], [None, "PARANA", 0.1, 0.2, 0.3],
    ]
    rows = sheet_rows("2025/a.xlsx", GOLDEN, width=6) + sheet_rows("2025/b.xlsx", later, width=6)
    parsed = parse_with_misplaced(rows_df(spark, rows), Lookups(*vocab), block_rows)
    assert {(r.source_file, r.row_idx) for r in parsed.where("misplaced").collect()} == {("a.xlsx", i) for i in (19, 21, 24, 26)}
    changes = jobs.publish_placed(parsed, str(tmp_path / "out")).collect()
    assert {(r.report_date, r.state, r.change, r.progress_pct, r.source_file, r.new_progress, r.new_source_file) for r in changes} == {
        (day, "Goiás", "replaced", 56.0, "a.xlsx", 0.25, "b.xlsx"),
        (day, "Piauí", "removed", 0.3, "a.xlsx", None, None),
        (dt.date(2025, 1, 12), "Piauí", "removed", 0.4, "a.xlsx", None, None),
    }
    written = spark.read.parquet(str(tmp_path / "out" / "records.parquet"))
    assert written.columns == RECORD_COLUMNS
    assert {(r.state, r.progress_pct) for r in written.where("activity = 'harvest'").collect()} == {("Goiás", 0.25), ("Paraná", 0.02)}


def test_refreshed_folders_replace_their_old_records(spark):
    old = records(spark, [record("a", 0.1, "2023/x.xlsx"), record("b", 0.1, "2024/x.xlsx"), record("c", 0.1, "2025/x.xlsx"), record("d", 0.1, "x.xlsx")], "source_path")
    fresh = records(spark, [record("a", 0.2, "2023/y.xlsx"), record("b", 0.2, "2024/y.xlsx"), record("e", 0.2, "z.xlsx")], "source_path")
    held = lambda folders: {(r.state, r.progress_pct) for r in ds.replace_folders(old, fresh, folders).collect()}
    assert held(["2023", "2025"]) == {("a", 0.2), ("b", 0.1), ("c", 0.1), ("d", 0.1)}
    assert held([]) == {("a", 0.2), ("b", 0.2), ("c", 0.1), ("e", 0.2)}


def test_refreshing_years_again_changes_nothing(spark, small_dir, tmp_path):
    once = sheets.refresh_years(spark, small_dir, [2023, 2025, 2023], str(tmp_path / "once"))
    for name in ("sheet_rows", "crop_names", "state_names"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    once.write.parquet(str(tmp_path / "progress_history.parquet"))
    again = sheets.refresh_years(spark, str(tmp_path), [2025, 2023])
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in once.collect()]
    assert once.where("source_path LIKE '2024/%'").count() > 0
    assert spark.read.parquet(str(tmp_path / "once" / "records.parquet")).count() == once.count()


def test_years_are_filtered_in_the_scan(spark, small_dir, capsys):
    asked = sheets.in_folders(sheets.rows(spark, small_dir), ["2023", "2025"])
    asked.explain()
    assert "PushedFilters: [Or(StringStartsWith(path,2023/),StringStartsWith(path,2025/))]" in capsys.readouterr().out


def test_repeated_keys_are_counted_without_parsing_again(spark, tmp_path):
    new = [record("a", 0.5), record("a", 0.6, row=2), record("a", 0.7, row=3), record("b", 0.5), record("b", 0.5, row=5), record("c", 0.1)]
    published = jobs.publish(records(spark, new), str(tmp_path / "out"))
    assert [tuple(r) for r in published.duplicates.collect()] == [(6, 3, 3, 2)]
    assert published.duplicates.inputFiles() and all("deduplicated_records" in f for f in published.duplicates.inputFiles())
