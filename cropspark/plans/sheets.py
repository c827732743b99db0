"""Jobs over decoded worksheet rows (``sheet_rows``) and the label vocabularies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.operators import blocks as bk
from cropspark.operators import dataset as ds
from cropspark.operators.carry import DEFAULT_BLOCK_ROWS
from cropspark.operators.vocab import Lookups, with_state_name
from cropspark.functions.text import WS, WS_CHARS
from cropspark.plans import jobs
from cropspark.session import materialize, new_work_dir
from cropspark.sources.tables import read_table, read_vocab


def rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def lookups(spark: SparkSession, tables_dir: str) -> Lookups:
    return Lookups(*read_vocab(spark, tables_dir))


def context(spark: SparkSession, tables_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    return bk.context(rows(spark, tables_dir), lookups(spark, tables_dir), block_rows)


def row_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.row_labels(rows(spark, tables_dir))


def split_block_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.split_block_header(rows(spark, tables_dir))


def cell_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.cell_dates(rows(spark, tables_dir))


def reporting_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.reporting_week(rows(spark, tables_dir))


def clean_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.clean_percent(rows(spark, tables_dir))


def fold_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.fold_text(rows(spark, tables_dir))


def translate_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.translate_crop(rows(spark, tables_dir), lookups(spark, tables_dir))


def translate_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.translate_activity(rows(spark, tables_dir))


def resolve_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.resolve_state(rows(spark, tables_dir), lookups(spark, tables_dir))


def state_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical name of every state code the record history uses."""
    codes = read_table(spark, tables_dir, "progress_history").select("state_code").distinct()
    return with_state_name(codes, "state_code", lookups(spark, tables_dir), out="name")


STATE_NAME_SQL = """
WITH canon AS (SELECT state_code, min(label) AS name FROM state_names WHERE is_canonical GROUP BY state_code)
SELECT h.state_code, coalesce(c.name, h.state_code) AS name
FROM (SELECT DISTINCT state_code FROM progress_history) h
LEFT JOIN canon c ON c.state_code = upper(h.state_code)
"""


def label_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.label_variants_report(rows(spark, tables_dir), lookups(spark, tables_dir))


def classify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.classify_rows(rows(spark, tables_dir), lookups(spark, tables_dir)).select(
        "path", "row_idx", "row_class"
    )


def workbook_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.workbook_layout_profile(rows(spark, tables_dir), lookups(spark, tables_dir))


def fill_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.context_views(context(spark, tables_dir))["fill_crop"]


def fill_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.context_views(context(spark, tables_dir))["fill_activity"]


def fill_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.context_views(context(spark, tables_dir))["fill_layout"]


def bind_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.context_views(context(spark, tables_dir))["bind_dates"]


def keep_data_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.keep_data_rows(context(spark, tables_dir))


def map_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.map_measures(context(spark, tables_dir))


def parse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.parse_reports(rows(spark, tables_dir), lookups(spark, tables_dir))


def rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.rejected_values(rows(spark, tables_dir), lookups(spark, tables_dir))


def parse_only_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows to the published, de-duplicated, sorted dataset (Parquet and CSV)."""
    records = bk.parse_reports(rows(spark, tables_dir), lookups(spark, tables_dir))
    return jobs.publish(records, new_work_dir(spark, "parse_only_dataset")).dataset


def publish_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all sheets again, list what differs from the dataset published before, and publish the new one
    (Parquet and CSV under ``out_dir``) only if something does."""
    records = bk.parse_reports(rows(spark, tables_dir), lookups(spark, tables_dir))
    old = ds.dedup_first(read_table(spark, tables_dir, "progress_history"))
    return jobs.publish_if_changed(records, old, out_dir or new_work_dir(spark, "publish_changes"))


def drop_unknown_crop_blocks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the dataset without records of unknown crops that were credited to the crop above them, and
    list the published records that this replaces or removes."""
    records = bk.parse_with_misplaced(rows(spark, tables_dir), lookups(spark, tables_dir))
    return jobs.publish_placed(records, out_dir or new_work_dir(spark, "drop_unknown_crop_blocks"))


def in_folders(sheet_rows: DataFrame, folders: list[str]) -> DataFrame:
    """The rows of workbooks in ``folders``: prefixes of the path, a filter that reaches the scan, so the cells
    of other folders are not read."""
    return sheet_rows.where(reduce(or_, [F.col("path").startswith(f"{folder}/") for folder in folders]))


def refresh_years(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2025, 2023), out_dir: str | None = None) -> DataFrame:
    """Parse the workbooks of some years again and replace these years in the record history.

    Without ``years``, every folder that has a record is refreshed."""
    folders = [f"{year:04d}" for year in dict.fromkeys(years)]
    asked = in_folders(rows(spark, tables_dir), folders) if folders else rows(spark, tables_dir)
    fresh = materialize(bk.parse_reports(asked, lookups(spark, tables_dir)).withColumnRenamed("path", "source_path"), "fresh_records")
    old = read_table(spark, tables_dir, "progress_history")
    merged = materialize(ds.dedup_first(ds.replace_folders(old, fresh.select(*old.columns), folders)), "refreshed_records")
    dataset = ds.sort_dataset(merged)
    jobs.write_dataset(dataset, out_dir or new_work_dir(spark, "refresh_years"))
    return dataset


def label_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.label_drift_report(context(spark, tables_dir))


# Python's white-space characters, as a DuckDB string expression.
_WS_CHARS_EXPR = "||".join(f"chr({ord(c)})" for c in WS_CHARS)

CELL_DATES_SQL = """
WITH d AS (SELECT path, row_idx, list_filter(cells[3:], lambda x: x.d IS NOT NULL) AS ds FROM sheet_rows)
SELECT path, row_idx, ds[-1].d AS right_date, list_max(list_transform(ds, lambda x: x.d)) AS latest_date,
       CAST(len(ds) AS INTEGER) AS n_dates
FROM d WHERE len(ds) > 0
"""

REPORTING_WEEK_SQL = """
WITH d AS (SELECT path, row_idx, list_filter(cells[3:], lambda x: x.d IS NOT NULL) AS ds FROM sheet_rows)
SELECT path, row_idx, ds[-1].d AS report_date, CAST(ds[-1].d - 6 AS DATE) AS week_start, ds[-1].d AS week_end
FROM d WHERE len(ds) > 0
"""

ROW_LABELS_SQL = f"""
SELECT path, row_idx,
  trim(list_filter(cells, lambda x: trim(x.s, {_WS_CHARS_EXPR}) <> '')[1].s, {_WS_CHARS_EXPR}) AS first_text,
  nullif(trim(cells[2].s, {_WS_CHARS_EXPR}), '') AS b_text
FROM sheet_rows
"""

_WS_CLASS = WS
_HEADER_PATTERN = f"(?i)^(.+?){_WS_CLASS}*-{_WS_CLASS}*Safra{_WS_CLASS}+(.+)$"

SPLIT_BLOCK_HEADER_SQL = f"""
WITH r AS (
  SELECT path, row_idx,
    trim(list_filter(cells, lambda x: trim(x.s, {_WS_CHARS_EXPR}) <> '')[1].s, {_WS_CHARS_EXPR}) AS ft
  FROM sheet_rows)
SELECT path, row_idx,
  trim(regexp_extract(ft, '{_HEADER_PATTERN}', 1), {_WS_CHARS_EXPR}) AS crop_label,
  trim(regexp_extract(ft, '{_HEADER_PATTERN}', 2), {_WS_CHARS_EXPR}) AS season
FROM r WHERE regexp_matches(ft, '{_HEADER_PATTERN}')
"""

TRANSLATE_ACTIVITY_SQL = f"""
WITH l AS (SELECT DISTINCT nullif(trim(cells[2].s, {_WS_CHARS_EXPR}), '') AS label FROM sheet_rows)
SELECT label,
  CASE lower(regexp_replace(label, '(?:{_WS_CLASS}|[*])+$', ''))
    WHEN 'semeadura' THEN 'planting' WHEN 'colheita' THEN 'harvest' END AS activity
FROM l WHERE label IS NOT NULL
"""
