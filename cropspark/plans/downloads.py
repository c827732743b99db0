"""Jobs over the download log and the archive catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cropspark.operators import downloads as dl
from cropspark.session import new_work_dir
from cropspark.sources.manifest import read_manifest, write_manifest
from cropspark.sources.tables import read_table


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "download_log")


def route_years(spark: SparkSession, tables_dir: str, years: list[int] | None = None) -> DataFrame:
    catalog = read_table(spark, tables_dir, "archive_catalog")
    return dl.route_years(catalog, dl.DEFAULT_ROUTE_YEARS if years is None else years)


def plan_archive_downloads(
    spark: SparkSession, tables_dir: str, years: list[int] | None = None, force: bool = False
) -> DataFrame:
    catalog = read_table(spark, tables_dir, "archive_catalog")
    files = read_table(spark, tables_dir, "landing_files").select("path")
    return dl.plan_archive_downloads(catalog, files, years or [], force)


PLAN_ARCHIVE_DOWNLOADS_SQL = """
SELECT year, url FROM archive_catalog c
WHERE year <= 2024 AND NOT EXISTS (
  SELECT 1 FROM landing_files f
  WHERE split_part(f.path, '/', 1) = lpad(CAST(c.year AS VARCHAR), 4, '0')
    AND len(string_split(f.path, '/')) = 2
    AND ends_with(split_part(f.path, '/', 2), '.xlsx') AND NOT starts_with(split_part(f.path, '/', 2), '.'))
"""


def update_download_manifest(
    spark: SparkSession, tables_dir: str, manifest_path: str | None = None
) -> DataFrame:
    """Merge the download log into the manifest at ``manifest_path`` (a new one by default),
    write it back as one JSON object and return the merged entries."""
    target = manifest_path or os.path.join(new_work_dir(spark, "manifest"), "manifest.json")
    merged = dl.update_manifest(read_manifest(spark, target), log(spark, tables_dir))
    staged = new_work_dir(spark, "manifest-staged")
    # Write to a fresh folder first: the old manifest is an input of the merge.
    merged.write.parquet(staged)
    write_manifest(spark.read.parquet(staged), target)
    return spark.read.parquet(staged)


_LATEST_SQL = """
WITH m AS (SELECT url, arg_max(path, (downloaded_at, path)) AS path, max(downloaded_at) AS downloaded_at
           FROM download_log GROUP BY url)
"""

UPDATE_DOWNLOAD_MANIFEST_SQL = _LATEST_SQL + "SELECT url, path, downloaded_at FROM m"


def manifest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the manifest as one JSON document and read it back as rows."""
    target = os.path.join(new_work_dir(spark, "manifest_json"), "manifest.json")
    write_manifest(dl.latest_per_url(log(spark, tables_dir)), target)
    return read_manifest(spark, target)


MANIFEST_JSON_SQL = UPDATE_DOWNLOAD_MANIFEST_SQL


def missing_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_files")
    return dl.missing_landed_files(dl.latest_per_url(log(spark, tables_dir)), files)


MISSING_LANDED_FILES_SQL = (
    _LATEST_SQL + "SELECT url, path, downloaded_at FROM m WHERE path NOT IN (SELECT path FROM landing_files)"
)


def download_path_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.download_path_clashes(log(spark, tables_dir))


DOWNLOAD_PATH_CLASHES_SQL = """
SELECT path, count(DISTINCT url) AS n_urls, min(url) AS first_url, arg_max(url, (downloaded_at, url)) AS last_url
FROM download_log GROUP BY path HAVING count(DISTINCT url) >= 2
"""


def download_activity_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.download_activity_per_url(log(spark, tables_dir))


DOWNLOAD_ACTIVITY_PER_URL_SQL = """
SELECT url, count(*) AS n_rows, count(DISTINCT downloaded_at) AS n_distinct_times,
  min(downloaded_at) AS first_at, max(downloaded_at) AS last_at, count(DISTINCT path) AS n_paths
FROM download_log GROUP BY url
"""


ROUTE_YEARS_SQL = """
WITH r(year) AS (VALUES (2019), (2023), (2025), (2031), (2010))
SELECT r.year,
  CASE WHEN r.year > 2024 THEN 'listing' WHEN c.url IS NOT NULL THEN 'archive' ELSE 'skip' END AS route,
  CASE WHEN r.year <= 2024 THEN c.url END AS url
FROM r LEFT JOIN archive_catalog c ON c.year = r.year
"""
