"""Download planning and the download log: routing years, pending archives, the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.sources.landing import base_name

# Years up to this one are published as yearly archives; later years through the listing.
LAST_ARCHIVE_YEAR = 2024
DEFAULT_ROUTE_YEARS = [2019, 2023, 2025, 2031, 2010]


def _years_frame(spark: SparkSession, years: list[int]) -> DataFrame:
    distinct = list(dict.fromkeys(int(y) for y in years))
    return spark.createDataFrame([(y,) for y in distinct], "year int")


def route_years(catalog: DataFrame, years: list[int]) -> DataFrame:
    """Each requested year's source: its yearly archive, the listing crawl, or nothing.

    An empty request means every catalogued archive plus the listing crawl.
    """
    spark = catalog.sparkSession
    if not years:
        archives = catalog.select("year", F.lit("archive").alias("route"), "url")
        listing = spark.createDataFrame([(None, "listing", None)], "year int, route string, url string")
        return archives.unionByName(listing)
    wanted = _years_frame(spark, years)
    # The request is a parameter list of known size; the catalog is the side that is joined.
    joined = F.broadcast(wanted).join(catalog, "year", "left")
    route = (
        F.when(F.col("year") > LAST_ARCHIVE_YEAR, F.lit("listing"))
        .when(F.col("url").isNotNull(), F.lit("archive"))
        .otherwise(F.lit("skip"))
    )
    return joined.select(
        "year", route.alias("route"), F.when(F.col("year") <= LAST_ARCHIVE_YEAR, F.col("url")).alias("url")
    )


def plan_archive_downloads(catalog: DataFrame, files: DataFrame, years: list[int], force: bool = False) -> DataFrame:
    """Archives to fetch: requested catalogued years up to the last archive year, minus years
    whose folder already holds a workbook (``<year>/<name>.xlsx``, exact case, not hidden)
    unless ``force``."""
    spark = catalog.sparkSession
    cands = catalog.filter(F.col("year") <= LAST_ARCHIVE_YEAR)
    if years:
        cands = cands.join(F.broadcast(_years_frame(spark, years)), "year", "left_semi")
    if force:
        return cands.select("year", "url")
    p = F.col("path")
    name = base_name(p)
    filled = files.filter(
        (F.size(F.split(p, "/")) == 2) & name.endswith(".xlsx") & ~name.startswith(".")
    ).select(F.split(p, "/")[0].alias("_folder")).distinct()
    return cands.join(filled, F.format_string("%04d", F.col("year")) == F.col("_folder"), "left_anti").select(
        "year", "url"
    )


def latest_per_url(log: DataFrame) -> DataFrame:
    """Manifest entries: per URL the latest download time and that row's path (the greatest
    path when several rows share the latest time).  An aggregate, so a URL downloaded very
    often is reduced map-side."""
    latest = F.max(F.struct("downloaded_at", "path"))
    return log.groupBy("url").agg(latest.alias("_l")).select("url", "_l.path", "_l.downloaded_at")


def update_manifest(previous: DataFrame | None, log: DataFrame) -> DataFrame:
    """Merge newly logged downloads into an earlier manifest; the latest write per URL wins."""
    rows = log.select("url", "path", "downloaded_at")
    if previous is not None:
        rows = previous.select("url", "path", "downloaded_at").unionByName(rows)
    return latest_per_url(rows)


def missing_landed_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    return manifest.join(files.select("path"), "path", "left_anti").select("url", "path", "downloaded_at")


def download_path_clashes(log: DataFrame) -> DataFrame:
    return (
        log.groupBy("path")
        .agg(
            F.count_distinct("url").alias("n_urls"),
            F.min("url").alias("first_url"),
            F.max(F.struct("downloaded_at", "url"))["url"].alias("last_url"),
        )
        .filter(F.col("n_urls") >= 2)
    )


def download_activity_per_url(log: DataFrame) -> DataFrame:
    return log.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("downloaded_at").alias("n_distinct_times"),
        F.min("downloaded_at").alias("first_at"),
        F.max("downloaded_at").alias("last_at"),
        F.count_distinct("path").alias("n_paths"),
    )
