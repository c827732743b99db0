"""Jobs over stored listing pages (``listing_pages``): anchors, report links, the crawl cutoff,
landing paths and what is still to be downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropspark.operators import links as lk
from cropspark.session import materialize
from cropspark.sources.html import extract_links as html_anchors
from cropspark.sources.tables import read_table


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_anchors(pages(spark, tables_dir))


def stored_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors written once to the work folder, for jobs that use them in several branches
    (so each page's HTML is parsed a single time)."""
    return materialize(anchors(spark, tables_dir), "anchors")


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anchors(spark, tables_dir)


def filter_report_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.filter_report_links(anchors(spark, tables_dir))


def report_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.with_download_urls(lk.filter_report_links(anchors(spark, tables_dir)))


def download_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_links(spark, tables_dir).select("listing_id", "page_no", "link_pos", "href", "url")


def first_seen_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.first_seen_links(report_links(spark, tables_dir))


def link_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = lk.filter_report_links(anchors(spark, tables_dir))
    return links.select("listing_id", "page_no", "link_pos", "href", lk.link_year(links["href"]).alias("year"))


def listing_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = lk.with_download_urls(lk.filter_report_links(stored_anchors(spark, tables_dir)))
    return lk.listing_cutoff(pages(spark, tables_dir), links)


def discover_report_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.discover_report_links(pages(spark, tables_dir), stored_anchors(spark, tables_dir))


def landing_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.landing_path(discover_report_links(spark, tables_dir)).select("listing_id", "url", "path")


def pending_downloads(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    landed = read_table(spark, tables_dir, "landing_files").select("path")
    return lk.pending_downloads(discover_report_links(spark, tables_dir), landed, force)
