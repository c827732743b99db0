"""From stored listing pages to the report links a crawl would collect and where they land.

Anchors come from ``sources.html.extract_links``.  Everything after that is DataFrame work:
pattern filter, URL normalization, first occurrence per listing, the crawl's stopping page,
year folder and landing file name.  Per-listing decisions are aggregations and joins (never a
window over a whole listing), so a listing with very many pages spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.functions.text import FLAGS, WS, ascii_digits, strip_ws

REPORT_PATTERN = "plantio-e-colheita"
BASE_URL = "https://www.gov.br"
FALLBACK_YEAR = 2030
MAX_PAGES = 50
TITLE_CHARS = 80


def filter_report_links(anchors: DataFrame, pattern: str = REPORT_PATTERN) -> DataFrame:
    """Anchors whose href contains ``pattern``, ignoring case."""
    return anchors.filter(F.lower(F.col("href")).contains(pattern.lower()))


def download_url(href: Column, base: str = BASE_URL) -> Column:
    """The URL that downloads a report: ``/@@download/file`` appended (after trailing slashes
    are dropped) unless present, and ``base`` prefixed to relative links."""
    url = F.when(href.contains("@@download"), href).otherwise(
        F.concat(F.regexp_replace(href, "/+$", ""), F.lit("/@@download/file"))
    )
    return F.when(url.startswith("http"), url).otherwise(F.concat(F.lit(base), url))


def with_download_urls(links: DataFrame, base: str = BASE_URL) -> DataFrame:
    return links.withColumn("url", download_url(F.col("href"), base))


def link_year(href: Column, fallback_year: int = FALLBACK_YEAR) -> Column:
    """Year folder of a link: the first ``/dddd/`` segment, else the first 2020-2039, else
    ``fallback_year``."""
    seg = F.regexp_extract(href, FLAGS + r"/(\d{4})/", 1)
    loose = F.regexp_extract(href, FLAGS + r"(20[2-3]\d)", 1)
    return F.coalesce(
        F.when(seg != "", ascii_digits(seg).try_cast("int")),
        F.when(loose != "", ascii_digits(loose).try_cast("int")),
        F.lit(fallback_year),
    ).cast("int")


def first_seen_links(links: DataFrame) -> DataFrame:
    """First occurrence of each download URL per listing, by (page_no, link_pos)."""
    first = F.min_by(F.struct("page_no", "link_pos", "title"), F.struct("page_no", "link_pos"))
    return (
        links.groupBy("listing_id", "url")
        .agg(first.alias("_f"))
        .select("listing_id", "url", "_f.page_no", "_f.link_pos", "_f.title")
    )


def listing_cutoff(pages: DataFrame, links: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages a crawl would use per listing: those before the first page (in page order) that
    failed (NULL html), added no new report URL, or is page ``max_pages`` or later.

    ``links`` are report links with ``url``.  A URL counts as new on the first page it
    appears on.
    """
    firsts = links.groupBy("listing_id", "url").agg(F.min("page_no").alias("page_no"))
    new_links = firsts.groupBy("listing_id", "page_no").agg(F.count(F.lit(1)).cast("int").alias("new_links"))
    p = pages.select("listing_id", "page_no", F.col("html").isNull().alias("_failed"))
    scored = p.join(new_links, ["listing_id", "page_no"], "left").withColumn(
        "new_links", F.coalesce("new_links", F.lit(0))
    )
    stops = scored.filter(
        F.col("_failed") | (F.col("new_links") == 0) | (F.col("page_no") >= max_pages)
    ).select("listing_id", "page_no")
    stop_at = stops.groupBy("listing_id").agg(F.min("page_no").alias("_stop"))
    return (
        scored.join(stop_at, "listing_id", "left")
        .filter(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))
        .select("listing_id", "page_no", "new_links")
    )


def discover_report_links(
    pages: DataFrame,
    anchors: DataFrame,
    pattern: str = REPORT_PATTERN,
    base: str = BASE_URL,
    fallback_year: int = FALLBACK_YEAR,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Report links a crawl would collect: first occurrence per (listing, url) up to the
    listing's cutoff, with title and year."""
    links = with_download_urls(filter_report_links(anchors, pattern), base)
    kept = listing_cutoff(pages, links, max_pages).select("listing_id", "page_no")
    on_kept = links.join(kept, ["listing_id", "page_no"], "left_semi").withColumn(
        "year", link_year(F.col("href"), fallback_year)
    )
    first = F.min_by(F.struct("page_no", "link_pos", "title", "year"), F.struct("page_no", "link_pos"))
    return (
        on_kept.groupBy("listing_id", "url")
        .agg(first.alias("_f"))
        .select("listing_id", "_f.page_no", "_f.link_pos", "url", "_f.title", "_f.year")
    )


def _clean_name(text: Column) -> Column:
    """Keep letters, digits, '_', white space, '-' and '.', then strip."""
    return strip_ws(F.regexp_replace(text, FLAGS + r"[^\p{L}\p{N}_" + WS[1:-1] + r"\-.]", ""))


def landing_path(links: DataFrame) -> DataFrame:
    """Add ``path``: ``<year>/<safe name>.xlsx`` where a discovered link would be saved.

    The name comes from the URL's last segment (or the third from last when the last holds
    '@@download'); when that is empty or 'file' it comes from the title, cut to 80 characters.
    """
    segs = F.split(F.col("url"), "/")
    last = F.element_at(segs, -1)
    segment = F.when(last.contains("@@download"), F.try_element_at(segs, F.lit(-3))).otherwise(last)
    from_url = F.coalesce(_clean_name(segment), F.lit(""))
    from_title = F.substring(_clean_name(F.col("title")), 1, TITLE_CHARS)
    name = F.when((from_url == "") | (from_url == "file"), from_title).otherwise(from_url)
    name = F.when(F.lower(name).endswith(".xlsx"), name).otherwise(F.concat(name, F.lit(".xlsx")))
    return links.withColumn("path", F.concat(F.col("year").cast("string"), F.lit("/"), name))


def pending_downloads(discovered: DataFrame, landed_paths: DataFrame, force: bool = False) -> DataFrame:
    """Each discovered link with ``pending`` (not on disk yet, or ``force``) and ``clash``
    (another link of the listing lands on the same path)."""
    with_path = landing_path(discovered)
    sharing = with_path.groupBy("listing_id", "path").agg(F.count(F.lit(1)).alias("_n"))
    on_disk = landed_paths.select("path").distinct().withColumn("_on_disk", F.lit(True))
    out = with_path.join(sharing, ["listing_id", "path"]).join(on_disk, "path", "left")
    pending = F.lit(True) if force else F.col("_on_disk").isNull()
    return out.select("listing_id", "url", "path", pending.alias("pending"), (F.col("_n") >= 2).alias("clash"))
