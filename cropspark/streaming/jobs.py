"""Structured Streaming jobs: incremental versions of the batch jobs.

Each ``*_stream`` function runs one stream over everything available now and returns the
job's current result; given the same ``work_dir`` again, it continues from its checkpoint.
After all input has arrived, every result equals the corresponding batch job over the whole
table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.functions.cells import ROWS_SCHEMA
from cropspark.operators import dataset as ds
from cropspark.operators import downloads as dl
from cropspark.operators import links as lk
from cropspark.operators.blocks import NARROW_COLUMNS, classify_rows, parse_classified, parse_reports
from cropspark.operators.vocab import Lookups
from cropspark.plans.jobs import publish
from cropspark.plans.landing import parse_status
from cropspark.session import materialize, new_work_dir
from cropspark.sources import landing as ld
from cropspark.sources.html import extract_links
from cropspark.sources.manifest import MANIFEST_COLUMNS, write_manifest
from cropspark.sources.tables import read_vocab
from cropspark.sources.xlsx import decode_workbooks, workbook_rows
from cropspark.streaming.common import read_parts, run_available_now, stream_source, write_part


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _dir(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or new_work_dir(spark, name)


def history_dedup_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the published dataset first-wins per report key while history rows stream in.  Each batch
    stores its own first rows; the first of all batches counts, however late it arrived."""
    work = _dir(spark, work_dir, "stream_history_dedup")
    parts = os.path.join(work, "first")
    source = stream_source(spark, tables_dir, "progress_history", max_files_per_trigger)
    run_available_now(source, lambda batch, batch_id: write_part(ds.dedup_first(batch), parts, batch_id), work)
    return ds.dedup_first(read_parts(spark, parts, _ddl(source)).drop("batch_id"))


def manifest_upsert_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the download manifest from the streamed download log (latest wins per URL) and write it as
    one JSON document."""
    work = _dir(spark, work_dir, "stream_manifest_upsert")
    parts = os.path.join(work, "latest")
    source = stream_source(spark, tables_dir, "download_log", max_files_per_trigger)
    run_available_now(source, lambda batch, batch_id: write_part(dl.latest_per_url(batch), parts, batch_id), work)
    manifest = dl.latest_per_url(read_parts(spark, parts, MANIFEST_COLUMNS))
    write_manifest(manifest, os.path.join(work, "manifest.json"))
    return manifest


def weekly_counts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running record and file counts per crop, activity and report week; every row counts
    however late it arrives.  Each batch stores its own per-file counts under its batch id."""
    work = _dir(spark, work_dir, "stream_weekly_counts")
    parts = os.path.join(work, "parts")
    group = ["crop", "activity", "report_date", "source_path"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(batch.groupBy(*group).agg(F.count(F.lit(1)).alias("n")), parts, batch_id)

    run_available_now(stream_source(spark, tables_dir, "progress_history", max_files_per_trigger), handle, work)
    counts = read_parts(spark, parts, "crop string, activity string, report_date date, source_path string, n long")
    return counts.groupBy("crop", "activity", "report_date").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count_distinct("source_path").alias("n_files")
    )


def parse_rows_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse streamed sheet rows into records, carrying each workbook's context across
    micro-batches.

    A batch classifies its rows and stores them, then parses the workbooks that it touched from all their
    rows so far.  The records of a workbook are those of the last batch that touched it, so a record is
    corrected when an earlier row arrives late, and never held twice.
    """
    work = _dir(spark, work_dir, "stream_parse_rows")
    rows_root, touched_root, records_root = (os.path.join(work, name) for name in ("rows", "touched", "records"))
    lookups = Lookups(*read_vocab(spark, tables_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(classify_rows(batch, lookups).select(*NARROW_COLUMNS), rows_root, batch_id)
        rows = spark.read.parquet(rows_root)
        write_part(rows.where(F.col("batch_id") == batch_id).select("path").distinct(), touched_root, batch_id)
        touched = spark.read.parquet(os.path.join(touched_root, f"batch_id={batch_id}"))
        # A copy of a row may have arrived in an earlier batch.
        rows = rows.drop("batch_id").join(touched, "path", "left_semi").dropDuplicates(["path", "row_idx"])
        write_part(parse_classified(materialize(rows, "touched_rows"), lookups), records_root, batch_id)

    run_available_now(stream_source(spark, tables_dir, "sheet_rows", max_files_per_trigger), handle, work)
    last = read_parts(spark, touched_root, "path string").groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    records = read_parts(spark, records_root, _ddl(_no_records(spark, lookups)))
    return records.join(last, ["path", "batch_id"], "left_semi").drop("batch_id")


def _no_records(spark: SparkSession, lookups: Lookups) -> DataFrame:
    return parse_reports(spark.createDataFrame([], ROWS_SCHEMA), lookups)


def link_discovery_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Discover report links as listing pages are fetched, in any page order.  Each batch stores its pages'
    anchors; first occurrences and cutoffs, which a late page can move, follow from all of them."""
    work = _dir(spark, work_dir, "stream_link_discovery")
    pages_root, anchors_root = os.path.join(work, "pages"), os.path.join(work, "anchors")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Of the page itself only whether it was fetched matters.
        write_part(batch.select("listing_id", "page_no", F.left("html", F.lit(0)).alias("html")), pages_root, batch_id)
        write_part(extract_links(batch), anchors_root, batch_id)

    run_available_now(stream_source(spark, tables_dir, "listing_pages", max_files_per_trigger), handle, work)
    pages = read_parts(spark, pages_root, "listing_id long, page_no int, html string").drop("batch_id").distinct()
    anchors = read_parts(spark, anchors_root, "listing_id long, page_no int, link_pos int, href string, title string")
    return lk.discover_report_links(pages, anchors.drop("batch_id"))


def landing_status_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open status and record count of each newly landed workbook; bad files are reported,
    never fatal.  Each file is handled once, in the batch it arrives in."""
    work = _dir(spark, work_dir, "stream_landing_status")
    parts = os.path.join(work, "status")
    lookups = Lookups(*read_vocab(spark, tables_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        books = batch.filter(ld.is_workbook(F.col("path")))
        write_part(parse_status(books, lookups), parts, batch_id)

    run_available_now(stream_source(spark, tables_dir, "landing_files", max_files_per_trigger), handle, work)
    return read_parts(spark, parts, "path string, status string, n_records long").drop("batch_id")


def incremental_update_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in newly landed workbooks as they arrive and keep the published dataset equal to
    a full rebuild.

    Each batch decodes and parses only its own files.  Of a file that lands again, the last batch counts; a
    member of an archive counts only while no landing file has its place, whichever arrived first.  The
    dataset is published from all records that count, sorted, as Parquet and CSV."""
    work = _dir(spark, work_dir, "incremental_update")
    files_root, records_root = os.path.join(work, "files"), os.path.join(work, "records")
    lookups = Lookups(*read_vocab(spark, tables_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(batch.select("path"), files_root, batch_id)
        books = batch.where(ld.is_workbook(F.col("path"))).select("path", "content").unionByName(ld.archive_workbooks(batch))
        decoded = materialize(decode_workbooks(books), "decoded_rows")
        write_part(parse_reports(workbook_rows(decoded), lookups), records_root, batch_id)

    run_available_now(stream_source(spark, tables_dir, "landing_files", max_files_per_trigger), handle, work)
    files = read_parts(spark, files_root, "path string").groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    archive, place = ld.archive_of(F.col("path")), ld.landed_place(F.col("path"))
    records = read_parts(spark, records_root, _ddl(_no_records(spark, lookups)))
    records = records.withColumn("_file", F.coalesce(archive, "path")).withColumn("_taken", F.when(archive.isNotNull(), place))
    records = records.join(files.withColumnRenamed("path", "_file"), ["_file", "batch_id"], "left_semi")
    records = records.join(files.select(F.col("path").alias("_taken")), "_taken", "left_anti")
    return publish(records.drop("_file", "_taken", "batch_id"), os.path.join(work, "published")).dataset
