"""Whole batch jobs: publish parsed records, and re-export a published dataset."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.operators import dataset as ds
from cropspark.operators.blocks import RECORD_COLUMNS
from cropspark.session import materialize
from cropspark.sources.sinks import RECORD_SCHEMA, read_csv, write_csv, write_parquet

log = logging.getLogger(__name__)

KNOWN_FORMATS = ("parquet", "csv")


@dataclass
class Published:
    """Result of a publish run: the sorted dataset, its summaries and where it was written."""

    dataset: DataFrame
    duplicates: DataFrame
    summary: DataFrame
    parquet_path: str | None
    csv_path: str | None


def write_dataset(dataset: DataFrame, out_dir: str) -> tuple[str | None, str | None]:
    """Write the dataset as Parquet and CSV under ``out_dir``, nothing when it is empty; returns the paths."""
    parquet_path, csv_path = os.path.join(out_dir, "records.parquet"), os.path.join(out_dir, "records.csv")
    if not write_parquet(dataset, parquet_path):
        return None, None
    write_csv(dataset, csv_path)
    return parquet_path, csv_path


def publish(records: DataFrame, out_dir: str, order: Column | None = None) -> Published:
    """De-duplicate parsed records (first per key in input order), sort, write Parquet and CSV
    under ``out_dir`` (nothing when there are no records) and summarize.

    ``records`` carry ``path`` and ``row_idx`` lineage; ``order`` defaults to path segments
    then row number.  The de-duplicated records are written once to the work folder and feed
    both sinks, the summaries and the returned DataFrame.
    """
    order = ds.input_order("path", "row_idx") if order is None else order
    records = records.withColumn("_order", order)
    first = materialize(ds.dedup_first(records, order=F.col("_order"), count="n"), "deduplicated_records")
    dataset = first.orderBy(*ds.SORT_KEY, "_order").select(*RECORD_COLUMNS)
    parquet_path, csv_path = write_dataset(dataset, out_dir)
    duplicates = ds.repeats(first)
    summary = ds.dataset_summary(first)
    for name, frame in (("duplicates", duplicates), ("summary", summary)):
        for row in frame.collect():
            log.info("%s: %s", name, row.asDict())
    if not parquet_path:
        dataset = records.sparkSession.createDataFrame([], RECORD_SCHEMA)
    return Published(dataset, duplicates, summary, parquet_path, csv_path)


def publish_if_changed(records: DataFrame, old: DataFrame, out_dir: str) -> DataFrame:
    """De-duplicate parsed records and write them under ``out_dir`` if they differ from the dataset ``old``.

    Returns the differences.  Without records nothing is written, and nothing counts as removed: an empty
    parse is a failed one."""
    order = ds.input_order("path", "row_idx")
    first = materialize(ds.dedup_first(records, order=order), "deduplicated_records")
    changes = ds.snapshot_changes(old, first)
    if first.isEmpty():
        log.warning("no records; the published dataset stays as it is")
        return changes.limit(0)
    changes = materialize(changes, "changes")
    if changes.isEmpty():
        log.info("no record changed; nothing written")
    else:
        write_dataset(first.orderBy(*ds.SORT_KEY, order).select(*RECORD_COLUMNS), out_dir)
    return changes


def publish_placed(records: DataFrame, out_dir: str) -> DataFrame:
    """Write the dataset without ``misplaced`` records under ``out_dir``; returns what that changes."""
    held = materialize(ds.first_and_placed(records, ds.input_order("path", "row_idx")), "first_and_placed")
    placed = held.where("placed IS NOT NULL").select(*ds.KEY, "placed.*")
    write_dataset(placed.orderBy(*ds.SORT_KEY, "order").select(*RECORD_COLUMNS), out_dir)
    return ds.misplaced_changes(held)


def reexport(spark: SparkSession, source: str, out_dir: str, formats: str = "parquet,csv") -> DataFrame:
    """Read the published Parquet dataset at ``source`` and write each requested format under
    ``out_dir`` (never over ``source``).

    ``formats`` is a comma-separated list; unknown items are skipped with a warning.  Returns
    the rows read back from the CSV output, or from the Parquet output when CSV is not asked
    for.  A missing source is an error and nothing is written.
    """
    try:
        data = spark.read.parquet(source).select(*RECORD_COLUMNS)
    except AnalysisException as exc:
        raise FileNotFoundError(f"published dataset not found: {source}") from exc
    wanted = [f.strip().lower() for f in formats.split(",") if f.strip()]
    for f in wanted:
        if f not in KNOWN_FORMATS:
            log.warning("unknown export format %r skipped", f)
    if os.path.abspath(out_dir) == os.path.abspath(source):
        raise ValueError("re-export must write to a folder other than its input")
    result = None
    if "parquet" in wanted:
        path = os.path.join(out_dir, "records.parquet")
        if write_parquet(data, path):
            result = spark.read.parquet(path)
    if "csv" in wanted:
        path = os.path.join(out_dir, "records.csv")
        if write_csv(data, path):
            result = read_csv(spark, path)
    if result is None:
        result = spark.createDataFrame([], RECORD_SCHEMA)
    return result
