"""Reading the input tables of a deployment: one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sheet_rows",
    "landing_files",
    "listing_pages",
    "download_log",
    "progress_history",
    "archive_catalog",
    "crop_names",
    "state_names",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Tables whose rows carry per-row work (decoding, parsing, classification).
ROW_TABLES = {"sheet_rows", "landing_files", "listing_pages", "progress_history", "download_log"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if name in ROW_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Guarantee the session's parallelism for per-row work.

    A Parquet file with a single row group is scanned by a single task; when a scan yields
    fewer partitions than the session's default parallelism, its rows are dealt round-robin
    to that many partitions.  Inputs large enough to be split are left as they are.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan's own partitioning.
        return df
    return df if current >= target else df.repartition(target)


def read_vocab(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The crop and state vocabularies of a deployment."""
    return read_table(spark, tables_dir, "crop_names"), read_table(spark, tables_dir, "state_names")
