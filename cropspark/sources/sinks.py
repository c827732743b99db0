"""Publishing the dataset as Parquet and CSV, and reading it back with its declared types."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("week_end", T.DateType()),
        T.StructField("crop", T.StringType()),
        T.StructField("crop_season", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("is_total", T.BooleanType()),
        T.StructField("progress_pct", T.DoubleType()),
        T.StructField("prev_week_pct", T.DoubleType()),
        T.StructField("prev_year_pct", T.DoubleType()),
        T.StructField("five_year_avg_pct", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# CSV options: RFC 4180 quoting ('"' doubled inside quoted fields) and a header line.
# An empty string is written as "" and a NULL as nothing; on reading, NULL is mapped through
# a marker no field can hold, so the two stay apart.
# Outer spaces belong to the values.  A quoted value may hold line breaks, so a file is read whole.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_NULL_MARKER = "\u0000"
CSV_READ = {**CSV_WRITE, "nullValue": _NULL_MARKER, "mode": "FAILFAST", "multiLine": "true"}


def write_parquet(df: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with ``df`` as Parquet; write nothing when ``df`` is empty.

    Returns whether anything was written.
    """
    if df.isEmpty():
        log.warning("no records; nothing written to %s", path)
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def write_csv(df: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with ``df`` as CSV with a header; nothing when ``df`` is empty."""
    if df.isEmpty():
        log.warning("no records; nothing written to %s", path)
        return False
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with its declared schema."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)
