"""The download manifest as one JSON document: ``{url: {"path": ..., "timestamp": ...}}``.

Timestamps are ISO-8601 UTC with microseconds.  The document is written by Spark as one text
file, one entry per line (a single file has a single writer, but entries stream through it
sorted by URL and are never collected in memory).

Reading cuts the document after every closing brace, which ends an entry, so its parts are read by many
tasks wherever the lines end.  Braces within texts are written as escapes; a document from elsewhere that
has them is parsed as a whole.  A missing file is an empty manifest.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
ENTRY_SCHEMA = "map<string, struct<path: string, timestamp: string>>"
MANIFEST_COLUMNS = "url string, path string, downloaded_at timestamp"


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write ``manifest(url, path, downloaded_at)`` as one JSON object at folder ``path``."""
    entry = F.to_json(
        F.create_map(
            F.col("url"),
            F.struct(
                F.col("path").alias("path"),
                F.date_format(F.col("downloaded_at"), TS_FORMAT).alias("timestamp"),
            ),
        )
    )
    # '{"u": {...}}' -> '"u": {...}', so the lines can be joined into one object.
    body = F.concat(F.replace(F.expr("substring(entry, 2, length(entry) - 3)"), F.lit("}"), F.lit("\\u007d")), F.lit("}"))
    # Every entry but the last is followed by a comma; the last URL is one scalar.
    last_url = manifest.agg(F.max("url")).first()[0]
    lines = manifest.withColumn("entry", entry).select(
        F.lit(1).alias("_part"),
        F.col("url").alias("_key"),
        F.concat(F.lit("  "), body, F.when(F.col("url") == F.lit(last_url), "").otherwise(",")).alias("value"),
    )
    spark = manifest.sparkSession
    edges = spark.createDataFrame([(0, "", "{"), (2, "", "}")], "_part int, _key string, value string")
    (
        lines.unionByName(edges)
        .repartition(1)
        .sortWithinPartitions("_part", "_key")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )


def _entries(objects: DataFrame) -> DataFrame:
    """One row an entry of the JSON objects in the column ``value``."""
    entries = objects.select(F.explode(F.from_json("value", ENTRY_SCHEMA)).alias("url", "_e"))
    return entries.select("url", "_e.path", F.to_timestamp(F.col("_e.timestamp"), TS_FORMAT).alias("downloaded_at"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a manifest document as rows; a missing document gives no rows."""
    try:
        parts = spark.read.text(path, lineSep="}")
    except AnalysisException:
        log.info("no manifest at %s; starting empty", path)
        return spark.createDataFrame([], MANIFEST_COLUMNS)
    # What is left before an entry is the end of the one before, or the start of the document.
    parts = parts.select(F.regexp_replace("value", r"^[\s,{]+", "").alias("value")).where("value <> ''")
    objects = parts.select(F.concat(F.lit("{"), "value", F.lit("}}")).alias("value"))
    # A brace within a text leaves an odd number of quotes on either side.
    quotes = F.regexp_count("value", F.lit(r'(?<!\\)(?:\\\\)*"'))
    if not objects.where(quotes % 2 == 1).isEmpty():
        return _entries(spark.read.text(path, wholetext=True))
    return _entries(objects)
