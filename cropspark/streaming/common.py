"""Shared pieces of the streaming jobs.

Every job reads a table as a stream and writes what each micro-batch contributes as a plain Parquet part
under its batch id; the stream's checkpoint lies beside the parts, so a stopped job goes on where it left
off, and a batch that is handled again overwrites its own part.  Which of several parts counts for a key is
settled by an aggregate when the result is read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cropspark.sources.tables import table_path


def stream_source(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream: a folder of Parquet files, or a single
    ``<name>.parquet`` file picked out of the folder."""
    path = table_path(tables_dir, name)
    table = spark.read.parquet(path)
    # Files may arrive long after they were written, so none is too old to be read.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.basename(path) in map(os.path.basename, table.inputFiles()):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def run_available_now(stream: DataFrame, handle: Callable[[DataFrame, int], None], work_dir: str) -> None:
    """Process everything available now in micro-batches, then stop; progress is kept in
    ``<work_dir>/checkpoint`` so the next run continues after the last completed batch."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_part(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's contribution; a replay of the same batch overwrites it."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All parts under ``root`` with their ``batch_id``; no rows of ``schema`` before the first one."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id int")
