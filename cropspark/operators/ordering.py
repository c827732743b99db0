"""Dense 1-based numbering of rows in a global order, without one task seeing every row.

``row_number()`` over an unpartitioned window moves all rows into one partition.  Instead the
rows are range-partitioned and sorted, each partition numbers its own rows, and each
partition's offset is the running total of the row counts of the partitions before it (one
small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropspark.session import work_root


def with_global_rank(df: DataFrame, order: Column, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row when ``df`` is sorted by ``order``
    (which must be unique per row)."""
    work_root(df.sparkSession)
    ranked = df.withColumn("_ord", order).orderBy("_ord").withColumn("_pid", F.spark_partition_id())
    # Materialized once so the per-partition counts and numbers come from the same layout.
    local = ranked.withColumn(
        "_ln", F.row_number().over(Window.partitionBy("_pid").orderBy("_ord"))
    ).checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_ln")).cast("int"))
        .drop("_ord", "_pid", "_ln", "_off")
    )
