"""Carry the latest event value down an ordered sequence, without one task per sequence.

The parser's running state (current crop, activity, layout, date) is "the value of the latest
row at or above this one that set it".  A plain window partitioned by workbook would put a
whole workbook in one task, and one consolidated workbook can hold a large share of all rows.
So rows are cut into blocks of at most ``block_rows`` consecutive row numbers and the scan
runs in two levels, like a parallel prefix sum:

1. within each ``(key, block)`` window partition, the latest event so far (or the running sum);
2. per block, its last event (or its sum), pre-aggregated map-side, then carried across the
   blocks of the same key with a small window over one row per block;
3. a row's value is its local value, else the value carried into its block.

Every window is bounded by ``block_rows`` rows and the cross-block step sees one row per block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 15
BLOCK = "_blk"


@dataclass(frozen=True)
class Carry:
    """One carried value.

    ``event`` is NULL on rows that do not set the value.  ``kind`` is ``"last"`` (latest
    non-NULL event at or above the row), ``"last_before"`` (strictly above the row) or
    ``"sum"`` (running total of ``event`` at or above the row).
    """

    name: str
    event: Column
    kind: str = "last"


def carry_forward(
    df: DataFrame,
    keys: list[str],
    order: str,
    carries: list[Carry],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add one column per ``Carry`` to ``df``; ``order`` must be unique within ``keys``."""
    ev = {c.name: f"_ev_{c.name}" for c in carries}
    base = df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(block_rows)).cast("long"))
    for c in carries:
        base = base.withColumn(ev[c.name], c.event)

    part = Window.partitionBy(*keys, BLOCK).orderBy(order)
    upto = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    local = base
    for c in carries:
        e = F.col(ev[c.name])
        if c.kind == "sum":
            expr = F.sum(e).over(upto)
        else:
            expr = F.last(e, ignorenulls=True).over(upto if c.kind == "last" else before)
        local = local.withColumn(f"_loc_{c.name}", expr)

    # One row per block: its last event (or sum), with partial aggregation before the shuffle.
    aggs = []
    for c in carries:
        e = F.col(ev[c.name])
        if c.kind == "sum":
            aggs.append(F.sum(e).alias(f"_blk_{c.name}"))
        else:
            last = F.max(F.when(e.isNotNull(), F.struct(F.col(order).alias("o"), e.alias("v"))))
            aggs.append(last["v"].alias(f"_blk_{c.name}"))
    blocks = base.groupBy(*keys, BLOCK).agg(*aggs)

    prior = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        *keys,
        BLOCK,
        *[
            (
                F.sum(f"_blk_{c.name}").over(prior)
                if c.kind == "sum"
                else F.last(f"_blk_{c.name}", ignorenulls=True).over(prior)
            ).alias(f"_in_{c.name}")
            for c in carries
        ],
    )

    out = local.join(carried, [*keys, BLOCK], "left")
    for c in carries:
        loc, cin = F.col(f"_loc_{c.name}"), F.col(f"_in_{c.name}")
        if c.kind == "sum":
            val = F.coalesce(loc, F.lit(0)) + F.coalesce(cin, F.lit(0))
        else:
            val = F.coalesce(loc, cin)
        out = out.withColumn(c.name, val)
    drop = [BLOCK] + list(ev.values())
    drop += [f"_loc_{c.name}" for c in carries] + [f"_in_{c.name}" for c in carries]
    return out.drop(*drop)
