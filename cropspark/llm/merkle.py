"""A Merkle tree over a table of documents, with a proof for every document.

Every document is a leaf.  The leaves of a source, in order of ``doc_id``, are hashed together in runs of
16, the results again, until one hash of the source remains.  The hashes of the sources are hashed
together in the same way, to the root.

Nodes carry the interval of leaf ranks that they cover: ``low`` and the level above the leaves state it,
as the intervals of a level start at multiples of a power of 16.  A node's parent is thus found by a join
on the start of the interval one level up that contains it, and its siblings are what the parent's
interval holds besides its own.  The joins go from the root down, so what all leaves of a run have in
common is attached to the run and not to each leaf.

Ranks come from sorted ranges of rows, runs are groups of 16: no source is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropspark.session import materialize

RUN = 16  # nodes hashed together
_IN_RANGE = 33  # monotonically_increasing_id counts the rows of a partition in its lower 33 bits


def leaf_hash(*values: str | Column) -> Column:
    """SHA-256 over the values: ``-`` for a null, otherwise the length in bytes, a colon and the value."""
    one = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(one((F.col(v) if isinstance(v, str) else v).cast("string")) for v in values)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the hashes ``before`` and ``after`` it, level by level."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def proof_hash(steps: Column) -> Column:
    """SHA-256 over all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s.before, s.after)), ""), 256)


def _with_ranks(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``low``, the rank of each row in its tree (from 0), and ``size``, the rows of the tree.

    The rows are sorted in ranges.  A row's rank is its place among the rows of its tree in the range,
    plus the rows of the tree in earlier ranges.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = materialize(ranges.withColumn("at", F.monotonically_increasing_id()), "ranges")
    ranges = ranges.withColumn("range", F.shiftright("at", _IN_RANGE))
    counts = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranges.join(counts, ["tree", "range"]).withColumn("low", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, from ``leaves`` with ``tree, low, size, hash`` upwards.  The nodes
    above the leaves also hold their children, at most ``RUN``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        inner = levels[-1].where(F.col("size") > width)  # smaller trees have reached their root
        width *= RUN
        runs = inner.groupBy("tree", "size", (F.col("low") - F.col("low") % width).alias("low"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct("low", "hash"))).alias("children"))
        levels.append(materialize(runs.withColumn("hash", F.sha2(F.array_join("children.hash", ""), 256)), "nodes"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, hash`` of the root of every tree."""
    at = lambda k: F.col("size").between(RUN ** (k - 1) + 1 if k else 1, RUN**k)
    roots = [nodes.where(at(k)).select("tree", "hash") for k, nodes in enumerate(levels)]
    out = roots[0]
    for more in roots[1:]:
        out = out.unionAll(more)
    return out


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the columns that ``above`` has for their tree, and their siblings of all levels put
    before its ``steps``."""
    known = [c for c in above.columns if c not in ("tree", "steps")]
    parents = None
    for k in reversed(range(len(levels))):
        nodes, width = levels[k], RUN ** (k + 1)
        placed = nodes.where(F.col("size") <= RUN**k).join(above, "tree")
        if parents is not None:
            inner = nodes.where(F.col("size") > RUN**k).withColumn("parent", F.col("low") - F.col("low") % width)
            over = parents.select("tree", F.col("low").alias("parent"), F.col("children").alias("run"), F.col("steps").alias("upper"), *known)
            inner = inner.join(over, ["tree", "parent"])
            side = lambda wanted: F.array_join(F.transform(F.filter("run", wanted), lambda c: c.hash), "")
            step = F.struct(side(lambda c: c.low < F.col("low")).alias("before"), side(lambda c: c.low > F.col("low")).alias("after"))
            inner = inner.withColumn("steps", F.concat(F.array(step), "upper"))
            placed = placed.unionByName(inner.select(*placed.columns))
        parents = placed
    return parents


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Add to every leaf the hash of its source (``subroot``), the ``root`` and its proof (``steps``).

    Takes ``source, doc_id, leaf``; further columns are kept (those named like the added ones are
    replaced).  ``steps`` has a struct for each level from the leaf to the root: the joined hashes
    ``before`` and ``after`` the node on the way, which ``fold`` puts together again.  Rows without source
    form a source of their own, the first; rows without ``doc_id`` come first in their source.  Rows that
    share a ``doc_id`` follow each other in order of their leaves, so repeated rows change no result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),  # keeps the order of sources
        "doc_id", F.col("leaf").alias("hash"), F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("data"),
    )
    # Materialized, so that all attempts at a task see the same row numbers.
    ranked = _with_ranks(materialize(rows, "leaves"), ["doc_id", "hash", "row"]).select("tree", "low", "size", "hash", "data")
    sources = _levels(materialize(ranked, "ranked-leaves"))
    subroots = _roots(sources).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    top = _levels(_with_ranks(subroots, ["name"]))
    named = _descend(top, _roots(top).select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("steps")))
    above = materialize(named.select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "steps"), "subroots")
    return _descend(sources, above).select("data.*", "subroot", "root", "steps")
