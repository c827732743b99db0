"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix consists of blocks of equally many words.  A source with the target ``t`` competes for the
``q``-th block with the quotient ``t / (q + 1/2)``, and the highest quotients win; taking every
quotient of at least the block size is the same as rounding ``t / block`` to the nearest number.
The same rule over growing parts of the mix gives the quota of each output shard.

Within a source the documents stand in a seeded random order and their words are cut into blocks.
The shards draw their quotas of blocks one after the other, at even distances from a seeded start, so
that each block is drawn equally often, give or take one.  What a document gives to a shard follows by
arithmetic on its position, so nothing is sorted or gathered per source beyond bounded buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropspark.operators.ordering import with_global_rank
from cropspark.session import materialize

BLOCK_WORDS = 64
SHARDS = 16
_BLANKS = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    body = F.btrim(text, F.lit(_BLANKS))
    return F.when(F.coalesce(body, F.lit("")) == "", 0).otherwise(F.size(F.split(body, r"[\x20\x09-\x0D]+"))).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in code point order and null last, the ``weights`` again and again."""
    ranked = with_global_rank(sources, F.struct(F.col("source").isNull().alias("last"), "source"), "place")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)).drop("place")


def with_targets(sources: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Add ``target``: words to take of each source (``source, source_size, weight``).

    The targets share ``share`` times all words by weight, but none exceeds ``repeats`` times its
    source's size; what is left over goes to the others by weight, until all fit.
    """
    cap, level, full = F.col("source_size") * repeats, 0.0, -1
    while True:
        at_cap = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("size"),
            F.count(F.when(at_cap, 1)).alias("full"),
            F.coalesce(F.sum(F.when(at_cap, cap)), F.lit(0)).alias("fixed"),
            F.sum(F.when(~at_cap, F.col("weight"))).alias("open"),
        ).first()
        if row.full == full or not row.open:
            break
        level, full = (share * row.size - row.fixed) / row.open, row.full
    return sources.withColumn("target", F.when(at_cap, cap).otherwise(F.lit(level) * F.col("weight")).cast("double"))


def block_words(source_size: Column, largest: int = BLOCK_WORDS) -> Column:
    """Words of a block: ``largest``, less for a source that has few such blocks, so that rounding to whole
    blocks stays small against its target."""
    return F.greatest(F.least(F.floor(source_size / largest), F.lit(largest)), F.lit(1)).cast("long")


def shard_quotas(targets: DataFrame, shards: int = SHARDS, block: int | str = BLOCK_WORDS) -> DataFrame:
    """``source, shard, blocks, upto``: the whole number of blocks of each source in each shard, and in
    it and all shards before.  The first shards together always hold the Sainte-Laguë apportionment of
    their part of the mix."""
    words = F.col(block) if isinstance(block, str) else F.lit(block)
    upto = lambda shard: F.floor(F.col("target") * shard / (shards * F.col("words")) + 0.5)
    each = targets.select("source", "target", words.alias("words"), F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
    return each.select("source", "shard", (upto(F.col("shard")) - upto(F.col("shard") - 1)).alias("blocks"), upto(F.col("shard")).alias("upto"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, seed: int = 1, block: int = BLOCK_WORDS, buckets: int = 1024, shards: int = SHARDS) -> DataFrame:
    """How much of each document the mix takes.

    Takes ``doc_id, source, text`` and gives ``doc_id, size`` (words), ``source_size, target``,
    ``taken`` (words in the mix, repeats counted, at most twice the size), ``shards`` (the words that
    each shard takes of it, for shards that take any) and ``copies`` (how often the whole document
    appears when documents are not cut: as often as its middle word).  A null source is a source of its
    own; a text without words has the size 0 and nothing is taken.  Rows without ``doc_id`` are placed by
    their text.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place"))
    sized = materialize(sized.withColumn("bucket", F.pmod("place", F.lit(buckets))), "sizes")
    starts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("bucket_start", F.coalesce(before, F.lit(0)))

    sources = rotating_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = with_targets(materialize(sources, "sources"), share).withColumn("block", block_words(F.col("source_size"), block))
    quotas = shard_quotas(sources, shards, "block").groupBy("source").agg(F.sum("blocks").alias("quota"), F.array_sort(F.collect_list(F.struct("shard", "blocks", "upto"))).alias("quotas"))
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    sources = sources.join(quotas, same(sources, quotas)).drop(quotas["source"])
    sources = sources.withColumn("blocks", F.greatest(F.ceil(F.col("source_size") / F.col("block")), F.lit(1)))
    placed = starts.join(sources, same(starts, sources)).drop(sources["source"])

    inner = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    rows = sized.withColumn("inner_start", F.coalesce(inner, F.lit(0)))
    rows = rows.join(placed, same(rows, placed) & (rows["bucket"] == placed["bucket"])).drop(placed["source"]).drop(placed["bucket"])

    rows = rows.withColumn("start", F.expr("bucket_start + inner_start")).withColumn("first", F.expr("start div block"))
    rows = rows.withColumn("last", F.expr("greatest(start + size - 1, start) div block")).withColumn("middle", F.expr("(start + size div 2) div block"))
    # The draws of a source are numbered; drawn(j) of them fall on its first j blocks.
    phase = f"pmod(xxhash64({seed}, source), blocks)"
    drawn = lambda j: F.expr(f"(cast({j} as decimal(19,0)) * quota + {phase}) div blocks")
    ends = {"d0": "first", "d1": "first + 1", "d2": "greatest(last, first + 1)", "d3": "last + 1"}
    rows = rows.select("*", *(drawn(j).alias(name) for name, j in ends.items()), (drawn("middle + 1") - drawn("middle")).cast("int").alias("copies"))
    # The first and last block of a document may reach beyond it.
    rows = rows.withColumn("head", F.expr("least(start + size, block * (first + 1)) - start")).withColumn("tail", F.expr("start + size - block * last"))
    within = lambda draw, low, high: F.greatest(F.least(draw, F.col(high)) - F.col(low), F.lit(0))
    words = lambda draw: within(draw, "d0", "d1") * F.col("head") + within(draw, "d1", "d2") * F.col("block") + within(draw, "d2", "d3") * F.col("tail")
    shares = F.transform("quotas", lambda q: F.struct(q.shard.alias("shard"), (words(q.upto) - words(q.upto - q.blocks)).cast("long").alias("words")))
    return rows.select(
        "doc_id", "size", "source_size", "target", words(F.col("d3")).cast("long").alias("taken"),
        F.filter(shares, lambda s: s.words > 0).alias("shards"), "copies",
    )
