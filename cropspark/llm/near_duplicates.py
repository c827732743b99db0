"""Near-duplicate documents by circulant MinHash with exact verification.

A document is the set of its distinct word shingles.  Two permutations generate its whole MinHash
signature: the first scatters the shingles over a fixed universe, the second, read from a position
shifted by one for each coordinate, ranks them.  Documents that agree in a band of coordinates are
candidates; a link counts only after the full sets were compared.

Large groups do not make all their pairs:

1. Documents with equal sets form one class, represented by its smallest ``doc_id``.
2. In every bucket of a band, the representatives are compared with one pivot only: the member
   that shares the most buckets with others, which in a group of edited copies is close to all.
3. Members of a bucket that are still in different components are compared by a prefix filter:
   two sets as similar as required must share one of their rarest shingles, and early enough in
   the order of rareness.  Copies that differ too much have rare shingles of their own and meet
   nobody, so this step loses no link and stays small.

Documents must agree in two bands to be compared at all.  One common band is what many documents with
a passage in common have, and their full sets are the costly part of a comparison.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropspark.llm.texts import per_text
from cropspark.operators.components import connected_components
from cropspark.session import materialize

WORDS = 5
UNIVERSE_BITS = 20
ROWS = 6  # coordinates of a band
MISSED = 1e-5  # accepted probability that a pair just similar enough agrees in fewer than two bands
MOST_BROADCAST = 1 << 21  # ids of 8 bytes sent to every executor
_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_needed(percent: int) -> int:
    """Bands for which a pair with a similarity of ``percent`` is missed no more often than ``MISSED``."""
    agree = (min(percent, 99) / 100) ** ROWS
    missed = lambda bands: (1 - agree) ** (bands - 1) * (1 - agree + bands * agree)
    return next(bands for bands in itertools.count(2) if missed(bands) <= MISSED)


def shingles(text: str, width: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit codes of the runs of ``width`` words (lower-case ASCII, split at
    ASCII white space); a shorter text is one shingle, a text without words has none."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(31))) * _MIX + codes[i : i + n]
    return np.unique(out)


class Signer:
    """Circulant MinHash signatures, cut into hashed bands."""

    def __init__(self, bands: int, rows: int = ROWS, seed: int = 1):
        self.bands, self.rows = bands, rows
        self.shifts = np.arange(bands * rows)
        ranks = np.random.default_rng(seed).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        self.ranks = np.concatenate([ranks, ranks[: len(self.shifts)]])  # saves the modulo of the shift

    def bands_of(self, codes: np.ndarray) -> list[int]:
        scattered = ((codes * _MIX) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
        least = np.full(len(self.shifts), np.iinfo(np.uint32).max, np.uint32)
        for i in range(0, len(scattered), 2048):
            np.minimum(least, self.ranks[scattered[i : i + 2048, None] + self.shifts].min(0), out=least)
        out = np.arange(self.bands, dtype=np.uint64)
        for column in least.reshape(self.bands, self.rows).T.astype(np.uint64):
            out = (out ^ (out >> np.uint64(29))) * _MIX + column
        return out.view(np.int64).tolist()


def sketch(text: Column | str, bands: int) -> Column:
    """Struct ``n_shingles, set_key`` (equal for equal sets), ``bands`` (none without words)."""

    def make() -> Callable[[str], tuple]:
        signer = Signer(bands)

        def one(t: str) -> tuple:
            codes = shingles(t)
            key = hashlib.blake2b(codes.tobytes(), digest_size=16).digest()
            return len(codes), key, signer.bands_of(codes) if len(codes) else []

        return one

    return per_text(make, "n_shingles long, set_key binary, bands array<long>")(text)


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rep, codes``: the full sets of the wanted documents."""
    wanted = materialize(wanted.toDF("doc_id").distinct(), "wanted")
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)  # otherwise all texts are shuffled to find a few of them
    codes = per_text(lambda: lambda t: (shingles(t).view(np.int64).tolist(),), "codes array<long>")("text")
    found = docs.select("doc_id", "text").join(wanted, "doc_id").select(F.col("doc_id").alias("rep"), codes.alias("s"))
    return found.select("rep", "s.codes").dropDuplicates(["rep"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = pairs.join(sets.select(F.col("rep").alias("a"), F.col("codes").alias("a_codes")), "a")
    both = left.join(sets.select(F.col("rep").alias("b"), F.col("codes").alias("b_codes")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("a_codes", "b_codes")).alias("shared"), (F.size("a_codes") + F.size("b_codes")).alias("sizes"))
    return shared.where(f"100 * shared >= {percent} * (sizes - shared)").select("a", "b")


def _members(classes: DataFrame) -> DataFrame:
    """``bucket, rep, n, members`` for every representative in a bucket with others."""
    # Dealt by bucket once, for the count and for the search.
    banded = classes.select("rep", F.explode("bands").alias("bucket")).repartition("bucket")
    buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return banded.join(buckets, "bucket").join(classes.select("rep", "n"), "rep")


def _star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member of a bucket with the bucket's pivot, if the two share another bucket."""
    weight = members.groupBy("rep").agg(F.sum("members").alias("weight"))
    weighed = members.join(weight, "rep")
    pivots = weighed.groupBy("bucket").agg(F.max(F.struct("weight", -F.col("rep"), "n")).alias("top"))
    pivots = pivots.select("bucket", (-F.col("top.col2")).alias("pivot"), F.col("top.n").alias("pivot_n"))
    pairs = members.join(pivots, "bucket").where(f"rep <> pivot AND 100 * least(n, pivot_n) >= {percent} * greatest(n, pivot_n)")
    pairs = pairs.select("rep", "pivot").distinct()
    places = members.select("bucket", "rep")
    shared = pairs.join(places, "rep").join(places.withColumnRenamed("rep", "pivot"), ["bucket", "pivot"])
    often = shared.groupBy("rep", "pivot").agg(F.count(F.lit(1)).alias("shared")).where("shared > 1")
    return often.select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b")).distinct()


def _apart(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs with several labels, with the label that is ``most`` frequent there."""
    labels = rows.groupBy(key, "label").agg(F.count(F.lit(1)).alias("n"))
    most = labels.groupBy(key).agg(F.max(F.struct("n", "label")).alias("top"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    return rows.join(most.select(key, F.col("top.label").alias("most")), key)


def _pending(members: DataFrame, components: DataFrame) -> DataFrame:
    """``rep, label`` of the members that twice met one of another component in a bucket of three or more."""
    label = F.coalesce("component", "rep").alias("label")
    labelled = members.where("members > 2").join(components.withColumnRenamed("node", "rep"), "rep", "left").select("bucket", "rep", label)
    return _apart(labelled, "bucket").groupBy("rep", "label").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("rep", "label")


def _prefix_pairs(pending: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be similar."""
    codes = materialize(sets.join(pending, "rep").select("rep", "label", F.size("codes").alias("n"), F.explode("codes").alias("shingle")), "shingles")
    counts = codes.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    rank = F.row_number().over(Window.partitionBy("rep").orderBy("holders", "shingle")) - 1
    prefix = codes.join(counts, "shingle").withColumn("rank", rank).where(f"holders > 1 AND 100 * (n - rank) >= {percent} * n")
    prefix = materialize(_apart(materialize(prefix.select("shingle", "rep", "label", "n", "rank"), "prefixes"), "shingle"), "prefixes-apart")
    # Holders of a shingle that are nearly all in one component are compared with the others only.
    a, b = prefix.where("label <> most").alias("a"), prefix.alias("b")
    # Similar sets share at least percent / (100 + percent) of their summed sizes.
    enough = f"{100 + percent} * least(a.n - a.rank, b.n - b.rank) >= {percent} * (a.n + b.n)"
    met = a.join(b, F.expr(f"a.shingle = b.shingle AND a.label <> b.label AND {enough}"))
    return met.select(F.least("a.rep", "b.rep").alias("a"), F.greatest("a.rep", "b.rep").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent``.

    Takes ``doc_id, text`` (further columns are ignored) and gives ``doc_id, n_shingles,
    component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` (whether it is the
    document's own).  Texts without words are linked with nothing.  A row without ``doc_id`` is in
    no group: its component is null and it is kept.
    """
    sketches = materialize(docs.select("doc_id", sketch("text", bands_needed(percent)).alias("s")).select("doc_id", "s.*"), "sketches")
    known = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    classes = materialize(classes, "classes")
    members = materialize(_members(classes), "members")
    pairs = materialize(_star_pairs(members, percent), "pairs")
    # The texts are read again once, for all sets that one of the two searches may need.
    often = members.where("members > 2").groupBy("rep").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    sets = materialize(_shingle_sets(docs, pairs.select("a").unionAll(pairs.select("b")).unionAll(often.select("rep"))), "sets")
    links = materialize(_verified(pairs, sets, percent), "links")
    pending = materialize(_pending(members, connected_components(links)), "pending")
    more = _verified(_prefix_pairs(pending, sets, percent), sets, percent)
    components = connected_components(links.unionAll(more)).withColumnRenamed("node", "rep")

    ends = classes.join(components, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("group"))
    placed = sketches.join(ends, "set_key", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")))
    return placed.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
