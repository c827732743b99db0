"""Near-duplicates by SimHash, found around the words of a covering code.

A fingerprint has one bit for each bit position of the shingle hashes: the value that most shingles
have there.  Similar texts differ in few bits.  Which fingerprints are close is settled at anchor
points, the code words of a perfect code: every value lies within one bit of exactly one anchor, its
home.  A value that differs from another in one bit is therefore within two bits of the other's home,
so each fingerprint is copied to all anchors up to that distance and compared there.

Two fingerprints that differ in three bits differ in at most one bit of either their lower or their
upper 31 bits.  Each of these parts has its own anchors, which keeps the copies few (32 a fingerprint)
and the anchors many (two to the power of 26 a part), whatever the number of documents.

Large groups do not make all their pairs.  Fingerprints with the same home that agree outside the part
are at most two bits apart, so they are linked in a star; only fingerprints of groups that are still
apart are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.llm.texts import per_text
from cropspark.operators.components import connected_components
from cropspark.session import materialize

WORDS = 3
SEED = 42
DISTANCE = 3  # most differing bits of a link; the two parts below are made for it
PART_BITS = 31  # length of the code words
PARTS = (0, 33)  # lowest bit of each part


def fingerprint_of(text: str) -> int:
    """Bits that are set in more than half of the hashes of all runs of three words (lower-case ASCII,
    split at ASCII white space), as a signed integer.  A shorter text is one run; no words give 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(WORDS, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        spans = zip(starts[i : i + (1 << 16)].tolist(), ends[width - 1 :][i : i + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str) -> Column:
    def make() -> Callable[[str], tuple]:
        return lambda t: (fingerprint_of(t),)

    return per_text(make, "bits long")(text)["bits"]


def flips_to_anchors() -> list[list[int]]:
    """For each syndrome, the bits to flip to reach every anchor within two bits, the home first.

    A value is a code word if the numbers (from 1) of its set bits cancel out under exclusive or.  What
    remains of them otherwise, the syndrome, is the number of the one bit that leads home.
    """
    bit = lambda number: 1 << (number - 1)
    pairs = lambda s: [bit(i) | bit(i ^ s) for i in range(1, PART_BITS + 1) if i < i ^ s]
    return [[0]] + [[bit(s), *pairs(s)] for s in range(1, PART_BITS + 1)]


def _anchors(part: Column) -> Column:
    """All anchors within two bits of a part of a fingerprint, its home first."""
    syndrome = F.lit(0)
    for k in range(PART_BITS.bit_length()):
        numbered = sum(1 << (i - 1) for i in range(1, PART_BITS + 1) if i >> k & 1)
        syndrome = syndrome + F.shiftleft(F.bit_count(part.bitwiseAND(F.lit(numbered))) % 2, k)
    flips = F.array(*(F.array(*map(F.lit, row)) for row in flips_to_anchors()))
    return F.transform(F.element_at(flips, syndrome + 1), lambda flip: part.bitwiseXOR(flip.cast("long")))


def _placed(prints: DataFrame) -> DataFrame:
    """Each fingerprint once for each of its parts, with its ``anchors`` and the bits outside (``rest``)."""
    value = lambda low: F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << PART_BITS) - 1))
    parts = [F.struct(F.lit(low).alias("part"), value(low).alias("value"), F.col("print").bitwiseXOR(F.shiftleft(value(low), low)).alias("rest")) for low in PARTS]
    placed = prints.select("*", F.explode(F.array(*parts)).alias("p"))
    return placed.select(*prints.columns, "p.part", "p.rest", _anchors(F.col("p.value")).alias("anchors"))


def near_links(labelled: DataFrame) -> DataFrame:
    """Pairs of fingerprints (``home < print``) within ``DISTANCE`` bits that have different labels.

    The copies at the anchors are many times the rows that Spark's size estimate counts, so they are
    joined by shuffle at any size: sent to all executors they would first have to fit into the driver.
    """
    placed = _placed(labelled)
    homes = placed.select("part", F.col("anchors")[0].alias("anchor"), F.col("print").alias("home"), F.col("label").alias("home_label"))
    guests = placed.select("part", F.explode("anchors").alias("anchor"), "print", "label")
    met = homes.hint("merge").join(guests, ["part", "anchor"]).where((F.col("home") < F.col("print")) & (F.col("home_label") != F.col("label")))
    return met.where(F.bit_count(F.col("home").bitwiseXOR(F.col("print"))) <= DISTANCE).select("home", "print")


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """``print, component`` for every value of the column ``print`` (distinct) that is linked with another."""
    placed = _placed(prints.select("print"))
    # At most 32 values agree in all of this: the anchor and its neighbours.
    stars = placed.groupBy("part", F.col("anchors")[0], "rest").agg(F.min("print").alias("first"), F.collect_set("print").alias("prints"))
    stars = materialize(stars.where("size(prints) > 1").select("first", F.explode("prints").alias("print")).where("first <> print"), "stars")
    groups = connected_components(stars).toDF("print", "component")
    labelled = materialize(prints.join(groups, "print", "left").select("print", F.coalesce("component", "print").alias("label")), "labelled")

    links = near_links(labelled).unionAll(stars)
    return connected_components(links).toDF("print", "component")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Documents whose fingerprints are linked, directly or over others, by ``DISTANCE`` bits or fewer.

    Takes ``doc_id, text`` (further columns are ignored) and gives for every row ``doc_id, fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable.  Texts that are null
    or have no words all have the fingerprint zero and belong together.  Rows without ``doc_id`` link
    others like any row and have a null component only if no row of their group has one.
    """
    prints = materialize(docs.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    known = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = known.join(close_fingerprints(known), "print", "left").withColumn("component", F.coalesce("component", "print"))
    groups = materialize(groups, "fingerprint-groups")
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = prints.join(groups.join(least, "component").select("print", "component_id"), "print")
    return placed.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
