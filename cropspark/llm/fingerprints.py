"""Document fingerprints as a homomorphic multiset hash of paragraphs.

Every paragraph (line) is hashed to a wide vector of 32-bit numbers, and a document's fingerprint
is the sum of its paragraphs' vectors modulo 2**32.  The order of paragraphs does not matter, and a
paragraph can be added to or taken from a stored fingerprint without the document.

The vector has two parts.  The first eight numbers are the SHA-256 digest of the paragraph: equal
sums mean equal multisets of paragraphs.  The others count, for each of 64 random yes/no questions,
the clauses of the paragraph that answer yes, after the number of clauses; from these sums the
likeness of two documents can be estimated.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = 8
_LOW = 0xFFFFFFFF
# Two counts share a long: 32 longs hold the 64 counts.
_PAIR = 0x0000000100000001
_CLAUSE_END = r"(?<=[^\p{L}\s])\s+"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column as an array of longs; null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    digests = F.transform(F.split(text, "\n", -1), lambda p: F.sha2(p, 256))
    clauses = F.transform(F.split(text, rf"\n|{_CLAUSE_END}", -1), lambda c: F.xxhash64(c))

    def vector(hashes: Column) -> Column:
        def exact(i: int) -> Column:
            part = lambda digest: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            return F.aggregate(hashes.digests, F.lit(0).cast("long"), lambda s, d: (s + part(d)).bitwiseAND(F.lit(_LOW)))

        def count(i: int) -> Column:
            return F.aggregate(hashes.clauses, F.lit(0).cast("long"), lambda s, c: s + F.shiftright(c, i).bitwiseAND(F.lit(_PAIR)))

        return F.array(*map(exact, range(EXACT)), F.size(hashes.clauses).cast("long"), *map(count, range(32)))

    # Within a lambda the hashes are a variable; as expressions they would be computed for each sum.
    once = F.array(F.struct(digests.alias("digests"), clauses.alias("clauses")))
    return F.get(F.transform(once, vector), F.lit(0))


def _combine(a: Column, b: Column, sign: int) -> Column:
    def both(x: Column, y: Column) -> Column:
        low = (x.bitwiseAND(F.lit(_LOW)) + sign * y.bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(_LOW))
        high = (F.shiftrightunsigned(x, 32) + sign * F.shiftrightunsigned(y, 32)).bitwiseAND(F.lit(_LOW))
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.zip_with(a, b, both)


def add(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return _combine(a, b, 1)


def remove(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of ``a`` without those of ``b``, which it must hold."""
    return _combine(a, b, -1)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine (0 to 1) of the clause counts of two fingerprints, within about 0.12."""

    def answers(f: Column) -> Column:
        n = F.element_at(f, EXACT + 1)
        counts = F.slice(f, EXACT + 2, 32)
        halves = F.concat(F.transform(counts, lambda x: x.bitwiseAND(F.lit(_LOW))), F.transform(counts, lambda x: F.shiftrightunsigned(x, 32)))
        return F.transform(halves, lambda x: (2 * x - n).cast("double"))

    def total(products: Column) -> Column:
        return F.aggregate(products, F.lit(0.0), lambda s, x: s + x)

    x, y = answers(a), answers(b)
    norms = F.sqrt(total(F.transform(x, lambda v: v * v)) * total(F.transform(y, lambda v: v * v)))
    cosine = total(F.zip_with(x, y, lambda v, w: v * w)) / F.greatest(norms, F.lit(1e-9))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the row that follows in the order of ``key`` (a long;
    null comes first); the last row is followed by the first.

    The order is cut at quantiles of the key into many ranges, each a window of its own.  The
    first row of a range also stands at the end of the range before it.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key), F.lit(-(2**63)))
    cuts = F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 100 * ranges)
    least, inner = docs.agg(F.min(place), cuts).first()
    starts = sorted({least, *(inner or [])}) if least is not None else [0]
    # Binary search for the last start that is not above the key.
    listed = f"array({', '.join(f'bigint({s!r})' if s >= 0 else f'bigint(\'{s}\')' for s in starts)})"
    found = F.expr(
        f"aggregate(sequence({len(starts).bit_length()}, 0, -1), 0, (at, bit) -> "
        f"if(coalesce(get({listed}, at + shiftleft(1, bit)) <= _place, false), at + shiftleft(1, bit), at))"
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(*columns).alias("own"), place.alias("_place")).withColumn("range", found)
    before = F.pmod(F.col("range") - 1, F.lit(len(starts)))
    own = F.struct(F.col("range"), F.lit(False).alias("extra"))
    first = F.expr(f"get({listed}, range) = _place")
    rows = rows.withColumn("at", F.explode(F.when(first, F.array(own, F.struct(before.alias("range"), F.lit(True).alias("extra")))).otherwise(F.array(own))))
    order = Window.partitionBy("at.range").orderBy("at.extra", "_place")
    return rows.withColumn("next", F.lead("own").over(order)).where("NOT at.extra").select("row.*", "next")
