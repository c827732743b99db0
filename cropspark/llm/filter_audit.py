"""How quality filters interact: what each removes, alone and in every order of application.

The words of all documents are counted in a sparse document-term matrix: a row a document, a column a
word.  A task cuts its documents into shards of bounded size and numbers the words of each shard.  The
words of all shards then get their numbers in one dictionary, a table that grows with the corpus and is
joined, never broadcast.  Only the distinct words of a shard are exchanged, not those of each document.

The sum of a row is the number of words of the document, its entries are the distinct words.  With them
and the remaining flags, documents that fail the same filters are counted together, so the orders of the
filters are tried on a few sums and not on documents.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropspark.session import materialize

#: A: few words.  B: repetitive.  C: many capitals.  D: markup or code.  E: copy of an earlier document.
FILTERS = "ABCDE"
SHARD_WORDS = 1 << 20  # a shard ends with the document that reaches this number of words

_CAPITALS = string.ascii_uppercase.encode()
_SYMBOLS = re.compile(r"[#$%&*|]")
_ROW = pa.struct([("doc_id", pa.int64()), ("source", pa.string()), ("chars", pa.int64()), ("capitals", pa.int64()), ("symbols", pa.bool_()), ("digest", pa.binary())])
_SHARD = "rows array<struct<doc_id:long,source:string,chars:long,capitals:long,symbols:boolean,digest:binary>>, starts array<long>, columns array<int>, counts array<int>, words array<binary>"


def _shard(rows: list[dict], words: list[bytes], lengths: list[int]) -> pa.RecordBatch:
    """One shard in compressed rows: the entries of row i are those from ``starts[i]`` to ``starts[i + 1]``."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = max(len(coded.dictionary), 1)
    cells = np.repeat(np.arange(len(rows)), lengths) * distinct + coded.indices.to_numpy()
    cells, counts = np.unique(cells, return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(rows) + 1) * distinct)
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    columns = [one(rows, _ROW), one(starts, pa.int64()), one((cells % distinct).astype(np.int32), pa.int32()), one(counts.astype(np.int32), pa.int32())]
    words = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
    return pa.RecordBatch.from_arrays([*columns, words], ["rows", "starts", "columns", "counts", "words"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, words, lengths = [], [], []
    for batch in batches:
        for doc_id, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            raw = text.encode()
            found = raw.split()
            rows.append({
                "doc_id": doc_id, "source": source, "chars": len(text), "capitals": len(raw) - len(raw.translate(None, _CAPITALS)),
                "symbols": _SYMBOLS.search(text) is not None, "digest": hashlib.blake2b(raw, digest_size=16).digest(),
            })
            words += found
            lengths.append(len(found))
            if len(words) >= SHARD_WORDS:
                yield _shard(rows, words, lengths)
                rows, words, lengths = [], [], []
    if rows:
        yield _shard(rows, words, lengths)


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``doc_id, source, text``, and its dictionary ``word_id, word``.

    Each row of the matrix is a shard: ``rows`` describes its documents; ``starts``, ``columns`` (positions
    in ``word_ids``) and ``counts`` hold its entries in compressed rows.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    shards = narrow.mapInArrow(_shards, _SHARD).withColumn("shard", F.monotonically_increasing_id())
    shards = materialize(shards, "shards")
    words = shards.select("shard", F.posexplode("words").alias("column", "word"))
    dictionary = words.select("word").distinct().withColumn("word_id", F.monotonically_increasing_id())
    dictionary = materialize(dictionary, "dictionary")
    # As many numbers as the shard has distinct words.
    ids = words.join(dictionary, "word").groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("column", "word_id"))).alias("ids"))
    matrix = shards.drop("words").join(ids, "shard", "left").withColumn("word_ids", F.col("ids.word_id")).drop("ids")
    return matrix, dictionary.select("word_id", "word")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` of every document and ``failed``, the sum of the bits of the filters it fails (1
    for A, 2 for B, 4 for C and so on)."""
    matrix, _ = term_matrix(docs)
    entries = F.transform(F.slice("starts", 2, F.size("rows")), lambda end, i: F.slice("counts", F.get("starts", i).cast("int") + 1, (end - F.get("starts", i)).cast("int")))
    rows = matrix.select(F.explode(F.arrays_zip(F.col("rows").alias("row"), entries.alias("counts"))).alias("r"))
    words, distinct = F.aggregate("r.counts", F.lit(0).cast("long"), lambda n, c: n + c), F.size("r.counts")
    rows = materialize(rows.select("r.row.*", words.alias("n_words"), distinct.alias("n_distinct")), "measured")
    # The first document of each text, found again by its id: a text of many copies is no hot key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    rows = rows.join(first, ["digest", "doc_id"], "left")
    fails = ["n_words < 50", "100 * n_distinct < 65 * n_words", "100 * capitals > 5 * chars", "symbols", "doc_id IS NOT NULL AND original IS NULL"]
    return rows.select("doc_id", "source", F.expr(" + ".join(f"{1 << i} * int({f})" for i, f in enumerate(fails))).alias("failed"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of the five filters for every source, order of the filters and step of that order.

    Takes documents (``doc_id, source, text``) and ``labels`` (``doc_id, quality, toxic``; of repeated rows
    the largest values count); further columns are ignored.  A null text counts as empty, a null source as
    the empty string.  A text is a copy if a smaller ``doc_id`` has the same; rows without ``doc_id``, or
    with the same one, are no copies of each other.  An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = failed_filters(docs).join(marks, "doc_id", "left")
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    alike = marked.groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed").agg(
        F.count(F.lit(1)).alias("n"), count(F.col("quality") == 1).alias("good"), count(F.col("toxic") == 1).alias("bad")
    )
    alike = materialize(alike, "alike")
    # Of the filters that a document fails, each comes first in the same share of all orders.
    orders = list(permutations(range(len(FILTERS))))
    steps = [("".join(FILTERS[f] for f in order), k + 1, 1 << f, sum(1 << g for g in order[:k])) for order in orders for k, f in enumerate(order)]
    table = F.from_json(F.lit(str([{"filter_order": o, "step": k, "bit": b, "earlier": e} for o, k, b, e in steps]).replace("'", '"')), "array<struct<filter_order:string,step:int,bit:int,earlier:int>>")
    tried = alike.select("*", F.inline(table))
    total = lambda amount, condition, name: F.sum(F.when(F.expr(condition), F.expr(amount)).otherwise(0)).cast("long").alias(name)
    here = "failed & bit > 0 AND failed & earlier = 0"
    return tried.groupBy("part", "filter_order", "step").agg(
        total("n", "failed & (earlier | bit) = 0", "kept"),
        total("n", here, "removed"),
        total("n", "failed & bit > 0 AND failed & earlier > 0", "redundant"),
        total("n", "failed = bit", "unique_fails"),
        total("good", here, "good_lost"),
        total("bad", here, "toxic_lost"),
        total(f"n * {len(orders)} div bit_count(failed)", "failed & bit > 0", "shapley"),
    )
