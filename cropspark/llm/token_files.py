"""Token ids in compact binary files.

A file holds the ids of consecutive documents as blocks of up to ``BLOCK`` ids in patched
frame-of-reference form: the smallest id of the block is subtracted, the rest is packed at the
width that most ids need, and the few wider ones stand in an exception list.  A footer indexes the
start of every block and lists the documents with their lengths, so a reader can seek to any
document.  All numbers are little-endian.

    file    = block*, footer, u64 start of the footer, b"TOKPFOR1"
    block   = u32 ids, u32 smallest, u8 width, u32 exceptions, packed ids,
              u32 position of each exception, u32 value of each exception
    footer  = u64 blocks, u64 documents, u64 start of each block,
              i64 number of each document, u8 whether it has one, u64 ids of each document

Tasks write whole files under names of their own and report them; only files reported by tasks
that succeeded are in the returned list, so a repeated task leaves no duplicate.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropspark.llm.tokens import ID, word_encoder
from cropspark.session import materialize

BLOCK = 1 << 16
MAGIC = b"TOKPFOR1"
_HEAD = struct.Struct("<IIBI")


def pack(ids: np.ndarray, percentile: float = 99.0) -> bytes:
    """One block; ids above the ``percentile`` may become exceptions."""
    low = int(ids.min()) if len(ids) else 0
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = max(int(np.percentile(rest, percentile, method="higher")).bit_length(), 1) if len(ids) else 1
    wide = np.flatnonzero(rest >> np.uint32(width - 1) > 1).astype(ID)
    narrow = rest.copy()
    narrow[wide] = 0
    bits = np.unpackbits(narrow.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    return b"".join([_HEAD.pack(len(ids), low, width, len(wide)), np.packbits(bits).tobytes(), wide.tobytes(), rest[wide].astype(ID).tobytes()])


def unpack(data: bytes) -> np.ndarray:
    """The ids of one block."""
    n, low, width, wide = _HEAD.unpack_from(data)
    packed = np.frombuffer(data, np.uint8, -(-n * width // 8), _HEAD.size)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, 32 - width :] = np.unpackbits(packed, count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(ID)
    positions = np.frombuffer(data, ID, wide, _HEAD.size + len(packed))
    ids[positions] = np.frombuffer(data, ID, wide, _HEAD.size + len(packed) + positions.nbytes)
    return ids + np.uint32(low)


def write_file(out: BinaryIO, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(number, ids)`` documents; gives the counts of documents and of ids."""
    numbers, lengths, starts, at = [], [], [], 0
    waiting = bytearray()

    def flush(least: int) -> None:
        nonlocal at
        while len(waiting) >= least:
            block = pack(np.frombuffer(bytes(waiting[: BLOCK * ID.itemsize]), ID))
            del waiting[: BLOCK * ID.itemsize]
            starts.append(at)
            at += out.write(block)

    for number, ids in documents:
        numbers.append(number)
        lengths.append(len(ids) // ID.itemsize)
        waiting += ids
        flush(BLOCK * ID.itemsize)
    flush(1)
    footer = [
        np.array([len(starts), len(numbers), *starts], "<u8"),
        np.array([n or 0 for n in numbers], "<i8"),
        np.array([n is not None for n in numbers], np.uint8),
        np.array(lengths, "<u8"),
    ]
    out.write(b"".join(part.tobytes() for part in footer) + struct.pack("<Q", at) + MAGIC)
    return len(numbers), sum(lengths)


def read_file(file: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order, one block in memory at a time."""
    size = file.seek(0, 2)
    file.seek(size - 16)
    footer_at, magic = struct.unpack("<Q8s", file.read(16))
    if magic != MAGIC:
        raise ValueError("not a token file")
    file.seek(footer_at)
    footer = file.read(size - 16 - footer_at)
    n_blocks, n_docs = np.frombuffer(footer, "<u8", 2).tolist()
    starts = [*np.frombuffer(footer, "<u8", n_blocks, 16).tolist(), footer_at]
    at = 16 + 8 * n_blocks
    numbers = np.frombuffer(footer, "<i8", n_docs, at).tolist()
    there = np.frombuffer(footer, np.uint8, n_docs, at + 8 * n_docs).tolist()
    lengths = np.frombuffer(footer, "<u8", n_docs, at + 9 * n_docs).tolist()
    rest, block = np.empty(0, ID), 0
    for number, known, length in zip(numbers, there, lengths):
        parts, missing = [rest[:length]], length - len(rest)
        rest = rest[length:]
        while missing > 0:
            file.seek(starts[block])
            ids = unpack(file.read(starts[block + 1] - starts[block]))
            parts.append(ids[:missing])
            rest = ids[missing:]
            missing -= len(ids)
            block += 1
        yield number if known else None, np.concatenate(parts)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str]]:
    for batch in batches:
        for number, text in zip(batch.column(0), batch.column(1)):
            yield number.as_py(), text.as_py() or ""


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Encode ``doc_id, text`` and write the ids, each document closed by the id ``end``, to files
    under ``folder`` (a path or URI that all executors reach) in ascending order of ``doc_id``.

    Gives one row a file: ``part`` (its place in the order), ``path``, ``n_docs``, ``n_tokens``.
    A null text has only the closing id; null ``doc_id`` come first.  Further columns are ignored.
    """
    closing = np.array([end], ID).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), word_encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/{part:06d}-{uuid.uuid4().hex}.tok"
        with store.open_output_stream(path) as out:
            n_docs, n_tokens = write_file(out, ((n, encoder.encode(t) + closing) for n, t in _texts(batches)))
        row = [[part], [f"{folder}/{path.rpartition('/')[2]}"], [n_docs], [n_tokens]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64()))],
            ["part", "path", "n_docs", "n_tokens"],
        )

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long"), "token-files")


def read_tokens(files: DataFrame, measure: Callable[[np.ndarray], int] = lambda ids: zlib.crc32(ids.tobytes())) -> DataFrame:
    """Read the files that ``write_tokens`` lists: per document ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``digest``, which ``measure`` makes of its ids."""
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.withColumn("start", F.coalesce(before, F.lit(0)))  # one row a file
    spread = listed.select("path", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "digest"]
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                rows: list[tuple] = []
                with store.open_input_file(name) as file:
                    for number, ids in read_file(file):
                        rows.append((number, start, len(ids), measure(ids)))
                        start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, digest long")
