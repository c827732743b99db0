"""Exact byte-level BPE encoding with reuse of repeated work.

``WordEncoder`` gives the ids of the tokenizers library for whole texts, but asks the library
only once for each distinct word.  The pre-tokenizer of byte-level BPE vocabularies always
starts a new token at a blank that is followed by something other than white space, so a text
may be cut there and the ids of the parts joined.

``ChunkEncoder`` reuses longer passages: a rolling hash over the bytes cuts every text at places
that depend only on the bytes near them, so texts that share a passage share its chunks.  Each
chunk is encoded once.  A chunk ends anywhere, also within a word; the text around each join is
therefore encoded again, from the last certain token start before the join to the first one
after it, where both encodings agree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from tokenizers import Tokenizer

from cropspark.llm.texts import per_text

#: Little-endian unsigned 32-bit, the form in which ids are joined, stored and digested.
ID = np.dtype("<u4")

_CERTAIN_START = re.compile(r" (?=\S)")
_OPEN_BLANK = re.compile(r" (?:\s|\Z)")


def load_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_characters() -> dict[int, int]:
    """The character in which byte-level vocabularies write each byte: printable bytes stand for
    themselves, the others, in order, for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    def __init__(self, path: str, memory: int = 20_000_000):
        """``memory``: characters of remembered words, after which those not met since the last
        such moment are forgotten."""
        self.tokenizer = load_tokenizer(path)
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.memory, self.size = memory, 0
        self.marks: dict[str, bytes] = {}
        self.newline = self._whole("\n")
        self.known: dict[str | tuple, bytes] = {}
        self.older: dict[str | tuple, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, text: str) -> bytes:
        """Ids of a part without inner white space: a blank or none, then letters, then marks.

        The letters and the marks are one piece each for the vocabulary's merges, so letters go
        straight to the model and are shared by all parts that differ in their marks only.
        """
        letters = text.rstrip("!#$%&*,.:;?|")
        if not letters.removeprefix(" ").isalpha():
            return self._whole(text)
        if (ids := self.known.get(("", letters))) is None:
            piece = letters.encode().decode("latin-1").translate(self.characters)
            ids = self.known["", letters] = id_bytes([t.id for t in self.model.tokenize(piece)])
        if marks := text[len(letters) :]:
            if marks not in self.marks:
                self.marks[marks] = self._whole(marks)
            return ids + self.marks[marks]
        return ids

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word with a blank before it."""
        for word in words:
            if (ids := self.older.get(word)) is None:
                lines = word.split("\n")
                if word.split() == lines:
                    ids = self.newline.join(map(self._part, [" " + lines[0], *lines[1:]]))
                else:
                    ids = self._whole(" " + word)
            self.known[word] = ids
            self.size += len(word) + 8

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _OPEN_BLANK.search(text):
            first, *words = _CERTAIN_START.split(text)
        else:
            first, *words = text.split(" ")
        start = self._whole(first) if first else b""
        known = self.known
        try:
            return start + b"".join(map(known.__getitem__, words))
        except KeyError:
            if 2 * self.size > self.memory:
                self.older, self.known, self.marks, self.size = known, {}, {}, 0
            self._learn([w for w in dict.fromkeys(words) if w not in self.known])
            return start + b"".join(map(self.known.__getitem__, words))


class ChunkEncoder:
    def __init__(self, path: str, chunk_bits: int = 10, memory: int = 4_000_000):
        """Chunks have ``2 ** chunk_bits`` bytes on average."""
        self.words = WordEncoder(path, memory)
        self.mask = np.uint32((1 << chunk_bits) - 1 << 32 - chunk_bits)
        self.memory, self.known, self.size = memory, {}, 0

    def chunks(self, text: str) -> list[bytes]:
        """Cut behind each byte where the hash of the last 16 bytes has its top bits clear; a cut
        within a character moves behind it."""
        data = text.encode()
        h = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
        if len(h) < 32:
            return [data]
        factor = 0x01000193
        for width in (1, 2, 4, 8):
            h[width:] += h[:-width] * np.uint32(pow(factor, width, 1 << 32))
        cuts, ends = np.flatnonzero((h * np.uint32(0x9E3779B1)) & self.mask == 0) + 1, []
        for cut in cuts[cuts >= 16].tolist():
            while cut < len(data) and data[cut] & 0xC0 == 0x80:
                cut += 1
            if cut < len(data) and (not ends or cut > ends[-1]):
                ends.append(cut)
        return [data[a:b] for a, b in zip([0, *ends], [*ends, len(data)])]

    def _chunk(self, chunk: bytes) -> tuple[str, bytes | None, str]:
        """Text before the first certain token start, ids up to the last one, text from there."""
        if (found := self.known.get(chunk)) is None:
            text = chunk.decode()
            if first := _CERTAIN_START.search(text):
                last = text.rfind(" ")
                while text[last + 1 : last + 2].strip() == "":
                    last = text.rfind(" ", 0, last)
                found = text[: first.start()], self.words.encode(text[first.start() : last]), text[last:]
            else:
                found = text, None, ""
            if self.size > self.memory:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += 3 * len(chunk)
        return found

    def encode(self, text: str) -> bytes:
        """The same ids as the tokenizers library gives for the whole text."""
        out, open_text = [], ""
        for chunk in self.chunks(text):
            head, ids, tail = self._chunk(chunk)
            open_text += head
            if ids is not None:
                out += [self.words.encode(open_text), ids]
                open_text = tail
        return b"".join([*out, self.words.encode(open_text)])


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    byte_of = {character: byte for byte, character in byte_characters().items()}
    vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
    with open(path, encoding="utf-8") as file:
        added = {t["id"] for t in json.load(file)["added_tokens"]}
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = token.encode() if i in added else bytes(byte_of[ord(c)] for c in token)
    return table


def decode(ids: bytes, table: list[bytes]) -> str:
    """Text of little-endian ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, ID).tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_texts(text: Column | str, tokenizer: str) -> Column:
    """Struct ``ids`` (binary, little-endian unsigned 32-bit) of a text column; a null text has
    none.  ``tokenizer`` is the path of a byte-level BPE file that every executor can open."""
    return per_text(lambda: lambda t, e=chunk_encoder(tokenizer): (e.encode(t),), "ids binary")(text)


def token_digests(text: Column | str, tokenizer: str) -> Column:
    """Struct ``n_tokens, ids_sha256, decoded_sha256`` of a text column: its ids by chunk reuse and
    the text that they decode to.  A null text counts as the empty one."""

    def make():
        encoder, table = chunk_encoder(tokenizer), token_bytes(tokenizer)

        def digest(t: str) -> tuple[int, str, str]:
            ids = encoder.encode(t)
            back = decode(ids, table)
            return len(ids) // ID.itemsize, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest()

        return digest

    return per_text(make, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
