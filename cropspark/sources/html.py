"""Anchors of stored listing pages, extracted inside Spark tasks.

Listing pages are not well-formed XML, so each page is read with the standard library's
forgiving ``html.parser`` in a Python worker: one row per ``<a>`` element that has an
``href`` attribute, numbered from 0 in document order, with entities decoded.  The title is
the anchor's text fragments (nested markup included), each stripped, joined without a
separator; when empty, the stem of the href's last path segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ANCHOR_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType(), False),
        T.StructField("page_no", T.IntegerType(), False),
        T.StructField("link_pos", T.IntegerType(), False),
        T.StructField("href", T.StringType(), False),
        T.StructField("title", T.StringType(), False),
    ]
)


# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Anchors(HTMLParser):
    """Collects the anchors of a page.  One whose end tag is missing ends at the next anchor, or with the
    element that it is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, list[str]]] = []
        self.tags: list[str] = []  # open elements, outermost first
        self.texts: list[str] | None = None  # of the open anchor

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.close_anchor()
            self.texts = []
            href = next((value or "" for name, value in attrs if name == "href"), None)
            if href is not None:
                self.found.append((href, self.texts))
        if tag not in VOID:
            self.tags.append(tag)

    def close_anchor(self):
        if self.texts is not None:
            self.tags.reverse()
            self.tags.remove("a")
            self.tags.reverse()
            self.texts = None

    def handle_endtag(self, tag):
        if tag not in self.tags:
            return
        while True:
            last = self.tags.pop()
            if last == "a":
                self.texts = None
            if last == tag:
                return

    def handle_data(self, data):
        if self.texts is not None:
            self.texts.append(data)


def href_stem(href: str) -> str:
    """Stem of the last non-empty path segment: ``'/a/b/file.xlsx'`` gives ``'file'``."""
    return PurePosixPath(href).stem


def anchors(html: str) -> list[tuple[str, str]]:
    """``(href, title)`` of every anchor with an href, in document order."""
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    out = []
    for href, texts in parser.found:
        title = "".join(t.strip() for t in texts)
        out.append((href, title or href_stem(href)))
    return out


_ARROW = pa.schema(
    [
        ("listing_id", pa.int64()),
        ("page_no", pa.int32()),
        ("link_pos", pa.int32()),
        ("href", pa.string()),
        ("title", pa.string()),
    ]
)


# Anchors after which a batch is passed on.
BATCH_ANCHORS = 4096


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the pages one by one and stream their anchors out in bounded batches."""
    out: list[tuple] = []
    for batch in batches:
        for lid, page, html in zip(batch.column("listing_id"), batch.column("page_no"), batch.column("html")):
            if not html.is_valid:
                continue
            place = lid.as_py(), page.as_py()
            for pos, (href, title) in enumerate(anchors(html.as_py())):
                out.append((*place, pos, href, title))
                if len(out) == BATCH_ANCHORS:
                    yield _to_batch(out)
                    out = []
    if out:
        yield _to_batch(out)


def extract_links(pages: DataFrame) -> DataFrame:
    """``pages(listing_id, page_no, html)`` -> one row per anchor with an href."""
    return pages.select("listing_id", "page_no", "html").mapInArrow(_extract, ANCHOR_SCHEMA)
