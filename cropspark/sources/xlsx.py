"""Decode workbook files into typed sheet rows inside Spark tasks.

Spark has no Excel source, so each ``.xlsx`` (a ZIP of XML parts) is decoded in a Python
worker with the standard library and streamed back as Arrow batches of
``(path, row_idx, width, cells, error)``.  One file is decoded by one task; its rows are
produced incrementally (``iterparse``), so memory stays bounded by the batch size rather than
the sheet size.  A file that cannot be opened yields a single row with ``error`` set and no
cells, so bad files are isolated without failing the job.

Only the active sheet is read (the workbook view's ``activeTab``, else the first sheet).
Rows run from 1 to the sheet's declared last row (or the last row holding a cell when none is
declared); the width is the declared last column, or 10 when undeclared or under 4.  Cells
are text (shared, inline and rich strings, formula strings, error values), numbers (booleans
as 1 or 0) or dates (numbers styled with a date or time format, converted with the 1900 or
1904 date system, time dropped).  Formulas contribute their cached values.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropspark.functions.cells import CELLS

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("row_idx", T.IntegerType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("cells", CELLS, True),
        T.StructField("error", T.StringType(), True),
    ]
)

DEFAULT_WIDTH = 10
MIN_WIDTH = 4
# What a damaged, truncated or encrypted ZIP container raises while it is read.
ZIP_ERRORS = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError)
ROWS_PER_BATCH = 4096

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
EPOCH_1900 = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)

_REF_RE = re.compile(r"^\$?([A-Za-z]{1,3})\$?(\d+)$")
_FMT_STRIP_RE = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?:[^\]]*)\]')


class WorkbookError(Exception):
    """The file is not a readable workbook."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _split_ref(ref: str) -> tuple[int, int] | None:
    m = _REF_RE.match(ref.strip())
    if not m:
        return None
    return _col_number(m.group(1)), int(m.group(2))


def is_date_format(code: str) -> bool:
    """A number format shows a date or time when, outside quotes, escapes and brackets, it
    uses a day, month, year, hour or second token (elapsed-time brackets count)."""
    if re.search(r"\[(h+|m+|s+)\]", code, re.IGNORECASE):
        return True
    section = _FMT_STRIP_RE.sub("", code.split(";")[0])
    return re.search(r"[dmyhs]", section, re.IGNORECASE) is not None


def _read_part(zf: zipfile.ZipFile, name: str) -> bytes:
    try:
        return zf.read(name)
    except KeyError as exc:
        raise WorkbookError(f"missing part {name}") from exc
    except ZIP_ERRORS as exc:
        raise WorkbookError(f"unreadable part {name}: {exc}") from exc


def _text_of(elem: ET.Element) -> str:
    """Text of a string item: plain ``t`` or rich-text runs joined (phonetic runs skipped)."""
    parts = []
    for child in elem:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


class _Workbook:
    def __init__(self, data: bytes):
        try:
            self.zf = zipfile.ZipFile(io.BytesIO(data))
        except (zipfile.BadZipFile, ValueError, OSError) as exc:
            raise WorkbookError(f"not a zip container: {exc}") from exc
        names = {n for n in self.zf.namelist()}
        if "xl/workbook.xml" not in names:
            raise WorkbookError("missing xl/workbook.xml")
        try:
            wb = ET.fromstring(_read_part(self.zf, "xl/workbook.xml"))
        except ET.ParseError as exc:
            raise WorkbookError(f"unreadable workbook.xml: {exc}") from exc
        self.epoch = EPOCH_1900
        sheets: list[str] = []
        active = 0
        for el in wb.iter():
            tag = _local(el.tag)
            if tag == "workbookPr" and el.get("date1904", "").lower() in ("1", "true"):
                self.epoch = EPOCH_1904
            elif tag == "workbookView" and el.get("activeTab") is not None:
                try:
                    active = int(el.get("activeTab"))
                except ValueError:
                    active = 0
            elif tag == "sheet":
                rid = next((v for k, v in el.attrib.items() if _local(k) == "id"), None)
                sheets.append(rid)
        if not sheets:
            raise WorkbookError("workbook has no sheets")
        if not 0 <= active < len(sheets):
            active = 0
        self.sheet_part = self._resolve(sheets[active], names)
        self.shared = self._shared_strings(names)
        self.date_styles = self._date_styles(names)

    def _resolve(self, rid: str | None, names: set[str]) -> str:
        rels_name = "xl/_rels/workbook.xml.rels"
        target = None
        if rels_name in names and rid:
            try:
                rels = ET.fromstring(_read_part(self.zf, rels_name))
            except ET.ParseError as exc:
                raise WorkbookError(f"unreadable relationships: {exc}") from exc
            for rel in rels:
                if rel.get("Id") == rid:
                    target = rel.get("Target")
        if target is None:
            raise WorkbookError("active sheet not found")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        if part not in names:
            raise WorkbookError(f"missing sheet part {part}")
        return part

    def _shared_strings(self, names: set[str]) -> list[str]:
        name = "xl/sharedStrings.xml"
        if name not in names:
            return []
        try:
            root = ET.fromstring(_read_part(self.zf, name))
        except (ET.ParseError, WorkbookError):
            return []  # the workbook still opens; cells that refer to these texts are blank
        return [_text_of(si) for si in root if _local(si.tag) == "si"]

    def _date_styles(self, names: set[str]) -> set[int]:
        name = "xl/styles.xml"
        if name not in names:
            return set()
        try:
            root = ET.fromstring(_read_part(self.zf, name))
        except (ET.ParseError, WorkbookError):
            return set()  # the workbook still opens; dates stay numbers
        custom: dict[int, str] = {}
        xfs: list[int] = []
        for el in root:
            tag = _local(el.tag)
            if tag == "numFmts":
                for f in el:
                    try:
                        custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
                    except (TypeError, ValueError):
                        continue
            elif tag == "cellXfs":
                for xf in el:
                    try:
                        xfs.append(int(xf.get("numFmtId", "0")))
                    except ValueError:
                        xfs.append(0)
        out = set()
        for i, fmt in enumerate(xfs):
            if fmt in custom:
                if is_date_format(custom[fmt]):
                    out.add(i)
            elif fmt in BUILTIN_DATE_FORMATS:
                out.add(i)
        return out

    def _cell(self, c: ET.Element) -> tuple[str | None, float | None, dt.date | None]:
        t = c.get("t", "n")
        v = None
        inline = None
        for child in c:
            tag = _local(child.tag)
            if tag == "v":
                v = child.text
            elif tag == "is":
                inline = _text_of(child)
        if t == "inlineStr":
            return (inline, None, None) if inline is not None else (None, None, None)
        if v is None:
            return (None, None, None)
        if t == "s":
            try:
                return (self.shared[int(v)], None, None)
            except (ValueError, IndexError):
                return (None, None, None)
        if t in ("str", "e"):
            return (v, None, None)
        if t == "b":
            return (None, 1.0 if v.strip() in ("1", "true") else 0.0, None)
        if t == "d":
            try:
                return (None, None, dt.date.fromisoformat(v.strip()[:10]))
            except ValueError:
                return (v, None, None)
        try:
            num = float(v)
        except ValueError:
            return (v, None, None)
        style = c.get("s")
        if style is not None and style.isdigit() and int(style) in self.date_styles:
            try:
                return (None, None, self.epoch + dt.timedelta(days=int(num // 1)))
            except (OverflowError, ValueError):
                return (None, num, None)
        return (None, num, None)

    def rows(self) -> tuple[int, Iterator[tuple[int, dict[int, tuple]]], int | None]:
        """(width, iterator of (row number, {column: cell}), declared last row)."""
        # Read the sheet once to its end, so that a damaged one gives no rows at all.
        with self.zf.open(self.sheet_part) as fh:
            expat.ParserCreate().ParseFile(fh)
        declared_cols = None
        declared_rows = None
        # The dimension element comes before the sheet data; read just far enough to find it.
        with self.zf.open(self.sheet_part) as fh:
            for event, el in ET.iterparse(fh, events=("start",)):
                tag = _local(el.tag)
                if tag == "dimension":
                    ref = (el.get("ref") or "").split(":")[-1]
                    cr = _split_ref(ref) if ref else None
                    if cr:
                        declared_cols, declared_rows = cr
                    break
                if tag == "sheetData":
                    break
        width = declared_cols if declared_cols and declared_cols >= MIN_WIDTH else DEFAULT_WIDTH

        def gen() -> Iterator[tuple[int, dict[int, tuple]]]:
            last_row = 0
            with self.zf.open(self.sheet_part) as fh:
                for event, el in ET.iterparse(fh, events=("end",)):
                    if _local(el.tag) != "row":
                        continue
                    r = el.get("r")
                    row_no = int(r) if r and r.isdigit() else last_row + 1
                    last_row = row_no
                    cells: dict[int, tuple] = {}
                    col = 0
                    for c in el:
                        if _local(c.tag) != "c":
                            continue
                        ref = c.get("r")
                        cr = _split_ref(ref) if ref else None
                        col = cr[0] if cr else col + 1
                        cells[col] = self._cell(c)
                    el.clear()
                    yield row_no, cells

        return width, gen(), declared_rows


def decode(path: str, data: bytes) -> Iterator[tuple]:
    """Rows ``(path, row_idx, width, cells, error)`` of one workbook.

    Rows run to the declared last row; without a declaration, to the last row holding a cell
    (trailing rows without cells are dropped).
    """
    try:
        wb = _Workbook(data)
        width, rows, declared = wb.rows()
        blank = (None, None, None)
        next_row = 1
        for row_no, cells in rows:
            if declared is not None and row_no > declared:
                break
            if row_no < next_row or (declared is None and not cells):
                continue
            while next_row < row_no:
                yield (path, next_row, width, [blank] * width, None)
                next_row += 1
            yield (path, row_no, width, [cells.get(i, blank) for i in range(1, width + 1)], None)
            next_row = row_no + 1
        if declared is not None:
            while next_row <= declared:
                yield (path, next_row, width, [blank] * width, None)
                next_row += 1
    except WorkbookError as exc:
        yield (path, None, None, None, str(exc))
    except (*ZIP_ERRORS, ET.ParseError, expat.ExpatError, KeyError) as exc:
        yield (path, None, None, None, f"{type(exc).__name__}: {exc}")


_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("row_idx", pa.int32()),
        ("width", pa.int32()),
        (
            "cells",
            pa.list_(pa.struct([("s", pa.string()), ("n", pa.float64()), ("d", pa.date32())])),
        ),
        ("error", pa.string()),
    ]
)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows))
    cells = [
        None if cs is None else [{"s": s, "n": n, "d": d} for s, n, d in cs] for cs in cols[3]
    ]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(cols[0], pa.string()),
            pa.array(cols[1], pa.int32()),
            pa.array(cols[2], pa.int32()),
            pa.array(cells, _ARROW_SCHEMA.field("cells").type),
            pa.array(cols[4], pa.string()),
        ],
        schema=_ARROW_SCHEMA,
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode every file of the input batches, streaming rows out in bounded batches."""
    out: list[tuple] = []
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            for row in decode(path, contents[i].as_py() or b""):
                out.append(row)
                if len(out) >= ROWS_PER_BATCH:
                    yield _to_batch(out)
                    out = []
    if out:
        yield _to_batch(out)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """``files(path, content)`` -> decoded rows plus one error row per unreadable file."""
    return files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows of readable workbooks: ``(path, row_idx, width, cells)``."""
    return decoded.filter(F.col("error").isNull()).select("path", "row_idx", "width", "cells")

