"""A minimal XLSX writer for test workbooks (standard library only).

Grids use the conventions of ``tests/sheets.py``: ``str`` is text, ``int``/``float`` a number,
``datetime.date`` a date-styled serial number and ``None`` an empty cell.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(grid, shared, inline, epoch, dimension=True):
    rows = []
    width = max((len(r) for r in grid), default=1)
    for i, row in enumerate(grid, start=1):
        cells = []
        for j, v in enumerate(row, start=1):
            ref = f"{_col(j)}{i}"
            if v is None:
                continue
            if isinstance(v, str):
                if inline:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                else:
                    if v not in shared:
                        shared[v] = len(shared)
                    cells.append(f'<c r="{ref}" t="s"><v>{shared[v]}</v></c>')
            elif isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, dt.date):
                cells.append(f'<c r="{ref}" s="1"><v>{(v - epoch).days}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    dim = f'<dimension ref="A1:{_col(width)}{len(grid)}"/>' if dimension else ""
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}">{dim}<sheetData>{"".join(rows)}</sheetData></worksheet>'


def workbook_bytes(sheets, active=0, date1904=False, inline=False, dimension=True) -> bytes:
    """Bytes of a workbook holding ``sheets`` (a list of grids), with sheet ``active`` active."""
    epoch = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    shared: dict[str, int] = {}
    parts = {}
    for k, grid in enumerate(sheets, start=1):
        parts[f"xl/worksheets/sheet{k}.xml"] = _sheet_xml(grid, shared, inline, epoch, dimension)
    sheet_list = "".join(
        f'<sheet name="S{k}" sheetId="{k}" r:id="rId{k}"/>' for k in range(1, len(sheets) + 1)
    )
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    parts["xl/workbook.xml"] = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{NS}" xmlns:r="{RNS}">{pr}'
        f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheet_list}</sheets></workbook>'
    )
    rels = "".join(
        f'<Relationship Id="rId{k}" Type="{RNS}/worksheet" Target="worksheets/sheet{k}.xml"/>'
        for k in range(1, len(sheets) + 1)
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>'
    )
    parts["xl/styles.xml"] = (
        f'<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="{NS}"><cellXfs count="2">'
        '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    )
    if shared:
        items = "".join(f"<si><t>{escape(s)}</t></si>" for s in sorted(shared, key=shared.get))
        parts["xl/sharedStrings.xml"] = f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{NS}">{items}</sst>'
    parts["[Content_Types].xml"] = '<?xml version="1.0" encoding="UTF-8"?><Types/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()
