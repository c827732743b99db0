"""Expressions over one decoded sheet row: ``cells array<struct<s string, n double, d date>>``.

A cell sets at most one field: text in ``s``, a number in ``n`` (booleans as 1 or 0) and a
date-styled number in ``d``.  The type carries meaning: numeric ``0.5`` is 50% while the text
``"0,5"`` is 0.5%.  Column A is index 0, so column C (the first data column) is index 2.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropspark.functions.text import FLAGS_CI, WS, ascii_digits, nonblank, strip_ws

CELL = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("d", T.DateType()),
    ]
)
CELLS = T.ArrayType(CELL)
ROWS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("row_idx", T.IntegerType(), False),
        T.StructField("width", T.IntegerType(), False),
        T.StructField("cells", CELLS, False),
    ]
)

DATA_COL = 2  # column C, where measures and dates start

# Label patterns of the report layout; all match the whole stripped text, ignoring case.
# '<crop> - Safra <season>' with an ASCII hyphen.
CROP_HEADER_RE = FLAGS_CI + r"^(.+?)" + WS + r"*-" + WS + r"*Safra" + WS + r"+(.+)$"
# 'Semeadura' or 'Colheita', with at most one trailing asterisk.
ACTIVITY_RE = FLAGS_CI + r"^(Semeadura|Colheita)" + WS + r"*\*?" + WS + r"*$"
# Table header in column B; the accents of 'Federação' are optional.
TABLE_HEADER_RE = FLAGS_CI + r"^(Estado|Unidade da Federa[çc][ãa]o)$"
# Publisher's total row, such as '12 estados'.
TOTAL_RE = FLAGS_CI + r"^\d+" + WS + r"*estados?$"
# Superscript parentheses, which with digits between or beside them mark a footnote.
RAISED = "⁽⁾"
# Fallback: the whole text as a signed decimal number ('5,' reads as 5).
DECIMAL_RE = r"^[+-]?(\d+([.,]\d*)?|[.,]\d+)$"


def cell_at(cells: Column, idx: int) -> Column:
    """Cell at 0-based ``idx``, NULL past the row's end."""
    return F.get(cells, idx)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _last_number(text: Column) -> Column:
    """The number that ends the text, up to one percent sign; NULL when there is none."""
    unsigned = lambda t: F.when(t.endswith("%"), F.left(t, F.length(t) - 1)).otherwise(t)
    return F.nullif(F.regexp_extract(strip_ws(_bind(strip_ws(text), unsigned)), "(?:[0-9]+[.,])?[0-9]+$", 0), F.lit(""))


def _annotated_percent(t: Column) -> Column:
    before_brackets = F.array_compact(F.transform(F.split(t, r"\("), _last_number))
    number = (
        F.when(t.endswith("*"), _last_number(F.rtrim(t, F.lit("*"))))
        .when(t.endswith(")"), F.get(before_brackets, 0))
        .otherwise(F.coalesce(
            _last_number(F.rtrim(t, F.lit(RAISED + "0123456789"))),
            F.nullif(F.regexp_extract(t, f"((?:[0-9]+[.,])?[0-9]+)[{RAISED}0-9]*$", 1), F.lit("")),
            F.when(t.rlike(DECIMAL_RE), t),
        ))
    )
    return F.when(t != "-", F.try_divide(F.translate(number, ",", ".").try_cast("double"), F.lit(100.0)))


def text_percent(text: Column) -> Column:
    """Fraction from a percentage text, or NULL; ``'12,3% **'`` gives 0.123.

    A note may follow the number: asterisks, something in parentheses, or digits and superscript
    parentheses.  The last character tells which, so the note is cut off and the number before it read.
    Where a text can be cut in several places, the left-most number counts.  A text without such a number
    may still be a signed decimal number as a whole."""
    return _bind(_bind(strip_ws(text), ascii_digits), _annotated_percent)


def cell_percent(cell: Column) -> Column:
    """Fraction from one cell: numbers unchanged, texts parsed, dates and blanks NULL."""
    return F.when(cell["n"].isNotNull(), cell["n"]).when(
        cell["s"].isNotNull(), text_percent(cell["s"])
    )


def data_dates(cells: Column) -> Column:
    """Date-typed cells from column C on, left to right."""
    return F.filter(cells, lambda c, i: (i >= DATA_COL) & c["d"].isNotNull())


def _data_part(cells: Column, field: str) -> Column:
    """One field of the cells from column C on, as a plain array (no per-cell lambda)."""
    return F.slice(cells[field], DATA_COL + 1, F.greatest(F.size(cells) - DATA_COL, F.lit(0)))


def right_date(cells: Column) -> Column:
    """The right-most date-typed cell from column C on (not necessarily the latest)."""
    any_date = F.array_max(_data_part(cells, "d")).isNotNull()
    return F.when(any_date, F.try_element_at(data_dates(cells), F.lit(-1))["d"])


def year_label_count(cells: Column) -> Column:
    """How many cells from column C on hold a number between 2000 and 2100."""
    big = F.coalesce(F.array_max(_data_part(cells, "n")) >= 2000, F.lit(False))
    counted = F.size(F.filter(cells, lambda c, i: (i >= DATA_COL) & c["n"].between(2000, 2100)))
    return F.when(big, counted).otherwise(F.lit(0))


def first_text(cells: Column) -> Column:
    """Stripped text of the left-most cell whose text is not blank.

    Columns A and B are tried directly; only rows blank in both scan the rest."""
    texts = F.filter(cells, lambda c: strip_ws(c["s"]) != "")
    return F.coalesce(
        nonblank(strip_ws(cell_at(cells, 0)["s"])),
        nonblank(strip_ws(cell_at(cells, 1)["s"])),
        strip_ws(F.get(texts, 0)["s"]),
    )


def b_text(cells: Column) -> Column:
    """Stripped text of column B, NULL when blank or not text."""
    return nonblank(strip_ws(cell_at(cells, 1)["s"]))


def is_blank_row(cells: Column) -> Column:
    """No cell has any field set."""
    return (
        F.array_max(cells["s"]).isNull()
        & F.array_max(cells["n"]).isNull()
        & F.array_max(cells["d"]).isNull()
    )


def five_year_layout(cells: Column) -> Column:
    """A table header announces the five-year column when its text mentions 'dia' and 'ano'."""
    joined = F.lower(F.array_join(F.transform(cells, lambda c: c["s"]), " "))
    return joined.contains("dia") & joined.contains("ano")


def unreadable_percent_texts(cells: Column) -> Column:
    """Stripped texts of columns C to G that are neither empty nor '-' and do not read as a
    percentage (reported, not fatal)."""
    part = F.slice(cells, DATA_COL + 1, 5)
    texts = F.transform(part, lambda c: F.when(cell_percent(c).isNull(), strip_ws(c["s"])))
    found = F.filter(texts, lambda t: t.isNotNull() & (t != "") & (t != "-"))
    any_text = F.array_max(part["s"]).isNotNull()
    return F.when(any_text, found).otherwise(F.array().cast("array<string>"))
