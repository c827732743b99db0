"""Text expressions that behave like Python's ``str.strip``/``str.split`` and NFKD accent folding.

Java regular expressions treat ``\\s`` as ASCII unless ``(?U)`` is given, and even then they
leave out the four information separators (U+001C to U+001F) that Python counts as white
space.  ``WS`` lists Python's white-space characters explicitly and is used everywhere white
space is meant; stripping uses Spark's native ``btrim`` with the same characters.

Spark has no Unicode normalization function, so ``fold_accents`` is generated from
``unicodedata``: every code point whose compatibility decomposition without combining marks is
one character (or nothing) goes into a ``translate`` table, and the rare code points that expand
to several characters (ligatures, fractions, Hangul syllables, ...) are handled by a guarded
per-character map lookup.  Folding is per character because removing every combining mark
also removes everything canonical reordering could move.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

def _char_class(chars) -> str:
    """A compact regex character class of the given code points."""
    cps = sorted(ord(c) for c in chars)
    parts: list[str] = []
    i = 0
    while i < len(cps):
        j = i
        while j + 1 < len(cps) and cps[j + 1] == cps[j] + 1:
            j += 1
        lo, hi = cps[i], cps[j]
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
        i = j + 1
    return "[" + "".join(parts) + "]"


# White space as Python's str.isspace() sees it: the characters, and a regex class of them.
WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
WS = _char_class(WS_CHARS)
# Pattern flags: UNIX_LINES so '.' and '$' treat only '\n' as a line end (like Python),
# UNICODE_CHARACTER_CLASS so \d, \w and \s are Unicode-aware.
FLAGS = "(?dU)"
FLAGS_CI = "(?dUi)"

_RUN_RE = FLAGS + WS + "+"
_SEP = "\u0001"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``), without a regex."""
    return F.btrim(_c(col), F.lit(WS_CHARS))


def collapse_ws(col: Column | str) -> Column:
    """Python ``" ".join(s.split())``: strip, then turn each white-space run into one space."""
    return F.regexp_replace(strip_ws(col), _RUN_RE, " ")


def has_non_ascii(col: Column) -> Column:
    """True when the text holds a character outside ASCII (more UTF-8 bytes than characters)."""
    return F.octet_length(col) != F.length(col)


def nonblank(col: Column) -> Column:
    """NULL for NULL or empty strings."""
    return F.when(col != "", col)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, dict[str, str]]:
    """(from, to, deleted, expansions) for compatibility folding without combining marks."""
    src: list[str] = []
    dst: list[str] = []
    deleted: list[str] = []
    expand: dict[str, str] = {}
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        # A character with no decomposition mapping and no combining class folds to itself;
        # Hangul syllables decompose by rule and have no listed mapping, so they are kept.
        if not unicodedata.decomposition(ch) and not unicodedata.combining(ch) and not 0xAC00 <= cp <= 0xD7A3:
            continue
        folded = "".join(
            c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
        )
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif not folded:
            deleted.append(ch)
        else:
            expand[ch] = folded
    return "".join(src), "".join(dst), "".join(deleted), expand


@functools.lru_cache(maxsize=1)
def _expansion_pattern() -> str:
    return _char_class(list(_fold_tables()[3]))


def _expansion_map() -> Column:
    expand = _fold_tables()[3]
    keys = _SEP.join(expand.keys())
    vals = _SEP.join(expand.values())
    return F.map_from_arrays(F.split(F.lit(keys), _SEP), F.split(F.lit(vals), _SEP))


def fold_accents(col: Column | str) -> Column:
    """Compatibility decomposition with combining marks removed, case kept.

    ``'Goiás'`` and its decomposed spelling give ``'Goias'``; ``'ª'`` gives ``'a'``.  ASCII
    text is returned as is without any table lookup; the expansion map is only consulted for
    text that still holds a non-ASCII character after the one-to-one translation.
    """
    src, dst, deleted, _ = _fold_tables()
    c = _c(col)
    simple = F.translate(c, src + deleted, dst)
    expanded = F.array_join(
        F.transform(
            F.regexp_extract_all(simple, F.lit("(?s)."), 0),
            lambda ch: F.coalesce(F.element_at(_expansion_map(), ch), ch),
        ),
        "",
    )
    folded = F.when(
        has_non_ascii(simple) & simple.rlike(_expansion_pattern()), expanded
    ).otherwise(simple)
    return F.when(has_non_ascii(c), folded).otherwise(c)


def fold_key(col: Column | str) -> Column:
    """Accent-free lower case with inner spacing kept: the loose match key for labels."""
    return F.lower(fold_accents(col))


@functools.lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """Non-ASCII decimal digits (category Nd) and their ASCII values."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Rewrite every Unicode decimal digit as its ASCII digit, as Python's ``float`` reads it."""
    src, dst = _decimal_digits()
    return F.when(has_non_ascii(col), F.translate(col, src, dst)).otherwise(col)

