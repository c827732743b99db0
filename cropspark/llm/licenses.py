"""License notices in texts, exact and with a few edits.

A short notice that may hold ``k`` edits is cut into ``k + 1`` pieces; by the pigeonhole
principle one piece must occur unchanged.  One Aho-Corasick pass over the words of a text finds
all pieces (and the exact license names), and only around those places does a bounded-error
regular expression check the edits and fix the boundaries of the notice.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import Column

from cropspark.llm.texts import per_text

#: License names that count wherever their words stand consecutively.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices, as lower-case words, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "made available under the terms of the eclipse public license": "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights": "cc0",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
}

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

#: Places whose check for edits is remembered, as license texts repeat.
REMEMBERED = 10_000

# Words are runs of ASCII letters and digits and of non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


class WordPlaces:
    """Number of the word at a place of a line of words with single blanks.  Places asked for one after
    the other should be near each other, as only the text between them is looked at."""

    def __init__(self, line: str) -> None:
        self.line, self.at, self.blanks = line, 0, 0

    def blanks_before(self, at: int) -> int:
        if at >= self.at:
            self.blanks += self.line.count(" ", self.at, at)
        else:
            self.blanks -= self.line.count(" ", at, self.at)
        self.at = at
        return self.blanks


SCHEMA = (
    "n_words long, names array<struct<label:string,word:int>>, "
    "notices array<struct<label:string,start:int,end:int,edits:int,score:double>>"
)


def scanner(notices: dict[str, str] = NOTICES) -> Callable[[str], tuple[int, list[dict], list[dict]]]:
    """A function that gives the word count of a text, all places of exact license names (by
    word number) and the notices found, with their spans in code points, edits and score
    (1 less the edits per character).  Overlapping notices are settled for the highest score."""
    seeds: dict[str, list[tuple]] = {f" {name} ": [(None, label, 0)] for name, label in NAMES.items()}
    patterns = {}
    for notice, label in notices.items():
        edits = len(notice) // CHARS_PER_EDIT
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        patterns[notice] = (regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits}}}"), edits)
        for start, end in zip(cuts, cuts[1:]):
            seeds.setdefault(notice[start:end], []).append((notice, label, start))
    automaton = ahocorasick.Automaton()
    for seed, uses in seeds.items():
        automaton.add_word(seed, (len(seed), uses))
    automaton.make_automaton()

    @lru_cache(REMEMBERED)
    def match(notice: str, part: str) -> tuple[int, int, int] | None:
        m = patterns[notice][0].search(part)
        return m and (*m.span(), sum(m.fuzzy_counts))

    def scan(text: str) -> tuple[int, list[dict], list[dict]]:
        words = text.encode().translate(_TO_WORDS).split()
        line = f" {b' '.join(words).decode()} "
        names, found, seen = [], [], dict.fromkeys(patterns, 0)
        places = WordPlaces(line)
        for last, (length, uses) in automaton.iter(line):
            at = last - length + 1
            for notice, label, offset in uses:
                if notice is None:
                    names.append({"label": label, "word": places.blanks_before(at)})
                    continue
                edits = patterns[notice][1]
                start = max(at - offset - edits, 0)
                end = at - offset + len(notice) + edits
                # The other seeds of a notice that was found need no second look.
                if at >= seen[notice] and (m := match(notice, line[start:end])):
                    first, final, wrong = start + m[0], start + m[1], m[2]
                    seen[notice] = final
                    found.append((wrong / len(notice), -len(notice), first, final, label, wrong))
        chosen, taken = [], bytearray(len(line) if found else 0)
        for hit in sorted(found):
            start, end = hit[2:4]
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                chosen.append(hit)
        notices_found = []
        if chosen:
            spans = [m.span() for m in _WORD.finditer(text)]
            for share, _, start, end, label, wrong in sorted(chosen, key=lambda h: h[2]):
                part = line[start:end]
                first = places.blanks_before(start + len(part) - len(part.lstrip())) - 1
                final = places.blanks_before(start + len(part.rstrip()) - 1) - 1
                notices_found.append(
                    {"label": label, "start": spans[first][0], "end": spans[final][1], "edits": wrong, "score": 1 - share}
                )
        return len(words), names, notices_found

    return scan


def license_scan(text: Column | str, notices: dict[str, str] = NOTICES) -> Column:
    """Struct with the fields of ``SCHEMA`` for a text column (see ``scanner``); a null text has
    no words and no findings."""
    return per_text(lambda: scanner(notices), SCHEMA)(text)
