"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass reports the characters that every kind of identifier must contain: at
signs, plus signs before digits, digits, scheme separators and cue words.  Deterministic parsers
then expand each anchor to the boundaries of an e-mail address, IP address, payment card, phone
number, credential-bearing URL, IBAN or social security number, and validate it.  The cost is
that of the one pass plus work on the few places that hold anchors.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import Column

from cropspark.llm.texts import per_text

#: Kinds in the order in which spans are listed; the first four have a fixed grammar.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "url_login")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[\s:=#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SSN = re.compile(r"[\s:=#]*((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])")


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
        anchors.add_word("+" + digit, ("plus", 2))
    anchors.add_word("@", ("at", 1))
    anchors.add_word("://", ("scheme", 3))
    for cue in ("IBAN", "iban", "Iban"):
        anchors.add_word(cue, ("iban", 4))
    for cue in ("SSN", "ssn", "Social Security Number", "social security number"):
        anchors.add_word(cue, ("ssn", len(cue)))
    anchors.make_automaton()
    return anchors


def finder() -> Callable[[str], list[tuple[str, int, int]]]:
    """A function that gives the ``(kind, start, end)`` spans of a text, in code points, sorted by
    kind as in ``KINDS`` and then by start.  Spans of one kind do not overlap: the leftmost wins,
    and a candidate that fails its validation still uses up its characters."""
    anchors = _automaton()

    def find(text: str) -> list[tuple[str, int, int]]:
        found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
        used = dict.fromkeys(KINDS, 0)  # end of the last candidate of each kind

        def take(kind: str, start: int, end: int, valid: bool) -> None:
            used[kind] = end
            if valid:
                found[kind].append((kind, start, end))

        for last, (anchor, length) in anchors.iter(text):
            at = last - length + 1
            if anchor == "digit":
                if at >= used["ip"]:
                    if m := _IP.match(text, at):
                        take("ip", at, m.end(), all(map(_octet, m[0].split("."))))
                    else:
                        used["ip"] = _DIGITS.match(text, at).end()
                if at >= used["card"] and (m := _CARD.match(text, at)):
                    digits = m[0].replace(" ", "").replace("-", "")
                    take("card", at, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
            elif anchor == "at":
                start = at
                while start > used["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at and (m := _DOMAIN.match(text, at + 1)):
                    take("email", start, m.end(), True)
            elif anchor == "plus":
                if at >= used["phone"] and (m := _PHONE.match(text, at)):
                    take("phone", at, m.end(), 8 <= sum(map(str.isdigit, m[0])) <= 15)
            elif anchor == "scheme":
                if at >= used["url_login"] and (m := _LOGIN.match(text, at)):
                    start = at
                    while start > used["url_login"] and text[start - 1].isalnum():
                        start -= 1
                    take("url_login", start, m.end(), start < at)
            elif m := (_IBAN if anchor == "iban" else _SSN).match(text, last + 1):
                if m.start(1) >= used[anchor]:
                    take(anchor, m.start(1), m.end(1), anchor == "ssn" or _iban_valid(m[1]))
        return [span for kind in KINDS for span in found[kind]]

    return find


def personal_spans(text: Column | str) -> Column:
    """Struct with ``spans``: an array of ``kind, start, end`` (see ``finder``); none for null."""

    def make():
        find = finder()
        return lambda t: ([{"kind": k, "start": s, "end": e} for k, s, e in find(t)],)

    return per_text(make, "spans array<struct<kind:string,start:int,end:int>>")(text)


def mask_personal_data(text: Column | str) -> Column:
    """Struct with ``text`` in which every span is replaced by its kind in angle brackets.

    Where spans of different kinds overlap, the one that starts first (then the longer) is
    replaced and the others within it vanish with it.
    """

    def make():
        find = finder()

        def mask(t: str) -> tuple[str]:
            out, done = [], 0
            for kind, start, end in sorted(find(t), key=lambda s: (s[1], -s[2])):
                if end > done:
                    out += [t[done : max(start, done)], f"<{kind}>" if start >= done else ""]
                    done = end
            return ("".join(out) + t[done:],)

        return mask

    return per_text(make, "text string")(text)
