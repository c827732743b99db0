"""Value tables: percentages, labels and link helpers, checked as Spark expressions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cropspark.functions.cells import cell_percent
from cropspark.functions.text import collapse_ws, fold_key, strip_ws
from cropspark.operators.links import download_url, landing_path, link_year
from cropspark.operators.vocab import Lookups, activity_of, with_crop, with_state_code, with_state_name
from cropspark.sources.html import anchors

# (cell, expected fraction); numbers as floats, texts as str, dates as date
PERCENTS = [
    (0.56, 0.56), (1.0, 1.0), (0.005, 0.005), (0.0, 0.0), (1.0, 1.0),
    ("0,5", 0.005), ("50%", 0.5), ("0,5% **", 0.005), ("100", 1.0), ("-", None), ("", None),
    (None, None), (56.0, 56.0), ("150%", 1.5), ("15% (1)", 0.15), ("85,8% ⁽¹⁾", None),
    ("15% (1) *", None), ("-5%", 0.05), ("1.234,5", 2.345), ("5,", 0.05), ("5d", None),
    ("#DIV/0!", None), (dt.date(2025, 1, 5), None), (" 7 % ", 0.07), ("12,3% **", 0.123),
    ("n.d.", None), ("12 34", 0.12),
]


def _cell(v):
    if isinstance(v, str):
        return (v, None, None)
    if isinstance(v, dt.date):
        return (None, None, v)
    return (None, v, None)


def test_percentages(spark):
    df = spark.createDataFrame(
        [(i, _cell(v)) for i, (v, _) in enumerate(PERCENTS)],
        "i int, c struct<s:string, n:double, d:date>",
    )
    got = {r.i: r.p for r in df.select("i", cell_percent(F.col("c")).alias("p")).collect()}
    for i, (v, want) in enumerate(PERCENTS):
        if want is None:
            assert got[i] is None, (v, got[i])
        else:
            assert got[i] == pytest.approx(want), (v, got[i])


def read_percentage(text: str) -> float | None:
    """The left-most number followed only by a percent sign and one note, tried at every place."""
    text = text.strip()
    for start in range(len(text)):
        for end in range(len(text), start, -1):
            whole, sep, part = text[start:end].replace(",", ".").partition(".")
            if not whole.isdecimal() or (sep and not part.isdecimal()):
                continue
            rest = text[end:].strip()
            note = rest.removeprefix("%").strip()
            in_brackets = len(note) > 1 and note[0] == "(" and note[-1] == ")"
            if in_brackets or not note.strip("*") or all(c.isdecimal() or c in "⁽⁾" for c in note):
                return float(f"{whole}.{part or 0}") / 100
    try:
        return float(text.replace(",", ".")) / 100
    except ValueError:
        return None


def test_percentages_of_random_texts(spark):
    rnd = random.Random(1)
    texts = sorted({"".join(rnd.choices("01٣5,.% *()⁽⁾-+x", k=rnd.randint(0, 8))) for _ in range(20_000)})
    df = spark.createDataFrame([(t, _cell(t)) for t in texts], "t string, c struct<s:string, n:double, d:date>")
    wrong = [(r.t, r.p, read_percentage(r.t)) for r in df.select("t", cell_percent(F.col("c")).alias("p")).collect() if r.p != read_percentage(r.t)]
    assert not wrong, wrong[:5]


def test_text_helpers(spark):
    # made-up labels with odd spacing: tabs, no-break and ideographic spaces, decomposed accents
    texts = [" \tGoiás ", "Mato  Grosso", "Goiás", "Feijão 1ª", "ﬁle ½", "　x　"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strip_ws("t").alias("s"), collapse_ws("t").alias("c"), fold_key("t").alias("f")).collect()
    import unicodedata

    for t, r in zip(texts, rows):
        assert r.s == t.strip()
        assert r.c == " ".join(t.split())
        want = "".join(c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c)).lower()
        assert r.f == want


def test_crop_activity_and_state_labels(spark, vocab):
    lookups = Lookups(*vocab)
    crops = [
        ("Soja", "soybeans"), ("Milho 1ª", "corn_1"), ("Milho 2ª", "corn_2"), ("Algodão", "cotton"),
        ("Arroz", "rice"), ("Trigo", "wheat"), ("Feijão 1ª", "dry_beans_1"), ("Feijão 2ª", "dry_beans_2"),
        ("Feijão 3ª", "dry_beans_3"), ("  Soja  ", "soybeans"), ("Milho  1ª", "corn_1"), ("Banana", None),
        ("FEIJAO 1a", "dry_beans_1"), ("Milho 1º", None), ("Milho", None),
    ]
    df = spark.createDataFrame(crops, "label string, want string")
    for r in with_crop(df, "label", lookups).collect():
        assert r.crop == r.want, r
    acts = [("Semeadura", "planting"), ("Colheita", "harvest"), ("Colheita *", "harvest"),
            ("Colheita*", "harvest"), ("COLHEITA **", "harvest"), ("Transporte", None), ("Colheita (1)", None)]
    df = spark.createDataFrame(acts, "label string, want string")
    for r in df.select("want", activity_of(F.col("label")).alias("got")).collect():
        assert r.got == r.want
    states = [
        ("Mato Grosso", "MT"), ("São Paulo", "SP"), ("Paraná", "PR"), ("Goiás", "GO"),
        ("Rio Grande do Sul", "RS"), ("Mato G. do Sul", "MS"), ("Atlantis", None), ("sao paulo", "SP"),
        ("MT", None), ("Bahia*", None), ("Mato  Grosso", "MT"), ("MATO  GROSSO", None),
        ("ESPIRITO  SANTO", "ES"), ("PARANA", "PR"),
    ]
    df = spark.createDataFrame(states, "label string, want string")
    for r in with_state_code(df, "label", lookups).collect():
        assert r.state_code == r.want, r
    codes = spark.createDataFrame([("mt",), ("xx",), ("",)], "code string")
    names = {r.code: r.name for r in with_state_name(codes, "code", lookups).collect()}
    assert names == {"mt": "Mato Grosso", "xx": "xx", "": ""}


def test_anchor_extraction():
    # made-up listing markup
    html = (
        '<a href="/s/2025/plantio-e-colheita-1/">Semana <b>01</b>/01</a>'
        '<a name="top">no href</a><a href="/x/a.b/file.xlsx"> </a><a href="?a=1&amp;b=2">A &amp; B</a>'
    )
    assert anchors(html) == [
        ("/s/2025/plantio-e-colheita-1/", "Semana01/01"),
        ("/x/a.b/file.xlsx", "file"),
        ("?a=1&b=2", "A & B"),
    ]


def test_unclosed_anchors_end_with_their_element_or_at_the_next_one():
    html = (
        '<ul><li><a href="/1">x<br>y</li><li>rest</li></ul>'
        '<a href="/2">one<a href="/3">two</a>three<p><a href="/4">in <b>bold</b></i></a></p>tail<a href="/5">last'
    )
    assert anchors(html) == [("/1", "xy"), ("/2", "one"), ("/3", "two"), ("/4", "inbold"), ("/5", "last")]


def test_link_urls_years_and_paths(spark):
    rows = [
        ("/s/2025/plantio-e-colheita-1/", "Semana 01/01"),
        ("http://h/a/Plantio-e-Colheita-2026/@@download/file", "file"),
        ("http://h/a/plantio-e-colheita/@@download", "x"),
    ]
    df = spark.createDataFrame(rows, "href string, title string")
    df = df.select(
        "href", "title", download_url(F.col("href")).alias("url"), link_year(F.col("href")).alias("year")
    )
    out = landing_path(df).collect()
    assert [r.url for r in out] == [
        "https://www.gov.br/s/2025/plantio-e-colheita-1/@@download/file",
        "http://h/a/Plantio-e-Colheita-2026/@@download/file",
        "http://h/a/plantio-e-colheita/@@download",
    ]
    assert [r.year for r in out] == [2025, 2026, 2030]
    assert [r.path for r in out] == ["2025/Semana 0101.xlsx", "2026/file.xlsx", "2030/a.xlsx"]
