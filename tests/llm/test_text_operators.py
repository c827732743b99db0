"""Operators that look at one text at a time, against plain definitions of their results."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropspark.llm import language, licenses, personal_data, quality, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Made-up personal data: no address, number or card here belongs to anyone.
PERSONAL = "Mail a.b@x.example.com, c@d@e.org or @f; call +1 (555) 010-9999 from 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111!"
ODD_TEXTS = ["", " ", "\n\n", "a", "9", "@", "+1", "1.2.3.4.5.6.7.8", "é" * 50, "x@y.z" * 30, "no\tblank\x1chere", "日本語 text", "a  b   c \n d ", "<|endoftext|> ends", "it's 12's"]


def test_personal_data_has_all_leftmost_matches():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    rnd, find = random.Random(1), personal_data.finder()
    texts = [PERSONAL, *ODD_TEXTS, *("".join(rnd.choices("a1.@+- 2(\n", k=60)) for _ in range(500))]
    for text in texts:
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = len(re.findall("[0-9]", m[0]))
                if kind == "email" or (kind == "phone" and 8 <= digits <= 15) or (kind == "ip" and all(int(p) < 256 for p in m[0].split("."))):
                    expected.append((kind, *m.span()))
        assert [s for s in find(text) if s[0] in patterns] == expected, text


def test_personal_data_cards_and_added_kinds(spark):
    find = personal_data.finder()
    assert [PERSONAL[s:e] for k, s, e in find(PERSONAL) if k == "card"] == ["4111 1111 1111 1111"]
    assert find("4111 1111 1111 1112") == []
    # Made-up logins and the specimen account number of the IBAN registry.
    text = "ftp://joe:pw1@host.example IBAN: GB29 NWBK 6016 1331 9268 19, SSN 123-45-6789; iban XX00 1234 5678 9012"
    assert [k for k, _, _ in find(text)] == ["email", "iban", "ssn", "url_login"]
    rows = spark.createDataFrame([("Ask a@b.org now",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(personal_data.mask_personal_data("text").text).collect()] == ["Ask <email> now", "", ""]


def test_license_names_and_notices():
    scan = licenses.scanner()
    n, names, notices = scan("The MIT License, mit license; GNU General-Public\nLicense")
    assert (n, [(f["label"], f["word"]) for f in names], notices) == (9, [("mit", 1), ("mit", 3), ("gpl", 6)], [])
    text = "x. Licensd under the Apache Licence, Version 2.0. y"  # two edits
    n, names, notices = scan(text)
    assert names == [] and [(f["label"], f["edits"], text[f["start"] : f["end"]]) for f in notices] == [("apache", 2, "Licensd under the Apache Licence, Version 2.0")]
    assert [f["label"] for f in scan("Licensed under CC BY-NC 4.0.")[2]] == ["cc-by-nc"]
    for text in ODD_TEXTS:
        assert scan(text)[1:] == ([], [])


def test_license_places_against_all_words():
    """Exact names by comparing every run of words, and notices by their text, in many random texts."""
    rnd, scan = random.Random(1), licenses.scanner()
    pieces = [*licenses.NAMES, *licenses.NOTICES, "MIT", "license", "é", "x-y", "General\nPublic", "apache,"]
    for _ in range(400):
        text = " ".join(rnd.choices(pieces, k=rnd.randint(0, 12)))
        words = [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
        names = {(label, i) for name, label in licenses.NAMES.items() for i in range(len(words)) if words[i : i + name.count(" ") + 1] == name.split()}
        n, found, notices = scan(text)
        assert (n, {(f["label"], f["word"]) for f in found}, len(found)) == (len(words), names, len(names)), text
        for f in notices:
            if f["edits"] == 0:
                assert licenses.NOTICES[" ".join(re.findall(r"\w+", text[f["start"] : f["end"]].lower()))] == f["label"]
        ends = [0, *(x for f in notices for x in (f["start"], f["end"]))]
        assert ends == sorted(ends)


def test_license_scan_time_grows_with_the_text():
    scan, texts = licenses.scanner(), ("mit license and so ", "Licensd under the Apache Licence, Version 2.0. ", "licensed under some public terms ")
    for text in texts:
        times = []
        for n in (5_000, 40_000):
            start = time.process_time()
            _, names, notices = scan(text * n)
            times.append(time.process_time() - start)
            assert len(names) + len(notices) in (0, n)
        assert times[1] < 24 * times[0], text  # 8 times the text; its square would take 64 times as long


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_encoders_equal_the_library():
    rnd, library = random.Random(1), tokens.load_tokenizer(TOKENIZER)
    pieces = [" ", "  ", "\n", "\t", "The", "'s", "12", "é", "語", "!!", " ", "　", "<|endoftext|>", " of", "\r\n", "_", "word," * 9]
    texts = ODD_TEXTS + ["".join(rnd.choices(pieces, k=rnd.randint(0, 60))) for _ in range(800)]
    encoders, table = [tokens.WordEncoder(TOKENIZER, memory=500), tokens.ChunkEncoder(TOKENIZER, chunk_bits=5, memory=2000)], tokens.token_bytes(TOKENIZER)
    for text in texts + texts[:50]:
        ids = library.encode(text, add_special_tokens=False).ids
        for encoder in encoders:
            assert np.frombuffer(encoder.encode(text), tokens.ID).tolist() == ids, text
        assert tokens.decode(tokens.id_bytes(ids), table) == library.decode(ids, skip_special_tokens=False) == text


def test_quality_measures():
    text = "a b c\n\na b c\n #x a b c"
    features, lengths, repeated = quality.line_features(text)
    assert (len(features), lengths.tolist(), repeated) == (3, [5, 5, 8], 1)
    assert quality.measures(text, repeated) == (10, 11, 1, 1, 9)
    rnd = random.Random(1)
    for _ in range(300):
        words = rnd.choices(["a", "b", "c", "d"], k=rnd.randint(0, 25))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_window_words([w.encode() for w in words]) == len(covered)


def test_line_labels_are_the_best_of_all_sequences():
    from itertools import product

    rng = np.random.default_rng(1)
    for n in range(1, 7):
        model = quality.LineModel(rng.normal(size=(quality.N_FEATURES, 2)), rng.normal(size=(2, 2)))
        lines = rng.integers(0, 2, (n, quality.N_FEATURES)).astype(float)
        score = lambda y: sum((lines[i] @ model.emission)[y[i]] for i in range(n)) + sum(model.transition[y[i - 1], y[i]] for i in range(1, n))
        assert tuple(model.labels(lines)) == max(product((0, 1), repeat=n), key=score)


def test_single_boilerplate_lines_within_prose_are_marked():
    """Only the quality of whole texts is known when learning; the labels of the lines are not."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("aeinorst", k=rnd.randint(2, 8)))
    prose = lambda: " ".join(word() for _ in range(rnd.randint(6, 15))).capitalize() + "."
    junk = lambda: rnd.choice((f"<b>{word()} | $$$ | {word()} ### &&& ***", f"CLICK {word().upper()} NOW AND WIN!!!!!", f"{rnd.randint(10**9, 10**10)} 555 {rnd.randint(100, 999)} | >>>"))

    def text(good: bool) -> tuple[str, list[int]]:
        labels = [int(good if rnd.random() < 0.85 else not good) for _ in range(20)]
        return "\n".join(prose() if y else junk() for y in labels), labels

    learned = [(*quality.line_features(text(q == 1)[0])[:2], q) for q in (0, 1) * 100]
    model = quality.learn_lines(learned)
    right, shares = [], set()
    for q in (0, 1) * 50:
        body, labels = text(q == 1)
        features, lengths, _ = quality.line_features(body)
        right += (model.labels(features) == labels).tolist()
        shares.add(model.content_share(features, lengths))
    assert sum(right) >= 0.97 * len(right)
    assert sum(0 < share < 1 for share in shares) > 50


def test_margins_compare_the_best_sequences():
    from itertools import product

    rng = np.random.default_rng(2)
    for n in range(1, 6):
        model = quality.LineModel(rng.normal(size=(quality.N_FEATURES, 2)), rng.normal(size=(2, 2)))
        lines = rng.integers(0, 2, (n, quality.N_FEATURES)).astype(float)
        score = lambda y: sum((lines[i] @ model.emission)[y[i]] for i in range(n)) + sum(model.transition[y[i - 1], y[i]] for i in range(1, n))
        best = lambda i, label: max(score(y) for y in product((0, 1), repeat=n) if y[i] == label)
        assert np.allclose(model.margins(lines), [best(i, 1) - best(i, 0) for i in range(n)])


def test_quality_keeps_prose_and_drops_junk(spark):
    names = ["ada", "ben", "cem", "dov", "eli", "fay", "gus", "hal", "ivo"]
    prose = "\n".join(f"Then {a} met {b} at noon, and they spoke with {b}{a} of old {a}{b} songs." for a, b in zip(names, names[1:] + names[:1]))
    junk = "\n".join(f"<b>${i}% *** ||| #{i} &&& >>> item{i} ### $$$ ***" for i in range(12))
    docs = spark.createDataFrame([(i, prose if i % 2 else junk) for i in range(20)] + [(20, None), (21, ""), (None, prose)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(16)] + [(3, 1), (None, 1), (5, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    kept = {r.doc_id: r.q.kept for r in docs.select("doc_id", quality.judge("text", model).alias("q")).collect()}
    assert kept == {i: i % 2 == 1 for i in range(20)} | {20: False, 21: False, None: True}
    assert quality.train(docs, labels.where("quality = 1")) is None


def test_languages(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.train(docs.where(~unseen))
    rows = docs.where(unseen).select("lang", language.identify("text", model).alias("l")).collect()
    assert sum(r.lang == r.l.lang for r in rows) >= 0.98 * len(rows)
    assert sum(r.l.rejected for r in rows) <= 0.01 * len(rows)
    assert model.classify("")[0] == model.classify("12 % \n")[0] == model.classify("½ ① 12²")[0] == "und"
    assert model.classify("Это совсем другой язык и другая азбука.")[2]
    assert language.train(docs.limit(0)).classify("text") == ("und", 0.0, True)


def test_texts_in_a_language_not_learned_are_rejected(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    for left_out in ("fr", "es", "de"):
        model = language.train(docs.where(~unseen & (F.col("lang") != left_out)))
        rows = docs.where(unseen | (F.col("lang") == left_out)).select("lang", language.identify("text", model).rejected.alias("rejected")).collect()
        foreign, clean = [[r.rejected for r in rows if (r.lang == left_out) == other] for other in (True, False)]
        assert sum(foreign) >= 0.98 * len(foreign) and sum(clean) <= 0.01 * len(clean), left_out
