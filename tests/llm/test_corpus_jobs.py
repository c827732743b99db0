"""The result columns of the corpus jobs, against plain computations over a small table of odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from cropspark.llm import queries, tokens

# Made-up texts; no address, number or card here belongs to anyone.
PIECES = [
    "The MIT License", "apache license", "GNU General Public\nLicense", "a.b@x.example.com", "10.0.0.255", "10.0.0.256", "+1 (555) 010-9999",
    "4111 1111 1111 1111", "4111 1111 1111 1112", "é", "日本", "𝒳", "\n", "\n\n", "same line\nsame line\n", "#$%", "<b>", "one two three", "one two three", "\x1c", " ", "½",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rnd = random.Random(7)
    texts = [None, "", " ", "½ 12", "x" * 50_000, "word " * 60, *(" ".join(rnd.choices(PIECES, k=rnd.choice((1, 5, 30, 90)))) for _ in range(60))]
    texts += texts[6:9]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i + 1, t, ("en", "de", None)[i % 3], "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(3 * i + 1, i % 2, 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, {3 * i + 1: t or "" for i, t in enumerate(texts)}


def by_id(found, texts):
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_edited_fingerprints(spark, corpus):
    folder, texts = corpus
    found, ids = by_id(queries.edited_fingerprints(spark, folder), texts), sorted(texts)
    prints: dict = {}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, half, r = texts[i], len(texts[i]) // 2, found[i]
        edited = text[: len(text) - half] + texts[following][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        for body, value in ((text, r.fingerprint), (edited, r.edited_fingerprint)):
            assert prints.setdefault(body, value) == value
        assert r.near_edited == 1 or edited != text


def test_license_places(spark, corpus):
    folder, texts = corpus
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, r in by_id(queries.license_notices(spark, folder), texts).items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[i])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_spans(spark, corpus):
    folder, texts = corpus
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    for i, r in by_id(queries.personal_data_spans(spark, folder), texts).items():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(p, texts[i]) if right(m[0])] for kind, (p, right) in kinds.items()}
        assert [r[f"n_{kind}"] for kind in kinds] == [len(found) for found in spans.values()]
        assert r.base_sha256 == sha256(",".join(s for found in spans.values() for s in found))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_digests(spark, corpus):
    folder, texts = corpus
    library = tokens.load_tokenizer(queries.tokenizer_path())
    for i, r in by_id(queries.token_round_trip(spark, folder), texts).items():
        ids = library.encode(texts[i], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))


def test_quality_columns(spark, corpus):
    folder, texts = corpus
    for i, r in by_id(queries.quality_verdicts(spark, folder), texts).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i])
        lines = texts[i].split("\n")
        repeated = sum(1 for k, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:k])
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[i])), repeated, len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_language_columns(spark, corpus):
    folder, texts = corpus
    for i, r in by_id(queries.languages(spark, folder), texts).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert r.lang_pred in ({"en", "de"} if any(map(str.isalpha, texts[i])) else {"und"}) and 0 <= r.score <= 1
