"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from cropspark.llm import near_duplicates

# Made-up addresses.
PROSE = {"en": "the river runs through the old town and people walk there", "de": "der fluss geht durch die alte stadt und viele leute gehen dort"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_stage_takes_effect(spark):
    rows = [(i, f"{text} {i} " + " ".join(f"{w}{i}" for w in text.split()), lang, "s1", 0) for i, (lang, text) in enumerate(list(PROSE.items()) * 10)]
    rows += [(20, rows[0][1], "en", "s1", 0), (21, "123 456", "en", None, None), (22, None, None, None, None), (23, "the town and the people: joe@x.example.org walk", "en", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {*range(21), 23} and set(kept[1]) == {*range(20), 23}
    assert "<email>" in kept[2][23] and "@" not in kept[2][23]
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert ids.where("n_tokens > 0").count() == docs.count() > 0


def test_mix_keeps_rows_without_an_id(spark):
    rows = [(i if i % 2 else None, "one two three four five " * 40, None, "s1", 0) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = [r.doc_id for r in corpus_pipeline.mixed_sources(spark, docs, "").collect()]
    assert set(mixed) == {None, 1, 3, 5}


def test_copies_with_a_similarity_from_80_percent_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 runs of five words
    texts = [words, [*words[:50], "x", *words[51:98], *["y"] * 6], [*words[:90], *(f"z{i}" for i in range(14))], [*words[:70], *(f"v{i}" for i in range(34))]]
    sets = [set(near_duplicates.shingles(" ".join(t)).tolist()) for t in texts]
    likeness = [len(sets[0] & s) / len(sets[0] | s) for s in sets]
    assert 0.80 <= likeness[1] < 0.85 and max(likeness[2:]) < 0.80, likeness
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s1", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {0, 2, 3}


def test_copies_are_judged_by_row(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(5, a), (5, a), (None, b), (None, b), (7, c), (8, c), (8, d), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s1", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, a), (None, b), (7, c), (8, d), (None, None), (None, None)], key=str)
