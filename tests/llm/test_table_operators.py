"""Operators that relate documents to each other, against brute force on small tables."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropspark.llm import fingerprints, mixing, near_duplicates, secret_scan, token_files, tokens
from cropspark.session import new_work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Columns that operators might use themselves; they must not get in the way.
CLASH = [f"'x' AS {name}" for name in ("size", "rep", "codes", "label", "n", "component")]


def edited_copies(rnd: random.Random) -> list[str]:
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(3):
        base = rnd.choices(words, k=140)
        for _ in range(40):
            copy = list(base)
            for at in rnd.sample(range(140), rnd.choice((0, 1, 1, 2, 2, 3, 4, 5))):
                copy[at] = rnd.choice(words)
            texts.append(" ".join(copy))
    return texts + texts[:5] + ["a b", "A  B", "b a", "", " \n", None, "one", "x" * 30_000] + [" ".join(rnd.choices(words, k=60)) for _ in range(30)]


def test_near_duplicates_are_the_components_of_all_pairs(spark):
    texts = edited_copies(random.Random(3))
    random.Random(4).shuffle(texts)
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", *CLASH)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    sets = [set(near_duplicates.shingles(t or "").tolist()) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {(i, len(sets[i]), group[i]) for i in range(len(texts))}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    rows = spark.createDataFrame([("a b\nc\nc", "c\na b\nc", "a b\nc", "c"), (None, "", "", "c")], "t string, u string, v string, w string")
    prints = rows.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "tuvw"))
    flags = prints.select(
        (F.col("t") == F.col("u")).alias("same"),
        (F.col("t") == fingerprints.add(F.col("v"), F.col("w"))).alias("added"),
        (fingerprints.remove(F.col("u"), F.col("w")) == F.col("v")).alias("removed"),
        (F.col("v") == F.col("u")).alias("other"),
        fingerprints.likeness(F.col("t"), F.col("u")).alias("near"),
    ).collect()
    assert tuple(flags[0]) == (True, True, True, False, 1.0)
    assert flags[1].same and flags[1].near == 1.0




@pytest.mark.parametrize("ids", [[], [7], [1, 3, 5, 9], list(range(0, 4000, 7)), [None, 1 - 2**63, -4, 8, 2**62]])
def test_next_row_over_many_ranges(spark, ids):
    """``ids`` are in ascending order."""
    docs = spark.createDataFrame([(i, str(i)) for i in random.Random(1).sample(ids, len(ids))], "doc_id long, text string")
    found = {r.doc_id: r.next.text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert found == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}


def test_token_blocks_and_files():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [2**32 - 1, 0], [5] * 9, rng.integers(0, 50_000, 999), np.r_[rng.integers(9, 99, 500), 2**31]):
        ids = np.array(ids, tokens.ID)
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()
    documents = [(i or None, rng.integers(0, 50_000, n).astype(tokens.ID)) for i, n in enumerate((0, 3, 0, 200_000, 1, 65_536, 0))]
    out = io.BytesIO()
    assert token_files.write_file(out, ((i, ids.tobytes()) for i, ids in documents)) == (7, 265_540)
    assert [(i, ids.tolist()) for i, ids in token_files.read_file(out)] == [(i, ids.tolist()) for i, ids in documents]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_stored_tokens_read_back_in_order(spark):
    texts = ["Some text.", None, "", "More of it " * 500, "é\n"]
    docs = spark.createDataFrame([(5 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    files = token_files.write_tokens(docs, new_work_dir(spark, "tokens"), TOKENIZER, end=2)
    library, start, expected = tokens.load_tokenizer(TOKENIZER), 0, []
    for i, text in sorted((5 - i, t) for i, t in enumerate(texts)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(tokens.id_bytes(ids))))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_tokens(files).collect())) == expected
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), new_work_dir(spark, "tokens"), TOKENIZER, end=2)).count() == 0


def test_mix_meets_its_targets(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["a", "b", "c", "d", None]), "w " * rnd.choice((1, 30, 200, 3000))) for i in range(400)]
    rows += [(400, "big", " v\n" * 200_000), (401, "e", None), (402, "e", " "), (None, "a", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS target", "1 AS blocks", "1 AS bucket")
    taken = mixing.mix(docs)
    again = {(r.doc_id, r.taken) for r in mixing.mix(docs.repartition(3)).collect()}
    found = {r.doc_id: r for r in taken.collect()}
    assert {(i, r.taken) for i, r in found.items()} == again and len(found) == len(rows)
    sums: dict = {}
    for i, source, text in rows:
        r = found[i]
        assert r.size == len((text or "").split()) and 0 <= r.taken <= 2 * r.size
        assert r.taken == sum(s.words for s in r.shards)
        total = sums.setdefault(source, [0, 0, r.target])
        total[0] += r.size
        total[1] += r.taken
    weights = dict(zip(["a", "b", "big", "c", "d", "e", None], [5, 2, 1, 5, 2, 1, 5]))
    assert sum(t for _, _, t in sums.values()) == pytest.approx(1.5 * sum(s for s, _, _ in sums.values()))
    level = {s: t / weights[s] for s, (size, _, t) in sums.items() if t < 2 * size - 1e-6}
    assert all(x == pytest.approx(max(level.values())) for x in level.values())
    assert all(abs(took - target) <= 2 * mixing.BLOCK_WORDS for _, took, target in sums.values())
    shard_words = dict.fromkeys(range(1, mixing.SHARDS + 1), 0)
    for r in found.values():
        for s in r.shards:
            shard_words[s.shard] += s.words
    mean = sum(shard_words.values()) / mixing.SHARDS
    assert all(abs(n - mean) <= 3 * len(sums) * mixing.BLOCK_WORDS for n in shard_words.values())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_take_their_own_blocks(spark):
    """The words of each document in each shard, against drawing the blocks one by one."""
    rnd = random.Random(5)
    docs = spark.createDataFrame([(i, "a" if i % 3 else None, "w " * rnd.choice((1, 7, 90, 800))) for i in range(60)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in mixing.mix(docs, block=8, shards=5).collect()}
    for source in (0, 1):
        own = [found[i] for i in range(60) if bool(i % 3) == bool(source)]
        block = own[0].source_size and max(min(own[0].source_size // 8, 8), 1)
        per_shard = [sum(s.words for r in own for s in r.shards if s.shard == shard) for shard in range(1, 6)]
        upto = [int(own[0].target * s / (5 * block) + 0.5) for s in range(6)]
        # Only the last block of a source may be shorter than the others.
        assert all(0 <= (b - a) * block - words <= 2 * block for a, b, words in zip(upto, upto[1:], per_shard))


@pytest.mark.parametrize("words", [1, 10, 65, 700])
def test_small_sources_come_near_their_target(spark, words):
    rows = [(0, "a", "w " * 50_000)] + [(1 + i, "b", "w") for i in range(words)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).where("source_size < 1000").collect()
    assert abs(sum(r.taken for r in found) - found[0].target) <= max(1, words / 32)


def test_shard_quotas_follow_the_highest_quotients(spark):
    targets = {"a": 6400.0, "b": 2500.0, "c": 333.0}
    quotas = mixing.shard_quotas(spark.createDataFrame(list(targets.items()), "source string, target double"), shards=5, block=64)
    totals = {r.source: r.blocks for r in quotas.groupBy("source").agg(F.sum("blocks").alias("blocks")).collect()}
    quotients = sorted(((t / (q + 0.5), s) for s, t in targets.items() for q in range(200)), reverse=True)[: sum(totals.values())]
    assert totals == {s: sum(x == s for _, x in quotients) for s in targets}


def test_secret_scan_learns_from_labelled_findings(spark):
    rnd = random.Random(1)
    # Made-up credentials: random characters.
    value = lambda: "".join(rnd.choices("abcdefghijkABCDEFGHIJK0123456789", k=32))
    texts = [f"set api_key = '{value()}' here" if i % 2 else f"see /data/page/item{i:016d} and 20240101-000000-{i:04d} there" for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (61, ""), (62, "x" * 50)], "doc_id long, text string")
    found = secret_scan.candidates(docs)
    rows = found.collect()
    assert len(rows) == 90 and all(texts[r.doc_id][r.start :].startswith(r.value) for r in rows)
    model = secret_scan.train(found.where("doc_id < 40").withColumn("is_secret", F.col("doc_id") % 2 == 1))
    assert all(r.is_secret == (r.doc_id % 2 == 1) for r in secret_scan.judge(found, model).collect())
    assert secret_scan.train(found.limit(0).withColumn("is_secret", F.lit(True))) is None
    assert secret_scan.judge(found, None).where("is_secret").count() == 90


def test_many_candidates_of_one_text_keep_their_places(spark):
    """Thousands of made-up candidates, around the lengths at which places are summed up in parts."""
    for n in (1, 255, 256, 257, 3000):
        text = "é " + " x ".join(f"token = '{i:020d}'" if i % 3 else f"{i:017d}" for i in range(n))
        rows = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert len(rows) == n
        for r in rows:
            assert text[r.start :].startswith(r.value)
            around = text[: r.start], text[r.start + len(r.value) :]
            assert around[0].endswith(r.before) and around[1].startswith(r.after)
            assert len(r.before) == min(40, len(around[0])) or n > 1


def test_values_assigned_to_a_credential_word_are_candidates(spark):
    # Made-up credentials.
    texts = {
        'api_key = "QwRtYpSdFgHjKlZx" here': "QwRtYpSdFgHjKlZx",
        "password: sunflower.": "sunflower",
        "{'db_passwd': 'pa,ss; word'}": "pa,ss; word",
        "TOKEN=aB3dE5gH&next=1": "aB3dE5gH",
        "Authorization: Bearer abcdefghijkl, more": "abcdefghijkl",
        "SECRET_2=0123456789abcdefXYZ== and so on": "0123456789abcdefXYZ==",
        "password: short": None,
        "the sunflower and its seeds": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.value, r.start) for r in secret_scan.candidates(docs).collect()}
    assert found == {(i, value, text.index(value)) for i, (text, value) in enumerate(texts.items()) if value}
