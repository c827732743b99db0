"""SimHash groups, Merkle proofs and the filter audit, against plain versions on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cropspark.llm import filter_audit, merkle, queries, simhash

CLASH = [f"'x' AS {name}" for name in ("print", "component", "label", "tree", "low", "root", "rows", "word", "failed")]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_the_components_of_all_close_pairs(spark):
    rnd = random.Random(5)
    words = [f"W{i}é" for i in range(2000)]
    texts = [None, "", " \n", "one", "one two", "ONE two", "x y", "w " * 70_000]
    for _ in range(12):
        base = rnd.choices(words, k=200)
        for _ in range(25):
            copy = list(base)
            for at in rnd.sample(range(200), rnd.choice((0, 1, 2, 4, 9))):
                copy[at] = rnd.choice(words)
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (None, "nothing like this one here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", *CLASH)
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = simhash.simhash_groups(docs).collect()
    assert len(found) == len(rows) and len(texts) - len(set(group)) > 100
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found if r.doc_id is not None} == {(i, prints[i], group[i]) for i in range(len(texts))}
    assert sorted((r.component_id is None, r.component_id) for r in found if r.doc_id is None) == [(False, group[1]), (True, None)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_all_close_fingerprints_meet(spark, bits):
    """Lone pairs that differ in any places, the bits outside both parts among them."""
    rng = np.random.default_rng(bits)
    values, flips = rng.integers(-(2**63), 2**63 - 1, 4000), [rng.choice(64, bits, replace=False) for _ in range(4000)]
    partners = [int(v) ^ int(np.bitwise_or.reduce(np.uint64(1) << f.astype(np.uint64)).view(np.int64)) for v, f in zip(values, flips)]
    prints = spark.createDataFrame([(int(v),) for v in [*values, *partners]], "print long")
    found = {r.print: r.component for r in simhash.close_fingerprints(prints).collect()}
    assert all(found[int(v)] == found[p] == min(int(v), p) for v, p in zip(values, partners))


def test_copies_of_fingerprints_are_never_sent_to_all_executors(spark, capsys):
    simhash.near_links(spark.range(1000).selectExpr("id AS print", "id AS label")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def digest(*values: str) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def climbed(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        start = at - at % 16
        steps.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 16])))
        at //= 16
    return steps


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 16, "a": 17, "é": 257, "b": 600}, {f"s{i:02}": 3 for i in range(40)}])
def test_merkle_proofs_equal_a_tree_built_in_memory(spark, sizes):
    leaves = {s: sorted((i, digest(f"{s} {i}")) for i in range(n)) for s, n in sizes.items()}
    rows = [(s, i, leaf) for s, own in leaves.items() for i, leaf in own]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").selectExpr("*", *CLASH)
    names = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climbed([leaf for _, leaf in leaves[s]]) for s in names}
    top = climbed([trees[s][-1][0] for s in names])
    proofs = merkle.merkle_proofs(table)
    found = proofs.select("source", "doc_id", "subroot", "root", "steps", "word", merkle.fold(F.col("leaf"), F.col("steps")).alias("folded"), merkle.proof_hash(F.col("steps")).alias("proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        steps = siblings(trees[r.source], r.doc_id) + siblings(top, names.index(r.source))
        assert [(s.before, s.after) for s in r.steps] == steps
        assert (r.subroot, r.root, r.folded, r.proof, r.word) == (trees[r.source][-1][0], top[-1][0], top[-1][0], digest(*(a + b for a, b in steps)), "x")


def test_merkle_tree_of_odd_rows(spark):
    """Repeated rows and rows without id give the same tree in any order; an empty table has none."""
    rows = [("a", None, "x"), ("a", None, "y"), ("a", 3, "z"), ("a", 3, "z"), (None, None, "q")] * 9
    roots = set()
    for parts in (1, 7):
        table = spark.createDataFrame(random.Random(parts).sample(rows, len(rows)), "source string, doc_id long, leaf string").repartition(parts)
        found = merkle.merkle_proofs(table).select("root", merkle.fold(F.col("leaf"), F.col("steps")).alias("folded")).collect()
        assert len(found) == len(rows)
        roots |= {value for r in found for value in r}
    assert len(roots) == 1
    assert merkle.merkle_proofs(table.limit(0)).count() == 0


def test_leaf_hash_separates_nulls_and_lengths(spark):
    row = spark.sql("SELECT 1 AS i, CAST(null AS string) AS n, 'é' AS t").select(merkle.leaf_hash("i", "n", "t").alias("h"), merkle.leaf_hash("t").alias("one")).first()
    assert (row.h, row.one) == (digest("1:1-2:é"), digest("2:é"))


def test_proofs_show_changed_documents(spark, tmp_path):
    texts = {i: t for i, t in enumerate(["Some Text", "plain", None, "", "CAPITALS"] * 8)}
    docs = spark.createDataFrame([(i, f"s{i % 3}", None, len(t or ""), t) for i, t in texts.items()], "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.dataset_proofs(spark, str(tmp_path)).collect()}
    checked = spark.range(40).selectExpr("id", "crc32(CAST(CAST(id AS string) AS binary)) % 5 = 0 AS changed").collect()
    assert any(r.changed for r in checked)
    for r in checked:
        assert found[r.id].verified == (not r.changed or (texts[r.id] or "").lower() == (texts[r.id] or ""))
        assert found[r.id].verified == (found[r.id].folded_root == found[r.id].root)


def test_filter_audit_equals_trying_all_orders(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", 500)
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "A b", "a$", "x" * 90_000, "word " * 60_000]
    for _ in range(150):
        text = " ".join(rnd.choices(words[: rnd.choice((20, 300))], k=rnd.choice((30, 49, 50, 51, 90))))
        texts.append(text + rnd.choice(["", "", " # ", "|", " CAPITALS HERE AND THERE"]))
    texts += texts[:60]
    rows = [(i, rnd.choice(["a", "b", "", None]), t) for i, t in enumerate(texts)] + [(None, "b", texts[9]), (3, "a", texts[3])]
    marks = {i: (rnd.choice((0, 1, None)), rnd.choice((0, 1, None))) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", *CLASH)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")

    judged = []
    for doc_id, source, text in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows),
        ]
        judged.append((source or "", {f for f, failed in zip("ABCDE", fails) if failed}, *marks.get(doc_id, (None, None))))
    expected, removed = {}, {}
    for order in permutations("ABCDE"):
        for part in {"a", "b", ""}:
            left = [j for j in judged if j[0] == part]
            gone: list = []
            for step, f in enumerate(order, 1):
                out = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                alone = sum(j[1] == {f} for j in judged if j[0] == part)
                expected[part, "".join(order), step] = (len(left), len(out), sum(f in j[1] for j in gone), alone, sum(j[2] == 1 for j in out), sum(j[3] == 1 for j in out))
                removed[part, f] = removed.get((part, f), 0) + len(out)
                gone += out
    found = filter_audit.filter_audit(docs, labels).collect()
    assert len(found) == len(expected) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0


def test_term_matrix_holds_every_word_count(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", 4)
    texts = ["a b a", "", "c a", None, "b b b b b", "é A"]
    docs = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    matrix, dictionary = filter_audit.term_matrix(docs)
    words = {r.word_id: bytes(r.word).decode() for r in dictionary.collect()}
    assert sorted(words.values()) == ["A", "a", "b", "c", "é"]
    counts = {}
    for shard in matrix.collect():
        for row, start, end in zip(shard.rows, shard.starts, shard.starts[1:]):
            counts[row.doc_id] = {words[shard.word_ids[c]]: n for c, n in zip(shard.columns[start:end], shard.counts[start:end])}
    assert counts == {i: {w: (t or "").split().count(w) for w in (t or "").split()} for i, t in enumerate(texts)}
