"""Periodic runs, SimHash groups and the dataset manifest, against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlab.llm import manifest as M
from churnlab.llm import simhash as S
from churnlab.llm.periodic import periodic_runs, runs


def brute_runs(words, least):
    found = {}
    for period in range(len(words) // 2, 0, -1):
        begin = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - begin >= max(least, 2 * period):
                    found[begin, i - begin] = period
                begin = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(60))
def test_runs(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < draw.choice([5, 40, 150]):
        block = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 9))]
        words += block * draw.choice([1, 1, 2, 5])
    for least in (2, 5, 12):
        assert runs(np.array(words), least) == brute_runs(words, least)


def test_runs_of_long_texts():
    """A million repeated words, and a phrase that recurs ten thousand times after other words."""
    assert runs(np.zeros(10**6, int), 12) == [(0, 10**6, 1)]
    phrase = [w for i in range(10**4) for w in (100 + i, *range(8))]
    assert runs(np.array(phrase), 12) == []


def test_periodic_runs(make_docs):
    draw = random.Random(1)
    rows = []
    for i in range(60):
        words = [f"w{draw.randrange(50)}" for _ in range(draw.randrange(40))]
        block = [f"Ω{draw.randrange(9)}" for _ in range(draw.randrange(1, 9))]
        rows.append((i, "\n ".join(words[:20] + block * draw.randrange(6) + words[20:] + block * draw.randrange(3))))
    rows.append((60, " ".join(["same"] * 30)))
    got = {r.doc_id: r for r in periodic_runs(make_docs(rows)).collect()}
    assert len(got) == len(rows) + 4
    for i, text in rows:
        words = text.split()
        want = sorted(brute_runs(words, 12), key=lambda r: (r[0], r[2]))
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [got[i].text for i in (900, 901, 902, 903)] == ["", "", "", "Ω"]


def test_fingerprint():
    words = [f"W{i % 7}é" for i in range(50)]
    values = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).replace("W", "w").encode(), 42) for i in range(48)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > 48)
    assert S.fingerprint(" \n ".join(words).encode()) == want
    assert S.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42) and S.fingerprint(b" \n") == 0


def near_codes(seed, count):
    """Made-up fingerprints: unrelated ones, chains of near ones, and one dense cluster."""
    draw = random.Random(seed)
    codes = {draw.getrandbits(64) for _ in range(count)}
    for start in (draw.getrandbits(64), draw.getrandbits(64), 0):
        code = start
        for _ in range(count // 4):
            for bit in draw.sample(range(64), draw.randrange(1, 6)):
                code ^= 1 << bit
            codes.add(code)
            code = code if draw.random() < 0.5 else start
    return np.array(sorted(codes), np.uint64)


def test_trees_bring_near_codes_together():
    codes = near_codes(1, 3000)
    for part in ((1 << 32) - 1, ((1 << 32) - 1) << 32):
        tree = S.VantageTree(codes[::3], part, 20)
        assert len(tree.points) > 50
        home, seen = {}, {}
        for leaf, rows, member in tree.leaves(codes, 1):
            for row in rows.tolist():
                seen.setdefault(row, set()).add(leaf)
                if member:
                    assert home.setdefault(row, leaf) == leaf
        assert len(home) == len(codes)
        apart = np.bitwise_count((codes[:, None] ^ codes) & np.uint64(part))
        for a, b in zip(*np.nonzero(apart <= 1), strict=True):
            assert home[a] in seen[b] or home[b] in seen[a]


@pytest.mark.parametrize("block", [40, 1 << 17])
def test_simhash_duplicates(spark, monkeypatch, block):
    codes = near_codes(2, 900)
    rows = [(i + 10, int(c)) for i, c in enumerate(codes.view(np.int64))] + [(5, int(codes.view(np.int64)[7]))]
    monkeypatch.setattr(S, "fingerprints", lambda docs, size: docs)
    got = S.simhash_duplicates(spark.createDataFrame(rows, "doc_id long, code long"), sample=300, leaf=60, block=block)
    ids = np.array([r[0] for r in rows])
    every = np.array([r[1] for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(every[:, None] ^ every) <= 3
    least = ids.copy()
    while True:
        spread = np.where(near, least, ids.max()).min(axis=1)
        if (spread == least).all():
            break
        least = spread
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(zip(ids.tolist(), least.tolist(), strict=True))


def test_simhash_duplicates_of_odd_rows(make_docs):
    text = " ".join(f"w{i}" for i in range(200))
    got = S.simhash_duplicates(make_docs([(3, text), (2, text.upper()), (4, "one"), (4, "one")]))
    rows = sorted((r.doc_id, r.component_id) for r in got.collect())
    assert rows == [(2, 2), (3, 2), (4, 4), (4, 4), (900, 900), (901, 900), (902, 900), (903, 903)]
    assert S.simhash_duplicates(make_docs([], odd=False)).count() == 0


def fold(nodes, trail):
    """Root of a list of nodes; ``trail`` gets, per leaf, its siblings level by level."""
    where = {i: i for i in range(len(nodes))}
    while len(nodes) > 1:
        for leaf, at in where.items():
            begin = at - at % 3
            trail[leaf].append((nodes[begin:at], nodes[at + 1:begin + 3]))
            where[leaf] = at // 3
        nodes = [hashlib.sha256("".join(nodes[i:i + 3]).encode()).hexdigest() for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("height", [1, 7])
def test_dataset_manifest(make_docs, height):
    draw = random.Random(4)
    rows = [(i * 7 % 101, f"text {i}\nend", "en", draw.choice([None, "", "a", "a", "a", "Ω", "é", "b"]))
            for i in range(101)] + [(500 + i, "x", None, f"alone {i}") for i in range(20)]
    docs = make_docs(rows).withColumn("n_chars", F.length("text"))
    damaged = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in M.dataset_manifest(docs, {"text": damaged}, height).collect()}

    leaves, texts = {}, {}
    for r in docs.collect():
        texts[r.doc_id] = r.text
        values = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        framed = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
        leaves.setdefault(r.source, []).append((r.doc_id, hashlib.sha256(framed.encode()).hexdigest()))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trails, subroots = {}, []
    for source in order:
        leaves[source].sort()
        trails[source] = [[] for _ in leaves[source]]
        subroots.append(fold([leaf for _, leaf in leaves[source]], trails[source]))
    upper = [[] for _ in order]
    root = fold(subroots, upper)
    assert len(got) == docs.count()
    for k, source in enumerate(order):
        for (doc_id, leaf), trail in zip(leaves[source], trails[source], strict=True):
            row = got[doc_id]
            proof = "".join("".join(a + b) for a, b in trail + upper[k])
            assert (row.leaf, row.subroot, row.root, row.proof) == (leaf, subroots[k], root, proof)
            whole = doc_id % 2 == 1 or "\n" not in (texts[doc_id] or "")
            assert row.verified == (row.folded_root == root) == whole


def test_manifest_without_rows_or_copy(make_docs):
    docs = make_docs([], odd=False).withColumn("n_chars", F.length("text"))
    assert M.dataset_manifest(docs).count() == 0
    one = M.dataset_manifest(make_docs([(1, "a")], odd=False).withColumn("n_chars", F.length("text"))).first()
    assert one.leaf == one.root == one.subroot == one.folded_root and one.proof == "" and one.verified
