"""Exact and near duplicates, repeated passages and benchmark passages, against brute force."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from churnlab.llm import near
from churnlab.llm.components import components
from churnlab.llm.decontaminate import contaminated_documents
from churnlab.llm.exact import exact_duplicates
from churnlab.llm.near import near_duplicates
from churnlab.llm.repeats import remove_repeats


def prose(n, seed, words=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(words)}" for _ in range(n)]


def changed(words, places, seed):
    words, draw = list(words), random.Random(seed)
    for i in draw.sample(range(len(words)), places):
        words[i] = f"x{draw.randrange(10**6)}"
    return words


def corpus():
    """Made-up texts: copies, near copies of several degrees, shared passages, repeated words."""
    base, passage = prose(150, 1), prose(30, 2)
    rows = [base, base, *(changed(base, k % 6, k) for k in range(1, 30)), prose(200, 3),
            prose(60, 4) + passage + prose(40, 5), passage + prose(80, 6), prose(20, 7) + passage,
            ["a"] * 70, ["a"] * 45, ["B", "c"], ["b", "C"], prose(3, 8), prose(25, 9) * 3]
    return [(i, " ".join(w)) for i, w in enumerate(rows)]


def test_exact_duplicates(make_docs):
    rows = [(5, "one two"), (3, "one  two\n"), (4, "onetwo"), (7, "one two "), (1, "One two")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_duplicates(make_docs(rows)).collect()}
    assert got == {5: (3, 4, False), 3: (3, 4, True), 4: (3, 4, False), 7: (3, 4, False), 1: (1, 1, True),
                   900: (902, 3, False), 901: (902, 3, False), 902: (902, 3, True), 903: (903, 1, True)}


def test_exact_duplicates_compares_full_bytes(make_docs):
    rows = [(1, "same"), (2, "same "), (3, "other"), (4, "sa me")]
    weak = exact_duplicates(make_docs(rows, odd=False), digest=lambda text: F.lit("all alike"))
    assert {r.doc_id: r.keep_id for r in weak.collect()} == {1: 2, 2: 2, 3: 3, 4: 2}


def test_exact_duplicates_state_goes_on(make_docs, tmp_path):
    first, second = make_docs([(1, "a b"), (2, "c")], odd=False), make_docs([(3, "ab")], odd=False)
    exact_duplicates(first, folder=str(tmp_path / "state")).collect()
    got = exact_duplicates(second, folder=str(tmp_path / "state"), content=first.unionByName(second))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got.collect()} == {1: (1, 2), 3: (1, 2), 2: (2, 1)}


@pytest.mark.parametrize(("size", "percent", "crowd"), [(4, 85, 32), (5, 80, 2)])
def test_near_duplicates(make_docs, monkeypatch, size, percent, crowd):
    monkeypatch.setattr(near, "CROWD", crowd)
    rows = corpus()
    sets = {}
    for i, text in rows:
        w = text.lower().split()
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or {tuple(w)}
    owner = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((owner[a], owner[b]))
                owner = {k: low if v == high else v for k, v in owner.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates(make_docs(rows), size, percent).collect()}
    assert got == {i: (len(s), owner[i]) for i, s in sets.items()} | {
        900: (0, 900), 901: (0, 901), 902: (0, 902), 903: (1, 903)}


def test_near_duplicates_of_an_id_with_two_texts(make_docs):
    one, two = prose(150, 1), prose(150, 2)
    rows = [(1, one), (1, two), (2, changed(one, 1, 3)), (3, changed(two, 1, 4)), (4, prose(150, 5))]
    got = near_duplicates(make_docs([(i, " ".join(w)) for i, w in rows], odd=False))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_remove_repeats(make_docs):
    rows, seen, want = corpus(), set(), {}
    for i, text in rows:
        words = text.split()
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone.update(range(j, j + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(make_docs(rows)).collect()}
    assert got == want | {900: (0, 0, ""), 901: (0, 0, ""), 902: (0, 0, ""), 903: (1, 0, "Ω")}


def test_benchmark_passages(spark, make_docs):
    item, short = prose(35, 20), prose(7, 21)
    rows = [(1, " ".join(prose(50, 22) + item + prose(50, 23))),
            (2, " ".join(prose(50, 24) + changed(item, 3, 1)).upper()),
            (3, " ".join(item[10:26])), (4, " ".join(item[:9] + prose(50, 25))),
            (5, " ".join(prose(9, 26) + short)), (6, " ".join(prose(300, 27)))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")],
                                      "item_id long, text string")
    for block_bytes in (10**6, 1):
        found = contaminated_documents(make_docs(rows), benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 1), (5, 2)]
    at = {r.doc_id: (r.matched_words, r.first_word, r.last_word) for r in found}
    assert at[1] == (35, 50, 84) and at[3] == (16, 0, 15)


@pytest.mark.parametrize(("least", "agree"), [(13, 0.8), (8, 0.7)])
def test_benchmark_passages_with_words_replaced_anywhere(spark, make_docs, least, agree):
    """Every placement of as many replaced words as may differ, and of one more."""
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (1, 4, 5, 7, 9, 10, 11, 12, 13, 14)}
    rows, want = [], set()
    for n, item in items.items():
        size = min(n, least)
        differ = max(d for d in range(size) if size - d >= agree * size)
        for replaced in (differ, differ + 1):
            for gaps in itertools.combinations(range(size), replaced):
                if replaced == differ:
                    want.add((len(rows), n))
                part = ["x" if k in gaps else w for k, w in enumerate(item[:size])]
                rows.append((len(rows), " ".join(["before", *part, *["after"] * (n - size)])))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()],
                                      "item_id long, text string")
    got = contaminated_documents(make_docs(rows, odd=False), benchmark, least, agree).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_empty_tables(spark, make_docs):
    docs = make_docs([], odd=False)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (exact_duplicates(docs), near_duplicates(docs), remove_repeats(docs),
                   contaminated_documents(docs, benchmark)):
        assert result.count() == 0


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    near = collections.defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {}
    for node in sorted(near):
        todo = [node] if node not in want else []
        while todo:
            at = todo.pop()
            if at not in want:
                want[at] = node
                todo += near[at]
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == want
