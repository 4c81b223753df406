import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from bagspark.llm import similarity
from bagspark.llm.components import connected_components
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size=5):
    w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def brute_force(texts):
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    found = components(range(len(sets)), links)
    return {i: (len(s), found[i]) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def copies(texts):
    """Groups of near copies with ever more edits, so that some link only through others."""
    rng = random.Random(11)
    out = list(texts)
    for _ in range(6):
        text = prose(rng, rng.randrange(60, 300), tuple(f"w{k}" for k in range(500))).split(" ")
        for _ in range(25):
            new = list(text)
            for _ in range(rng.randrange(0, 9)):
                new[rng.randrange(len(new))] = f"edit{rng.random()}"
            out.append(" ".join(new))
            if rng.random() < 0.5:
                text = new
    shared = "released under the terms of some well known licence text"
    return out + [f"{prose(rng, 9)} {shared}" for _ in range(60)]


@pytest.mark.parametrize("group_rows", [similarity.GROUP_ROWS, 10])
def test_equals_comparing_all_pairs(spark, copies, group_rows):
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs, group_rows=group_rows).collect()}
    assert got == brute_force(copies)


def test_tree_never_drops_a_similar_pair():
    rng = np.random.default_rng(3)
    sets = []
    for n in (5, 30, 80, 90, 120, 400):
        base = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        for _ in range(12):
            own = base.copy()
            changed = rng.integers(0, n, rng.integers(0, n // 4 + 1))
            own[changed] = rng.integers(0, 1 << 63, len(changed), dtype=np.uint64)
            sets.append(np.unique(own))
    sets.sort(key=len)
    a, b, _ = similarity.possible_pairs(np.array([similarity.signature(s) for s in sets], object), np.array([len(s) for s in sets]), 0.8)
    possible = set(zip(a.tolist(), b.tolist(), strict=True))
    overlap = {(i, j): len(np.intersect1d(sets[i], sets[j])) for i, j in combinations(range(len(sets)), 2)}
    similar = {(i, j) for (i, j), o in overlap.items() if 5 * o >= 4 * (len(sets[i]) + len(sets[j]) - o)}
    assert similar <= possible and len(possible) < len(overlap) / 4 and len(similar) > 50


def test_sent_hashes_suffice():
    for n in range(1, 60):
        for m in range(n, n * 5 // 4 + 1):
            need = -(-4 * (n + m) // 9)
            assert similarity.sent_hashes(n, Fraction(4, 5)) >= n - need + 1 and similarity.sent_hashes(m, Fraction(4, 5)) >= m - max(need, -(-4 * m // 5)) + 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (2, "A  b"), (None, "a\nb"), (7, None), (8, ""), (None, "z"), (9, "a b c")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similarity.similar_groups(docs).collect()))
    assert got == [(0, 1, 0), (0, 1, 2), (2, 1, 2), (3, 1, 2), (3, 1, 2), (7, 0, 7), (8, 0, 8), (9, 1, 9)]
    assert similarity.similar_groups(docs.limit(0)).collect() == []


def test_keep_one(spark):
    docs = spark.createDataFrame([(1, "x"), (2, "x"), (None, "x"), (4, None)], "doc_id long, text string")
    kept = similarity.keep_one(docs, similarity.similar_groups(docs)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "4"]


def test_keep_one_with_ids_used_more_than_once(spark):
    rows = [(1, "x"), (1, "x"), (2, "x"), (None, "y"), (None, "y"), (3, "z"), (5, "z"), (5, "clean"), (6, "q"), (6, "r"), (7, None), (7, None), (8, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    kept = similarity.keep_one(docs, similarity.similar_groups(docs)).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept))) == sorted(map(str, [(1, "x"), (None, "y"), (3, "z"), (5, "clean"), (6, "q"), (6, "r"), (7, None), (8, None)]))


def test_components_of_a_chain_and_a_star(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for pair in links for x in pair}
    assert got == {k: v for k, v in components(nodes, links).items() if k != 300}
