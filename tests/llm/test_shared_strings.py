import hashlib
import random

import numpy as np
import pytest

from bagspark.llm.shared_strings import remove_shared_strings, suffix_ranks


def brute_force(rows, length):
    """Per row of (id, text): bytes, removed bytes, removed runs and digest, by comparing every string."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1 if i is not None else 0):
            s = data[p:p + length]
            first[s] = min(i, first.get(s, i))
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1 if i is not None else 0):
            if first[data[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not h for g, h in zip(gone, [False, *gone], strict=False))
        yield i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def removed(spark, rows, length):
    found = remove_shared_strings(spark.createDataFrame(rows, "doc_id int, text string, kept string"), length)
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()), key=str)


@pytest.mark.parametrize("length", [50, 27])
def test_equals_comparing_every_string(spark, texts, length):
    rng = random.Random(3)
    periodic = ["ab" * 300, "a" * 500, "a" * 49, "a" * 50, ("x" * 20 + "yz") * 30, " " * 400 + "tail"]
    parts = [t[i:i + rng.randrange(45, 140)] for t in texts if t and len(t) > 300 for i in (7, 150)]
    pasted = ["".join(rng.sample(parts, 3)) for _ in range(30)]
    rows = [(i, t, "clash") for i, t in enumerate([*texts, *periodic, *pasted, *periodic])]
    assert removed(spark, rows, length) == sorted(brute_force([r[:2] for r in rows], length), key=str)


def test_rows_without_id_and_with_the_same_id_stay_whole(spark):
    text = "".join(map(str, range(60)))
    rows = [(None, text, ""), (None, None, ""), (4, text, ""), (4, text, ""), (4, "x" + text, ""), (9, text + "é", "")]
    assert removed(spark, rows, 50) == sorted(brute_force([r[:2] for r in rows], 50), key=str)


def test_empty_table(spark):
    assert remove_shared_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_ranks_order_strings():
    data = np.frombuffer(b"banana bandana banana bandana and more of it banana band", np.uint8)
    strings = [data[i:i + 13].tobytes() for i in range(len(data) - 12)]
    ranks = suffix_ranks(data, 13)[:len(strings)]
    assert [strings[i] for i in np.argsort(ranks, kind="stable")] == sorted(strings)
    assert len(set(ranks.tolist())) == len(set(strings))
