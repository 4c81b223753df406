import hashlib
import re
from collections import Counter

import pytest

from bagspark.llm.repeats import levels, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        yield len(w), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize(("length", "first"), [(35, 18), (35, 35), (12, 3), (1, 1)])
def test_equals_counting_every_window(documents, texts, length, first):
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(documents, length, first).collect()}
    assert got == dict(enumerate(brute_force(texts, length)))


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (None, "alone"), (None, None), (2, "short text"), (2, "another text")]
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == [(0, 0, 0), (0, 1, 0), (1, 40, 40), (1, 40, 40), (2, 2, 0), (2, 2, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_levels_at_most_double():
    assert levels(35, 18) == [18, 35] and levels(35, 5) == [5, 9, 18, 35] and levels(7, 7) == [7]
