import hashlib
import pickle
import re

import pytest

from bagspark.llm.contamination import WindowSet, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(texts, items, length=10):
    windows = {}
    for item, text in items:
        w = WORD.findall(lowered(text))
        if item is not None and w:
            size = min(length, len(w))
            for i in range(len(w) - size + 1):
                windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    for text in texts:
        w = WORD.findall(lowered(text))
        hit, found = set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        yield len(w), len(hit), sorted(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


@pytest.fixture
def items(texts):
    return [(10, texts[13][:200]), (9, "THE of, and-to"), (9, texts[20]), (7, ""), (6, None), (None, texts[6]), (5, "lamp"), (4, texts[13][:200])]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_equals_comparing_every_window(spark, documents, texts, items, block_bytes):
    found = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.items_sha256) for r in found.collect()}
    assert got == dict(enumerate(brute_force(texts, items)))


def test_clean_text_loses_the_hit_words_only(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, THREE! Keep é that."), (2, None), (3, "one two"), (4, "one two three one two three end")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    got = {r.doc_id: r.clean_text for r in find_contamination(docs, bench).collect()}
    assert got == {1: "Keep this. ! Keep é that.", 2: None, 3: "one two", 4: " end"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, none).collect()] == [0]
    assert find_contamination(docs.limit(0), none).collect() == []


def test_the_set_takes_32_bytes_a_word_beside_its_text():
    items = [(str(i), " ".join(f"{(i * 7919 + k * k) % 5003}" for k in range(500))) for i in range(100)]
    assert len(pickle.dumps(WindowSet(items, 10))) < sum(len(text) for _, text in items) + 32 * 500 * 100 + 10_000
