import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bagspark.llm.binary import read_tokens, write_tokens
from bagspark.llm.packing import best_fit, pack_documents
from bagspark.llm.tokens import Encoder, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def ids_of(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


ODD = st.sampled_from(["'s", "'re", "'", ".", ",", "<|endoftext|>", "<|", "é", "é", "̸", "=", " ", "\n", "\x0b", " ", "日本", "İ", "Σ", "9", "ab", "X", "_", "😀", "\x00"])


@given(st.lists(ODD, max_size=12).map("".join))
@settings(max_examples=300)
def test_pieces_give_the_ids_of_the_whole_text(text):
    encoder = Encoder.of(tokenizer_path())
    ids, bounds = encoder.encode(pa.array([text, None]), 7)
    assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7, 7] and bounds[-1] == len(ids)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60), max_size=15))
@settings(max_examples=200)
def test_plan_fills_every_slot_once(counts):
    runs, taken, placed = best_fit(counts, 40), defaultdict(list), defaultdict(list)
    for r in runs:
        for rank in range(r.first, r.last):
            k = rank - r.first
            placed[r.length].append(rank)
            taken[r.sequence + k // r.each].append((r.offset + k % r.each * r.length, r.length))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in counts.items()}
    for slots in taken.values():
        slots.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(slots, slots[1:], strict=False)) and slots[0][0] == 0 and sum(slots[-1]) <= 40
    rooms = []
    for size in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        room = min((r for r in rooms if r >= size), default=40)
        if room in rooms:
            rooms.remove(room)
        rooms.append(room - size)
    assert len(taken) <= len(rooms)


def test_packed_pieces_rebuild_the_documents(spark, documents, texts, tokenizer):
    rows = pack_documents(documents, tokenizer_path(), capacity=64, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.piece == len(pieces[r.doc_id]) // 64 and r.start == len(pieces[r.doc_id]) and len(r.ids) == r.length <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        pieces[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: ids_of(tokenizer, t, 0) for i, t in enumerate(texts)}
    for slots in sequences.values():
        slots.sort()
        assert [a for a, _ in slots] == [sum(n for _, n in slots[:k]) for k in range(len(slots))] and sum(slots[-1]) <= 64


def test_repeated_rows_and_empty_table_pack(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (None, None)], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path(), capacity=8).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4 and len({r.sequence_id for r in rows}) == 1
    assert pack_documents(docs.limit(0), tokenizer_path()).collect() == []


def test_files_give_back_every_document(spark, documents, texts, tokenizer, tmp_path):
    root = f"file://{tmp_path}/tokens"
    parts = write_tokens(documents.unionByName(spark.createDataFrame([(None, "no id")], "doc_id long, text string"), allowMissingColumns=True), root, tokenizer_path(), end=1)
    got = read_tokens(spark, root, parts, tokenizer_path(), with_ids=True).collect()
    got.sort(key=lambda r: r.start)
    expected = [(None, "no id"), *enumerate(texts)]
    assert [(r.doc_id, r.ids) for r in got] == [(i, ids_of(tokenizer, t, 1)) for i, t in expected]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in got)


def test_empty_table_writes_empty_files(spark, tmp_path):
    root = f"file://{tmp_path}/tokens"
    parts = write_tokens(spark.createDataFrame([], "doc_id long, text string"), root, tokenizer_path())
    assert read_tokens(spark, root, parts, tokenizer_path()).collect() == []
