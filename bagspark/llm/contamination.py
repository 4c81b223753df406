"""Removal of benchmark passages from training documents.

The benchmark's word windows form a hash set that every task gets; documents
are scanned where they lie and never shuffled.  A hit in the set is compared
word by word before it counts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from bagspark.llm.storage import free_name, stored
from bagspark.llm.words import ALPHANUMERIC, Words, covered, run_hashes, slices

#: Bytes of benchmark text in one broadcast set; a larger benchmark takes several scans.
#: A set takes its text and 32 bytes a word: about 100 MB for ordinary words, 290 MB at worst.
BLOCK_BYTES = 16 << 20


class WindowSet:
    """The windows of benchmark items, for each window length that occurs.

    Held as arrays: the benchmark's words once, and the hash and first word of
    every window in order of the hashes.
    """

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.items = [item for item, _ in items]
        self.words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        hashes, left, counts = self.words.hashes(), self.words.left(), self.words.counts()
        self.words.inside = None    # Only needed to hash the words.
        sizes = np.minimum(counts, length)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            runs = run_hashes(hashes, size)
            places = np.flatnonzero((np.repeat(sizes == size, counts) & (left >= size))[:len(runs)])
            places = places[np.argsort(runs[places])]
            self.windows[size] = runs[places], places

    def _with_items(self, places: np.ndarray, size: int) -> dict[bytes, set[str]]:
        """The windows at ``places`` with the items that hold them."""
        found: dict[bytes, set[str]] = defaultdict(set)
        for place, item in zip(places.tolist(), (np.searchsorted(self.words.first, places, side="right") - 1).tolist(), strict=True):
            found[self.words.word(place, place + size)].add(self.items[item])
        return found

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every window that occurs in one of the texts."""
        hashes, left = words.hashes(), words.left()
        for size, (known, places) in self.windows.items():
            runs = run_hashes(hashes, size)
            first = np.searchsorted(known, runs)
            hits = np.flatnonzero((known[np.minimum(first, len(known) - 1)] == runs) & (left[:len(runs)] >= size))
            first, last = first[hits], np.searchsorted(known, runs[hits], side="right")
            same: dict[int, dict[bytes, set[str]]] = {}
            for k, i, j in zip(hits.tolist(), first.tolist(), last.tolist(), strict=True):
                if i not in same:
                    same[i] = self._with_items(places[i:j], size)
                if items := same[i].get(words.word(k, k + size)):
                    yield k, size, items


def _scan(shared, columns: list[str], hits: str, items: str, own: list[str] | None, clean: bool):
    """Add the occurrences found to the lists of hit words and items; with ``own``, sum them up beside those columns."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                words = Words(part.column("text"), ALPHANUMERIC, lower=True)
                found = list(windows.occurrences(words))
                starts = np.array([k for k, _, _ in found], np.int64)
                hit = np.flatnonzero(covered(starts, np.array([s for _, s, _ in found], np.int64), len(words)))
                text = np.searchsorted(words.first, hit, side="right") - 1
                places, names = ([set(v or ()) for v in part.column(c).to_pylist()] for c in (hits, items))
                for t, place in zip(text.tolist(), (hit - words.first[text]).tolist(), strict=True):
                    places[t].add(place)
                for (_, _, found_in), t in zip(found, (np.searchsorted(words.first, starts, side="right") - 1).tolist(), strict=True):
                    names[t] |= found_in
                places, names = [sorted(p) for p in places], [sorted(n) for n in names]
                if own is None:
                    new = {hits: pa.array(places, pa.list_(pa.int32())), items: pa.array(names, pa.list_(pa.string()))}
                    yield pa.RecordBatch.from_arrays([new.get(c, part.column(c)) for c in columns], columns)
                else:
                    yield _summary(part, words, places, names, own, clean)
    return task


def _summary(part: pa.RecordBatch, words: Words, places: list, names: list, own: list[str], clean: bool) -> pa.RecordBatch:
    """Counts per document and, if ``clean``, its text without the hit words."""
    columns = {"n_words": pa.array(words.counts()), "n_hit": pa.array([len(p) for p in places], pa.int64()), "items": pa.array(names, pa.list_(pa.string())),
               "items_sha256": pa.array([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names], pa.string())}
    if clean:
        texts = part.column("text")
        if hit := [t for t, p in enumerate(places) if p]:
            new = [_without(texts[t].as_py().encode(), words, t, np.array(places[t])) for t in hit]
            texts = pc.replace_with_mask(texts, pa.array(np.isin(np.arange(len(texts)), hit)), pa.array(new, texts.type))
        columns["clean_text"] = texts
    return pa.RecordBatch.from_arrays([*(part.column(c) for c in own), *columns.values()], [*own, *columns])


def _without(text: bytes, words: Words, t: int, places: np.ndarray) -> str:
    """The text without the stretches of adjacent hit words; what stood between two of them goes too."""
    begin = words.bounds[t]
    cuts = np.flatnonzero(np.diff(places) > 1)
    firsts, lasts = places[np.concatenate(([0], cuts + 1))], places[np.concatenate((cuts, [len(places) - 1]))]
    kept, at = [], 0
    for s, e in zip((words.starts[words.first[t] + firsts] - begin).tolist(), (words.ends[words.first[t] + lasts] - begin).tolist(), strict=True):
        kept.append(text[at:s])
        at = e
    return b"".join([*kept, text[at:]]).decode()


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, clean: bool = True,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the words of ``docs`` that lie in a window of a benchmark item.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``.  Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case.  Each run of ``length`` words of an item is a window; an item
    with fewer words is one window as a whole.

    Returns the columns of ``docs`` with ``n_words``, ``n_hit``, ``items`` (ids
    of the items that occur, sorted as strings), ``items_sha256`` (of the ids
    joined by commas) and, if ``clean``, ``clean_text`` (the text without the
    hit words); columns of ``docs`` with those names are replaced.  Null texts
    have no words and stay null, items without words or id are never found, and
    items that share an id count once.  The set of windows is broadcast for
    about ``block_bytes`` of benchmark text at a time.
    """
    spark = docs.sparkSession
    found = {"n_words": LongType(), "n_hit": LongType(), "items": ArrayType(StringType()), "items_sha256": StringType()} | ({"clean_text": StringType()} if clean else {})
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in found])
    own, hits, items = docs.columns, free_name(docs, "hit_words"), free_name(docs, "hit_items")
    schema = StructType(list(docs.schema.fields))
    for name, kind in found.items():
        schema.add(name, kind)
    docs = docs.withColumns({hits: F.lit(None).cast("array<int>"), items: F.lit(None).cast("array<string>")})
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(WindowSet([(r.item_id, r.text) for r in rows], length))
        last = block == blocks - 1
        docs = docs.mapInArrow(_scan(shared, docs.columns, hits, items, own if last else None, clean), schema if last else docs.schema)
        if not last:
            docs = stored(docs, "contamination")
    return docs
