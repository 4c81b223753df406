"""Removal of long passages that occur more than once in a corpus.

A passage is a window of consecutive words.  Counting every window of the
full length would move one row per word of the corpus, so lengths are doubled
level by level: shorter windows go first, and a window that occurs once rules
out every longer window around it.  Only what is left is extended to twice
the length, until the full length is reached or no candidate survives.

At a level shorter than the full length not every short window has to be
counted: one per full window is enough if both occurrences of a passage pick
the same one, so each full window sends its short window of lowest hash.

The texts are written once, in blocks (see :mod:`bagspark.llm.blocks`).  A
block asks which of its windows another block has too; only hashes move.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.llm import blocks
from bagspark.llm.words import Words, covered, run_hashes, slices

RESULT = "n_words long, n_removed long, kept_text string, kept_sha256 string"


def levels(length: int, first: int) -> list[int]:
    """Window lengths from about ``first`` words, each at most twice the one before, up to ``length``."""
    found = [length]
    while found[0] > first:
        found.insert(0, -(-found[0] // 2))
    return found


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, by their start."""
    size, best = 1, values
    while size * 2 <= width:
        best = pick(best[:-size], best[size:])
        size *= 2
    rest = width - size
    return pick(best[:len(best) - rest], best[rest:]) if rest else best


class _Candidates:
    """The full windows of a slice that may still occur twice."""

    def __init__(self, texts: pa.Array, length: int):
        self.words, self.length = Words(texts), length
        self.hashes = self.words.hashes()
        self.alive = self.words.left()[:max(0, len(self.words) - length + 1)] >= length

    def keep(self, size: int, repeated: np.ndarray) -> None:
        """Drop the windows whose short window of ``size`` words is not in ``repeated``."""
        if self.alive.any():
            hashes = run_hashes(self.hashes, size)
            self.alive &= np.isin(_extreme(hashes, self.length - size + 1, np.minimum), repeated)

    def picked(self, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` words that the candidates send, one for each place."""
        if not self.alive.any():
            return np.zeros(0, np.uint64)
        hashes, width = run_hashes(self.hashes, size), self.length - size + 1
        lowest = np.where(self.alive, _extreme(hashes, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, np.uint64)
        return hashes[(_extreme(np.concatenate((edge, lowest, edge)), width, np.maximum) == hashes) & (hashes > 0)]


def _texts(rows: pa.Table):
    """The rows of a block in slices of bounded size, each with its texts."""
    rows = rows.combine_chunks()
    text = rows.column("text").combine_chunks()
    for i, j in slices(text):
        yield rows.slice(i, j - i), text.slice(i, j - i)


def _candidates(rows: pa.Table, repeated: np.ndarray | None, length: int, size: int | None):
    for part, text in _texts(rows):
        found = _Candidates(text, length)
        if repeated is not None:
            found.keep(size, repeated)
        yield part, found


def _send(length: int, size: int, before: int | None, places: int):
    """Ask for the windows of ``size`` words that need counting, given the answers for those of ``before`` words."""
    def task(rows: pa.Table, answers: pa.Table | None) -> pa.Table:
        repeated = None if answers is None else blocks.flat(answers, "window")
        sent = [found.picked(size) for _, found in _candidates(rows, repeated, length, before)]
        windows, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sent]), return_counts=True)
        return blocks.dealt(windows, places, rows.column("block")[0].as_py(), {"window": windows.view(np.int64), "twice": counts > 1})
    return task


def _count(asked: pa.Table) -> pa.Table:
    """For each block, those of its windows that occur twice, there or in any other block."""
    windows, own = blocks.flat(asked, "window"), blocks.asked_by(asked, "window")
    twice = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in asked.column("twice").chunks])
    _, index, counts = np.unique(windows, return_inverse=True, return_counts=True)
    return blocks.answered(own, {"window": (windows, twice | (counts[index] > 1))})


def _finish(length: int, columns: list[str]):
    def task(rows: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        for part, found in _candidates(rows, blocks.flat(answers, "window"), length, length):
            words = found.words
            gone = covered(np.flatnonzero(found.alive), length, len(words))
            texts = []
            for first, last in zip(words.first[:-1], words.first[1:], strict=True):
                kept = first + np.flatnonzero(~gone[first:last])
                texts.append(b" ".join([words.data[s:e].tobytes() for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)]))
            parts.append(pa.table({**{c: part.column(c) for c in columns}, "n_words": pa.array(words.counts()), "n_removed": pa.array(words.per_text(gone)),
                                   "kept_text": pa.array(texts, pa.binary()).cast(pa.string()), "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts])}))
        return pa.concat_tables(parts)
    return task


def remove_repeats(docs: DataFrame, length: int = 35, first: int = 18) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that starts anywhere else too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Windows
    are judged on the input, not on what is left, so all occurrences go.
    Returns per row ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the
    kept words joined by one space) and its ``kept_sha256``.

    A null text has no words, and a text shorter than the window loses none.
    Repeated rows are occurrences like any other, so they lose all their long
    passages.  Ids play no part, so they may be null or repeated.
    """
    table, places = blocks.in_blocks(docs.select("doc_id", "text"))
    answers = before = None
    for size in levels(length, first):
        asked = blocks.ask(table, answers, _send(length, size, before, places), "place int, block int, window array<long>, twice array<boolean>")
        answers, before = asked.groupBy("place").applyInArrow(_count, "block int, window array<long>"), size
    return blocks.ask(table, answers, _finish(length, ["doc_id"]), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {RESULT}")
