"""Vectorised word handling for Arrow text columns.

A task receives texts as Arrow batches.  The helpers here cut a batch into
slices of bounded size, find the words of a whole slice at once on its UTF-8
bytes, and hash runs of consecutive words, so no step loops over words in
Python and memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 4 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
UPPER_TO_LOWER[65:91] += 32

#: Byte classes: True where a byte belongs to a word.
NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(WHITE_SPACE))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold at most ``limit`` bytes each, or one row if it is longer."""
    texts = texts if pa.types.is_large_string(texts.type) else texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


class Words:
    """The words of every text in a slice.

    ``data`` holds the texts' bytes, ``bounds[i]:bounds[i + 1]`` those of text
    ``i``; ``starts`` and ``ends`` are the words' places in ``data``, and text
    ``i`` has words ``first[i]`` to ``first[i + 1]``.  A null text is empty.
    ``cut`` may end words between further pairs of adjacent bytes.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE, lower: bool = False,
                 cut: Callable[[np.ndarray], np.ndarray] | None = None):
        texts = texts.fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.data = UPPER_TO_LOWER[data] if lower else data
        self.inside = word_bytes[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.bounds] = True
        if cut is not None:
            edge[1:-1] |= cut(self.data)
        inside = self.inside
        self.starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        self.ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.n = len(texts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's words are marked."""
        return np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[self.first])

    def bytes_per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are marked."""
        return np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[self.bounds])

    def left(self) -> np.ndarray:
        """For each word, the words from it to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """The distinct words as binary values, and each word's index among them."""
        return encoded(self.data[self.inside], self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit SipHash of each word."""
        index, values = self.dictionary()
        return hashed(values)[index]

    def word(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive), joined by one space."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last], strict=True))


def encoded(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Adjacent byte strings of the given lengths as indices into their distinct values."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hashed(values: pa.Array) -> np.ndarray:
    """A 64-bit SipHash of each binary value."""
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit value for each ordered pair."""
    x = a * _M1
    x ^= x >> np.uint64(32)
    x += b
    x *= _M2
    x ^= x >> np.uint64(29)
    x *= _M3
    x ^= x >> np.uint64(32)
    return x


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive values, by the run's start.

    Runs are built from halves, so a run of 35 takes eight steps.  Runs that
    would pass the end are absent; those that cross texts are the caller's to
    leave out.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    whole, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            part = power[done:done + n]
            whole = part if whole is None else combined(whole, part)
            done += size
        if done == length:
            return whole
        power = combined(power[:-size], power[size:])
        size *= 2


def repeated(values: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    index = pa.array(values).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return np.bincount(index, minlength=1)[index] > 1 if len(index) else np.zeros(0, bool)


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` places that lies in a run beginning at one of ``starts``."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + length, -1)
    return np.cumsum(depth[:-1]) > 0
