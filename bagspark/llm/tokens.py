"""Token ids of whole texts, with the work done once per distinct word.

A byte-pair tokenizer that splits a text at white space and between letters
and punctuation before it merges anything gives a piece the same ids wherever
it stands.  So each worker has the tokenizers library encode the distinct
pieces of its texts, remembers them, and puts the ids of a text together from
those of its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from bagspark.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
#: Pieces a worker remembers; beyond them it starts anew.
REMEMBERED = 2_000_000

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: ASCII punctuation, except what contractions ('s) and special tokens (<|...|>) hold beside letters.
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"))
#: The tokenizer takes any white space as a break; at these characters texts are always cut.
_NOT_BREAK = ~np.isin(np.arange(256), list(b" \n\t\r"))


def tokenizer_path(folder: str | None = None, name: str = DEFAULT_TOKENIZER) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cut(data: np.ndarray) -> np.ndarray:
    letter, mark = _LETTER[data], _PUNCTUATION[data]
    return (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])


class Encoder:
    """Encodes texts with a tokenizers file; made once per worker by :meth:`of`."""

    _made: dict[str, Encoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._forget()

    @classmethod
    def of(cls, path: str) -> Encoder:
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _forget(self) -> None:
        # Known pieces by a sorted hash; a second hash tells apart pieces that share the first.
        self.hashes, self.checks, self.places = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        ids, sizes = [self.ids], []
        for at in range(0, len(pieces), 20_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces[at:at + 20_000]], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of each piece stand, after learning those that are new."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        values = pieces.to_numpy(zero_copy_only=False)
        hashes, checks = (pd.util.hash_array(values, hash_key=key, categorize=False) for key in ("0123456789123456", "9876543210987654"))
        at, places = np.searchsorted(self.hashes, hashes), np.full(len(values), -1)
        inside = np.flatnonzero(at < len(self.hashes))
        taken = inside[self.hashes[at[inside]] == hashes[inside]]
        known = taken[self.checks[at[taken]] == checks[taken]]
        places[known] = self.places[at[known]]
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.ends) - 1 + np.arange(len(new))
            self._learn(values[new].tolist())
            add = np.setdiff1d(new, taken, assume_unique=True)
            add = add[np.unique(hashes[add], return_index=True)[1]]
            self.hashes, self.checks, self.places = (np.insert(old, at[add], own[add]) for old, own in ((self.hashes, hashes), (self.checks, checks), (self.places, places)))
        return places

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by the id ``end``, and the places where texts begin and end."""
        # The tokenizer lowers letters itself, but only after it has looked for special tokens.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = Words(texts, _NOT_BREAK, lower=not special, cut=_cut)
        index, values = words.dictionary()
        place = self._places(values)[index]
        begins, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        bounds = upto[words.first] + np.arange(words.n + 1)
        out = np.full(bounds[-1], end, np.uint32)
        own = np.ones(len(out), bool)
        own[bounds[1:] - 1] = False
        out[own] = self.ids[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])]
        return out, bounds


def encoded_slices(batch: pa.RecordBatch, path: str, end: int, limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of ``batch`` with the ids of their ``text``; see :meth:`Encoder.encode`."""
    from bagspark.llm.words import slices

    for i, j in slices(batch.column("text"), limit):
        part = batch.slice(i, j - i)
        yield part, *Encoder.of(path).encode(part.column("text"), end)
