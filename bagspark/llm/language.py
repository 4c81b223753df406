"""Language of code-switched text, word by word, with a linear-chain conditional random field.

Every word gets a score per language from its affixes, its character n-grams
and a lexicon; learned transitions say how likely the next word is to change
the language.  Forward-backward turns both into the probability of each
language at each word, and a text's language is the one with the greatest mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.llm.words import Words, hashed, slices

UNKNOWN = "und"
#: N-gram and affix features share a table of this many rows; the lexicon has its own rows behind it.
BUCKETS = 1 << 15
#: A chain is a line, or this many words of a longer one.
CHAIN = 512

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def _bucket(code: np.ndarray, salt: int) -> np.ndarray:
    mixed = (code + np.uint64(salt << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - 15)).astype(np.int64)


def features(values: pa.Array, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) pairs of distinct words: byte 2- and 3-grams, prefixes and suffixes of 1 to 4 bytes, lexicon entry."""
    n = len(values)
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + n + 1]
    data = np.frombuffer(values.buffers()[2], np.uint8)[ends[0]:ends[-1]].astype(np.uint64)
    first, last = ends[:-1] - ends[0], ends[1:] - ends[0]
    sizes = last - first
    word = np.repeat(np.arange(n), sizes)
    data, words, found = np.concatenate((data, np.zeros(4, np.uint64))), [], []
    for size in (2, 3):
        code = sum(data[k:len(data) - 4 + k] << np.uint64(8 * k) for k in range(size))
        whole = np.flatnonzero(np.repeat(last, sizes) - np.arange(len(word)) >= size)
        words.append(word[whole])
        found.append(_bucket(code[whole], size))
    for size in (1, 2, 3, 4):
        own = np.flatnonzero(sizes >= size)
        for salt, begin in ((10, first[own]), (20, last[own] - size)):
            words.append(own)
            found.append(_bucket(sum(data[begin + k] << np.uint64(8 * k) for k in range(size)), salt + size))
    if len(lexicon):
        hashes = hashed(values)
        place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        own = np.flatnonzero(lexicon[place] == hashes)
        words.append(own)
        found.append(BUCKETS + place[own])
    return np.concatenate(words), np.concatenate(found)


def marginals(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, by forward-backward over all chains at once; also the expected transitions.

    Chain ``c`` has the words ``first[c]`` to ``first[c] + sizes[c]``.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    potential = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    move = np.exp(transitions - transitions.max())
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    forward, backward, expected = np.empty_like(potential), np.ones_like(potential), np.zeros_like(move)
    for t, n in enumerate(active):
        at = first[:n] + t
        a = potential[at] * (forward[at - 1] @ move) if t else potential[at]
        forward[at] = a / a.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        b = potential[at] * backward[at]
        before = b @ move.T
        pair = forward[at - 1][:, :, None] * move * b[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = before / before.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True), expected


@dataclass
class LanguageModel:
    """Weights per feature and language, transitions between languages, and the hashes of the lexicon's words."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray

    def word_scores(self, values: pa.Array) -> np.ndarray:
        word, feature = features(values, self.lexicon)
        return np.stack([np.bincount(word, self.weights[feature, k], minlength=len(values)) for k in range(len(self.labels))], axis=1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its mean probability for each text; :data:`UNKNOWN` and 0 for a text without a letter."""
        words = Words(texts, lower=True)
        if not len(words) or not self.labels:
            return [UNKNOWN] * words.n, np.zeros(words.n)
        index, values = words.dictionary()
        first, sizes = _chains(words)
        chance, _ = marginals(self.word_scores(values)[index], self.transitions, first, sizes)
        # Only words with a letter speak for a language.
        upto = np.concatenate(([0], np.cumsum(_LETTER[words.data] | (words.data > 127))))
        spoken = upto[words.ends] > upto[words.starts]
        total = np.concatenate((np.zeros((1, chance.shape[1])), np.cumsum(chance * spoken[:, None], axis=0)))
        mean = np.diff(total[words.first], axis=0) / np.maximum(words.per_text(spoken), 1)[:, None]
        letters = words.bytes_per_text(_LETTER[words.data]) > 0
        for t in np.flatnonzero(~letters & (words.per_text(spoken) > 0)).tolist():
            letters[t] = any(map(str.isalpha, texts[t].as_py()))
        best = mean.argmax(axis=1)
        return [self.labels[k] if has else UNKNOWN for k, has in zip(best.tolist(), letters.tolist(), strict=True)], np.where(letters, np.clip(mean.max(axis=1), 0, 1), 0.0)


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each chain."""
    line = np.cumsum(words.data == 10)[words.starts]
    new = np.concatenate(([True], np.diff(line) > 0))
    new[words.first[:-1][words.counts() > 0]] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(np.concatenate((starts, [len(words)])))
    parts = -(-sizes // CHAIN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + nth * CHAIN
    return first, np.minimum(np.repeat(starts + sizes, parts) - first, CHAIN)


def fit(texts: list[str], labels: list[str], passage: int = 24, length: int = 96, rounds: int = 6, lexicon_size: int = 4000, seed: int = 7) -> LanguageModel:
    """Learn from texts with one label each.

    Code-switched text with known switches is made by cutting the texts into
    passages of ``passage`` words and joining those of different texts in random
    order to chains of ``length`` words.  The likelihood of the words' languages
    is raised by Adagrad.  The lexicon is the most frequent words.
    """
    names = sorted(set(labels))
    words = Words(pa.array(texts, pa.string()), lower=True)
    rng = np.random.default_rng(seed)
    index, values = words.dictionary()
    truth = np.repeat([names.index(x) for x in labels], words.counts()).astype(np.int64)
    if not len(names) or not len(words):
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)), np.zeros(0, np.uint64))
    common = np.argsort(-np.bincount(index, minlength=len(values)), kind="stable")[:lexicon_size]
    lexicon = np.unique(hashed(values.take(pa.array(common))))
    word, feature = features(values, lexicon)
    by_word = np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(values)))))
    feature = feature[np.argsort(word, kind="stable")]
    model = LanguageModel(names, np.zeros((BUCKETS + len(lexicon), len(names))), np.zeros((len(names), len(names))), lexicon)
    squares, squares_t = np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1.0)
    starts = np.concatenate([np.arange(a, b, passage) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)])
    ends = np.minimum(starts + passage, np.repeat(words.first[1:], -(-words.counts() // passage)))
    for _ in range(rounds):
        mixed = rng.permutation(len(starts))
        sizes = (ends - starts)[mixed]
        at = np.repeat(starts[mixed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        for begin in range(0, len(at), 256 * length):
            own = at[begin:begin + 256 * length]
            distinct, back = np.unique(index[own], return_inverse=True)
            counts = by_word[distinct + 1] - by_word[distinct]
            shift = np.cumsum(counts) - counts
            used = feature[np.repeat(by_word[distinct] - shift, counts) + np.arange(counts.sum())]
            owner = np.repeat(np.arange(len(distinct)), counts)
            scores = np.stack([np.bincount(owner, model.weights[used, k], minlength=len(distinct)) for k in range(len(names))], axis=1)
            first = np.arange(0, len(own), length)
            chance, expected = marginals(scores[back], model.transitions, first, np.minimum(length, len(own) - first))
            real = np.eye(len(names))[truth[own]]
            step = np.stack([np.bincount(back, (real - chance)[:, k], minlength=len(distinct)) for k in range(len(names))], axis=1)
            gradient = np.stack([np.bincount(used, step[owner, k], minlength=len(model.weights)) for k in range(len(names))], axis=1) / len(own) * 100
            squares += gradient ** 2
            model.weights += 0.1 * gradient / np.sqrt(squares)
            inner = np.arange(len(own) - 1) % length < length - 1
            seen = np.bincount(truth[own][:-1][inner] * len(names) + truth[own][1:][inner], minlength=len(names) ** 2).reshape(len(names), -1)
            gradient = (seen - expected) / len(own) * 100
            squares_t += gradient ** 2
            model.transitions += 0.5 * gradient / np.sqrt(squares_t)
    return model


def sample_labelled(docs: DataFrame, per_language: int) -> tuple[list[str], list[str]]:
    """Texts and labels of about ``per_language`` documents of each language, chosen by a hash of their id.

    Documents without text or ``lang`` are left out.  The sample is the only
    text that reaches the driver.
    """
    docs = docs.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))]), F.col("lang"))
    rows = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id or 0, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its ``text`` alone.

    A null text or one without a letter is :data:`UNKNOWN` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                found, score = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
