"""Quality rules as a ledger of bits, so that policies are cheap to change.

:func:`measure` reads every text once and takes all measurements.
:func:`judge` evaluates every rule once on them and stores one bit for each
rule that fails.  A :class:`Policy` is a named version of "which rules count";
:func:`apply_policy` and :func:`ablation` work on the bits alone, without
reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bagspark.llm.words import Words, combined, encoded, repeated, run_hashes, slices

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters")

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80

#: Condition under which a text fails, by rule; a rule's bit is its place here, so new rules go to the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "repeated_lines": "n_lines > 3 and 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "mostly_capitals": "n_letters > 100 and 2 * n_upper > n_letters",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a text."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))


BASE = Policy("base", ("too_few_words", "repeated_phrases"))
STRICT = Policy("2026-01", tuple(RULES))


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, per text, and how many of them equal an earlier one."""
    breaks = words.data == 10
    starts = np.unique(np.concatenate((words.bounds[:-1][np.diff(words.bounds) > 0], np.flatnonzero(breaks) + 1)))
    starts = starts[starts < len(words.data)]
    if not len(starts):
        return np.zeros(words.n, np.int64), np.zeros(words.n, np.int64)
    text = np.searchsorted(words.bounds, starts, side="right") - 1
    ends = np.concatenate((starts[1:], [len(words.data)]))
    sizes = ends - starts - breaks[ends - 1]
    index, _ = encoded(words.data[~breaks], sizes)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    pairs = (text * (len(starts) + 1) + index)[filled]
    lines = np.bincount(text[filled], minlength=words.n)
    return lines, lines - np.bincount(np.unique(pairs) // (len(starts) + 1), minlength=words.n)


def measures(texts: pa.Array, phrase: int = 3) -> dict[str, np.ndarray]:
    """All measurements of each text; a null text counts as empty."""
    words = Words(texts)
    text = np.repeat(np.arange(words.n, dtype=np.uint64), words.counts())
    runs = run_hashes(words.hashes(), phrase)
    whole = np.flatnonzero(words.left()[:len(runs)] >= phrase)
    again = whole[repeated(combined(runs[whole], text[whole]))]
    marked = np.zeros(len(words) + phrase, bool)
    for k in range(phrase):
        marked[again + k] = True
    n_lines, n_dup = _lines(words)
    count = words.bytes_per_text
    return dict(zip(MEASURES, (
        words.counts(), count(words.inside & _FIRST_BYTE[words.data]), count(_SYMBOL[words.data]), n_lines, n_dup,
        words.per_text(marked[:len(words)]), count(_UPPER[words.data]), count(_LETTER[words.data])), strict=True))


def measure(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the :data:`MEASURES` of its ``text``, replacing columns of those names.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts code points in words, ``n_symbols`` the :data:`SYMBOLS`, ``n_lines``
    lines with a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` words in three-word phrases that occur twice or more in
    the text.  A null text measures 0 throughout.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES])
    own, schema = docs.columns, StructType(list(docs.schema.fields))
    for name in MEASURES:
        schema.add(name, "long")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                found = measures(part.column("text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in own), *(pa.array(v.astype(np.int64)) for v in found.values())], [*own, *found])

    return docs.mapInArrow(task, schema)


def judge(measured: DataFrame) -> DataFrame:
    """Add ``failed_rules``, a long with one bit per failed rule of :data:`RULES`."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def rejected(policy: Policy, bits: str = "failed_rules") -> Column:
    """Whether ``policy`` rejects the text."""
    return F.col(bits).bitwiseAND(F.lit(policy.mask)) != 0


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger's rows that ``policy`` keeps."""
    return ledger.where(~rejected(policy))


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``, the texts that fail it and those that would be kept without it.

    Rows are first counted by their bits, of which there are few, so nothing
    but those counts is shuffled.
    """
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, name in enumerate(RULES) if name in policy.rules]
    return (counts.select("bits", "count", F.explode(F.array(*rules)).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone")))
