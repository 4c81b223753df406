"""Removal of byte strings that an earlier document holds too, by prefix-free parsing.

Meant for corpora that repeat themselves a lot.  Every document is parsed into
phrases that begin and end where a rolling hash of the text says so, so equal
passages give equal phrases wherever they stand.  Phrases overlap by one byte
less than the string length: each string lies whole in exactly one phrase.

The parse names the first document of every phrase, which settles all later
copies at once.  Only phrases that share their trigger with another one and are
new themselves make up the dictionary.  Its suffixes are ranked by prefix
doubling, and within a rank by the parse's order of documents.  That is the
order in which a string's first occurrence precedes all others, up to the
string length; beyond it, order does not matter here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.llm import blocks
from bagspark.llm.storage import stored
from bagspark.llm.words import combined, repeated, slices

#: Bytes whose rolling hash triggers a phrase, a multiple of eight. The longer, the more phrases, and the fewer of them share a trigger by chance.
TRIGGER = 24
SLICE_BYTES = 1 << 20
#: Dictionary bytes whose suffixes are ranked at a time.
DICTIONARY_BYTES = 2 << 20


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number; bytes past the end are 0."""
    padded, out = np.concatenate((data, np.zeros(15, np.uint8))), np.empty(-(-len(data) // 8) * 8, np.uint64)
    for o in range(8):
        out[o::8] = np.frombuffer(padded.data, np.uint64, len(out) // 8, o)
    return out[:len(data)]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by their start."""
    size, best = 1, values
    while size * 2 <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    rest = width - size
    return np.minimum(best[:len(best) - rest], best[rest:]) if rest else best


class Phrases:
    """The phrases of a slice of texts, for strings of ``length`` bytes.

    A string belongs to the trigger of lowest hash inside it, and a phrase is a
    run of strings with the same trigger.  ``starts`` are the places of the
    phrases' first strings in ``data``, ``counts`` their numbers of strings;
    ``triggers`` and ``names`` are hashes of trigger and whole phrase, and
    ``texts`` the text each lies in.
    """

    def __init__(self, texts: pa.Array, length: int):
        texts = texts.fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.bounds, self.length = bounds - bounds[0], length
        n = len(self.data) - length + 1
        if n <= 0:
            self.starts = self.counts = self.texts = np.zeros(0, np.int64)
            self.triggers = self.names = np.zeros(0, np.uint64)
            return
        eights = _eights(self.data)
        grams = eights[:len(self.data) - TRIGGER + 1]
        for o in range(8, TRIGGER, 8):
            grams = combined(grams, eights[o:o + len(grams)])
        width = length - TRIGGER + 1
        least = _least((grams >> np.uint64(32)).astype(np.uint32), width)
        whole = np.ones(n + 1, bool)
        whole[-1] = False
        for end in np.unique(self.bounds[1:-1]):  # Strings that would cross into the next text.
            whole[max(0, end - length + 1):end] = False
        new = np.ones(n + 1, bool)
        new[1:-1] = (least[1:] != least[:-1]) | (whole[1:-1] != whole[:-2])
        new[self.bounds[:-1][self.bounds[:-1] < n]] = True
        runs = np.flatnonzero(new)
        lengths = np.diff(runs)
        keep = whole[runs[:-1]]
        runs, lengths = runs[:-1][keep], lengths[keep]
        # In periodic text one trigger may recur without end; its run is cut.
        pieces = -(-lengths // width)
        inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.starts = np.repeat(runs, pieces) + inside * width
        self.counts = np.minimum(np.repeat(lengths, pieces) - inside * width, width)
        self.triggers = least[self.starts].astype(np.uint64)
        self.names = phrase_names(eights, self.starts, self.counts, length)
        self.texts = np.searchsorted(self.bounds, self.starts, side="right") - 1

    def text(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the chosen phrases, one after another, and their lengths."""
        lengths = self.counts[chosen] + self.length - 1
        return self.data[_ranges(self.starts[chosen], lengths)], lengths


def _string_hashes(eights: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each of ``starts``."""
    found = eights[starts]
    for o in [*range(8, length - 8, 8), length - 8]:
        found = combined(found, eights[starts + o])
    return found


def phrase_names(eights: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """A hash of each phrase's text: its first and last string cover all of it."""
    return combined(combined(_string_hashes(eights, starts, length), _string_hashes(eights, starts + counts - 1, length)), counts.astype(np.uint64))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _parsed(rows: pa.Table, length: int) -> Iterator[tuple[pa.Table, Phrases, np.ndarray]]:
    """Slices of a block with their phrases and the phrases' document ids."""
    rows = rows.combine_chunks()
    text, ids = rows.column("text").combine_chunks(), rows.column("doc_id").to_numpy()
    for i, j in slices(text, SLICE_BYTES):
        found = Phrases(text.slice(i, j - i), length)
        yield rows.slice(i, j - i), found, ids[i:j][found.texts]


def _first(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each distinct name in order, the place of its entry with the smallest document."""
    order = np.lexsort((docs, names))
    return order[np.concatenate(([True], names[order][1:] != names[order][:-1]))] if len(order) else order


def _ask_phrases(length: int, places: int):
    def task(rows: pa.Table, answers: None) -> pa.Table:
        found = [(p.triggers, p.names, docs) for _, p, docs in _parsed(rows, length)]
        triggers, names, docs = (np.concatenate(x) for x in zip(*found, strict=True))
        own = _first(names, docs)
        own = own[np.argsort(docs[own], kind="stable")]  # Equal ids side by side compress well.
        return blocks.dealt(triggers[own], places, rows.column("block")[0].as_py(), {
            "trigger": triggers[own].astype(np.uint32).view(np.int32), "name": names[own].view(np.int64), "doc": docs[own]})
    return task


def _settle_phrases(asked: pa.Table) -> pa.Table:
    """For each block, its phrases that an earlier document holds (``copied``) and its part of the dictionary (``new``)."""
    triggers, names, docs, own = (blocks.flat(asked, "trigger", np.uint32), blocks.flat(asked, "name"), blocks.flat(asked, "doc", np.int64), blocks.asked_by(asked, "name"))
    order = np.lexsort((docs, names, triggers))
    triggers, names, docs, own = triggers[order], names[order], docs[order], own[order]
    phrase = np.concatenate(([True], (names[1:] != names[:-1]) | (triggers[1:] != triggers[:-1])))
    first = docs[phrase][np.cumsum(phrase) - 1]
    group = np.flatnonzero(np.concatenate(([True], triggers[1:] != triggers[:-1])))
    sizes = np.diff(np.append(group, len(triggers)))
    differ = np.repeat(np.minimum.reduceat(first, group) < np.maximum.reduceat(first, group), sizes)
    return blocks.answered(own, {"copied": (names, docs > first), "new": (names, (docs == first) & differ)})


def _ask_dictionary(length: int, places: int):
    """Send each phrase of the dictionary once, from its first document. The texts for one place are packed together."""
    def task(rows: pa.Table, answers: pa.Table) -> pa.Table:
        new, parts = np.unique(blocks.flat(answers, "new")), []
        for _, p, docs in _parsed(rows, length):
            chosen = np.flatnonzero(np.isin(p.names, new))
            chosen = chosen[_first(p.names[chosen], docs[chosen])]
            parts.append((p.triggers[chosen], p.names[chosen], docs[chosen], *p.text(chosen)))
        triggers, names, docs, data, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
        starts, own = np.cumsum(lengths) - lengths, _first(names, docs)
        own = own[np.argsort(docs[own], kind="stable")]
        place = (triggers[own] % np.uint64(places)).astype(np.int64)
        own = own[np.argsort(place, kind="stable")]
        sent = blocks.dealt(triggers[own], places, rows.column("block")[0].as_py(), {
            "trigger": triggers[own].astype(np.uint32).view(np.int32), "doc": docs[own], "length": lengths[own].astype(np.int16)})
        ends = np.cumsum(pc.list_value_length(sent.column("doc")).to_numpy())
        texts = [pa.compress(data[_ranges(starts[k], lengths[k])].tobytes(), "zstd", asbytes=True) for k in np.split(own, ends[:-1])] if len(own) else []
        return sent.append_column("texts", pa.array(texts, pa.binary()))
    return task


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each place among all; equal strings share it. By prefix doubling from eight bytes."""
    ranks, done = np.unique(_eights(data).byteswap(), return_inverse=True)[1], 8
    while done < length:
        step = min(done, length - done)
        after = np.concatenate((ranks[step:], np.zeros(min(step, len(ranks)), ranks.dtype)))[:len(ranks)]
        ranks, done = np.unique(ranks.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64), return_inverse=True)[1], done + step
    return ranks


def _strings(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and each string's place in them, its text and its number there."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    counts = np.diff(bounds) - length + 1
    return data, _ranges(bounds[:-1] - bounds[0], counts), np.repeat(np.arange(len(texts)), counts), _ranges(np.zeros(len(texts), np.int64), counts)


def _copied_strings(texts: pa.Array, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of ``texts`` that a text of a smaller document holds too: their texts and numbers there."""
    data, places, phrase, _ = _strings(texts, length)
    # Texts without any string whose hash recurs need no ranks.
    chosen = np.unique(phrase[repeated(_string_hashes(_eights(data), places, length))])
    if not len(chosen):
        return chosen, chosen
    data, places, phrase, number = _strings(texts.take(pa.array(chosen)), length)
    ranks, docs = suffix_ranks(data, length)[places], docs[chosen][phrase]
    order = np.lexsort((docs, ranks))
    first = np.concatenate(([True], ranks[order][1:] != ranks[order][:-1]))
    copied = order[docs[order] > docs[order][first][np.cumsum(first) - 1]]
    return chosen[phrase[copied]], number[copied]


def _settle_dictionary(length: int, places: int):
    def task(asked: pa.Table) -> pa.Table:
        """For each block, its strings in new phrases that an earlier document holds in another phrase."""
        triggers, docs, lengths, own = (blocks.flat(asked, "trigger", np.uint32), blocks.flat(asked, "doc", np.int64), blocks.flat(asked, "length", np.int16), blocks.asked_by(asked, "doc"))
        ends = np.cumsum(lengths, dtype=np.int64)
        sizes = np.diff(np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(pc.list_value_length(asked.column("doc")).to_numpy())))])
        data = b"".join(pa.decompress(t, int(n), "zstd", asbytes=True) for t, n in zip(asked.column("texts").to_pylist(), sizes, strict=True))
        texts = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(np.concatenate(([0], ends))), pa.py_buffer(data)])
        names = phrase_names(_eights(np.frombuffer(data, np.uint8)), ends - lengths, lengths - length + 1, length)
        # Only phrases with the same trigger can share a string.
        portion = triggers // np.uint32(places) % np.uint32(1 + texts.nbytes // DICTIONARY_BYTES)
        found = []
        for k in np.unique(portion):
            chosen = np.flatnonzero(portion == k)
            phrase, place = _copied_strings(texts.take(pa.array(chosen)), docs[chosen], length)
            found.append((own[chosen][phrase], names[chosen][phrase], place))
        own, names, place = (np.concatenate(x) for x in zip(*found, strict=True))
        every, one = np.ones(len(own), bool), np.zeros(len(own), bool)
        one[np.unique(combined(names, own.astype(np.uint64)), return_index=True)[1]] = True
        return blocks.answered(own, {"partly": (names, one), "part": (combined(names, place.astype(np.uint64)), every)})
    return task


def _finish(length: int):
    def task(rows: pa.Table, answers: pa.Table) -> pa.Table:
        copied, partly, part = (np.unique(blocks.flat(answers, name)) for name in ("copied", "partly", "part"))
        out = []
        parsed = list(_parsed(rows.select(["doc_id", "text"]), length))
        names, docs = np.concatenate([p.names for _, p, _ in parsed]), np.concatenate([d for *_, d in parsed])
        order = np.lexsort((docs, names))
        new = np.concatenate(([True], names[order][1:] != names[order][:-1]))[:len(order)]
        later = np.zeros(len(order), bool)  # Copies of a phrase in later documents of this block go as well.
        later[order] = docs[order] > docs[order][new][np.cumsum(new) - 1]
        ends = np.cumsum([len(p.names) for _, p, _ in parsed])
        for (piece, p, _), later in zip(parsed, np.split(later, ends[:-1]), strict=True):
            whole = later | np.isin(p.names, copied)
            rest = np.flatnonzero(~whole & np.isin(p.names, partly))
            places = _ranges(p.starts[rest], p.counts[rest])
            inside = _ranges(np.zeros(len(rest), np.int64), p.counts[rest])
            found = places[np.isin(combined(np.repeat(p.names[rest], p.counts[rest]), inside.astype(np.uint64)), part)]
            begin, end = np.concatenate((p.starts[whole], found)), np.concatenate((p.starts[whole] + p.counts[whole] + length - 1, found + length))
            depth = np.bincount(begin, minlength=len(p.data) + 1) - np.bincount(end, minlength=len(p.data) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            heads = p.bounds[:-1][p.bounds[:-1] < len(gone)]
            begins = gone & ~np.concatenate(([False], gone))[:-1]
            begins[heads] = gone[heads]
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[p.bounds]) for x in (gone, begins)]
            kept = [p.data[a:b][~gone[a:b]].tobytes() for a, b in zip(p.bounds[:-1], p.bounds[1:], strict=True)]
            out.append(pa.table({"doc_id": piece.column("doc_id"), "n_bytes": pa.array(np.diff(p.bounds)), "n_removed": pa.array(sums[0]), "n_spans": pa.array(sums[1]),
                                 "kept": pa.array(kept, pa.binary()), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept])}))
        return pa.concat_tables(out)
    return task


def remove_shared_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Strings are judged on the input, may overlap and never cross documents.
    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the
    runs removed), ``kept`` (the other bytes, which may cut a character) and
    its ``kept_sha256``.

    A null text is empty.  A row without an id is neither earlier nor later
    than any other, so it stays whole and costs no other row anything; the same
    holds among rows that share an id.
    """
    if length < TRIGGER:
        raise ValueError(f"strings of less than {TRIGGER} bytes hold no trigger")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table, places = blocks.in_blocks(docs.where("doc_id is not null"))
    asked = blocks.ask(table, None, _ask_phrases(length, places), "place int, block int, trigger array<int>, name array<long>, doc array<long>")
    settled = stored(asked.groupBy("place").applyInArrow(_settle_phrases, "block int, copied array<long>, new array<long>"), "shared-strings")
    dictionary = blocks.ask(table, settled.select("block", "new"), _ask_dictionary(length, places), "place int, block int, trigger array<int>, doc array<long>, length array<short>, texts binary")
    parts = dictionary.groupBy("place").applyInArrow(_settle_dictionary(length, places), "block int, partly array<long>, part array<long>")
    answers = settled.select("block", "copied").unionByName(parts, allowMissingColumns=True)
    found = blocks.ask(table, answers, _finish(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    text, none = F.coalesce("text", F.lit("")).cast("binary"), F.lit(0).cast("long")
    unnamed = docs.where("doc_id is null").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
                                                  text.alias("kept"), F.sha2(text, 256).alias("kept_sha256"))
    return found.unionByName(unnamed).withColumn("doc_id", F.col("doc_id").cast(kind))
