"""Exact Jaccard join of documents on word n-grams, with signature trees.

Two documents link when their sets of n-grams are similar enough.  The join is
exact and never compares all pairs:

1. Each distinct set sends its lowest n-gram hashes, as many as any similar
   set must share one of.  Sets that share a hash form a group, and groups with
   the same members are one.
2. In each group a signature tree is built.  A set's signature counts its
   n-grams per bucket, up to two, as two bitmaps; an inner node holds the
   OR-combined bitmaps and the size range of what lies below.  A traversal of
   the tree against itself drops every pair of nodes whose greatest possible
   overlap is too small.
3. Pairs of sets that are left are compared exactly.  The most promising pairs
   that would connect a group go first; then only pairs are compared that the
   links found so far do not connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.llm.components import connected_components
from bagspark.llm.storage import free_name, stored
from bagspark.llm.words import SLICE_BYTES, Words, combined, hashed, run_hashes, slices

#: Sets of one group compared in one task; a larger group is cut, and each pair of its parts is a task.
GROUP_ROWS = 16_384
FAN_OUT = 8
#: Groups up to this size are compared pair by pair, many at once.
SMALL_GROUP = 32
#: A group's pairs are few if there are at most this many per set.
FEW_PAIRS = 2
STATES = ("now", "later", "more")
#: Bitmaps in a signature.
DEPTH = 3
PAIRS_AT_ONCE = 20_000
#: 64-bit words of bitmaps gathered at once.
WORDS_AT_ONCE = 1 << 20


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram as a whole."""
    words = Words(texts, lower=True)
    index, values = words.dictionary()
    hashes = hashed(values)[index]
    runs = run_hashes(hashes, size)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield np.unique(runs[first:last - size + 1] if last - first >= size else run_hashes(hashes[first:last], last - first)) if last > first else hashes[:0]


def sent_hashes(n: int, similarity: Fraction) -> int:
    """How many of its ``n`` lowest hashes a set sends: two similar sets share one of those."""
    return n - -(-n * similarity.numerator // similarity.denominator) + 1


def signature(values: np.ndarray) -> bytes:
    """:data:`DEPTH` bitmaps over a power of two of buckets, at least 1.5 per n-gram: buckets with one or more n-grams, with two or more, and so on."""
    buckets = max(64, 1 << int(np.ceil(np.log2(1.5 * len(values) + 1))))
    counts = np.bincount((values >> np.uint64(20)).astype(np.int64) & (buckets - 1), minlength=buckets)
    return np.packbits(counts > np.arange(DEPTH)[:, None], bitorder="little").tobytes()


class Level:
    """One level of a signature tree: OR-combined bitmaps, size range, and the most n-grams that the bitmaps leave out."""

    def __init__(self, bits: np.ndarray, least: np.ndarray, most: np.ndarray, extra: np.ndarray):
        self.bits, self.least, self.most, self.extra = bits, least, most, extra

    def above(self) -> Level:
        at = np.arange(0, len(self.least), FAN_OUT)
        return Level(np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.least, at), np.maximum.reduceat(self.most, at), np.maximum.reduceat(self.extra, at))

    def margin(self, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
        """How far the greatest possible overlap of each pair exceeds what similar sets need; below 0 there is none."""
        overlap = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(self.extra[a], self.extra[b])
        overlap = np.minimum(overlap, np.minimum(self.most[a], self.most[b]))
        # |a & b| >= s * |a | b| holds if and only if |a & b| >= s / (1 + s) * (|a| + |b|), and the larger set is at most 1 / s times the smaller.
        need = np.maximum(similarity / (1 + similarity) * (self.least[a] + self.least[b]), similarity * np.maximum(self.least[a], self.least[b]))
        return overlap - need + 1e-6


def _bitmaps(signatures: np.ndarray, sizes: np.ndarray, buckets: int) -> Level:
    """The signatures folded to ``buckets`` buckets, each with its bitmaps in a row."""
    words = buckets // 64
    out = np.zeros((len(sizes), DEPTH * words), np.uint64)
    lengths = np.fromiter(map(len, signatures), np.int64, len(signatures))
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        bits = np.frombuffer(b"".join(signatures[own]), np.uint64).reshape(len(own), DEPTH, -1)
        while bits.shape[2] > words:
            x, y = np.split(bits, 2, axis=2)
            # The sum of two counts reaches k if the parts reach i and k - i for some i.
            bits = np.stack([np.bitwise_or.reduce([x[:, k], y[:, k], *(x[:, i] & y[:, k - 1 - i] for i in range(k))]) for k in range(DEPTH)], axis=1)
        out[own] = bits.reshape(len(own), -1)
    return Level(out, sizes, sizes, sizes - np.bitwise_count(out).sum(axis=1, dtype=np.int64))


def _widths(signatures: np.ndarray) -> np.ndarray:
    """The number of buckets of each signature."""
    return np.fromiter(map(len, signatures), np.int64, len(signatures)) * 8 // DEPTH


def _fitting(level: Level, a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs whose sizes and signatures allow for similar sets, with their margins."""
    near = np.minimum(level.most[a], level.most[b]) >= similarity * np.maximum(level.least[a], level.least[b]) - 1e-6
    a, b = a[near], b[near]
    step = max(1, WORDS_AT_ONCE // level.bits.shape[1])
    margin = np.concatenate([level.margin(a[k:k + step], b[k:k + step], similarity) for k in range(0, max(1, len(a)), step)])
    return a[margin >= 0], b[margin >= 0], margin[margin >= 0]


def listed_pairs(signatures: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the given pairs that may be similar, and their margins."""
    widths = _widths(signatures)
    pair, found = np.minimum(widths[a], widths[b]), [(a[:0], b[:0], np.zeros(0))]
    for buckets in np.unique(pair):
        x, y = a[pair == buckets], b[pair == buckets]
        near = np.minimum(sizes[x], sizes[y]) >= similarity * np.maximum(sizes[x], sizes[y]) - 1e-6
        own, at = np.unique(np.concatenate((x[near], y[near])), return_inverse=True)
        if len(own):
            x, y, margin = _fitting(_bitmaps(signatures[own], sizes[own], int(buckets)), *np.split(at, 2), similarity)
            found.append((own[x], own[y], margin))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def possible_pairs(signatures: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sets that may be similar, and their margins, by traversing a signature tree against itself.

    ``signatures`` are in order of size, so each node covers a narrow range.
    Sets whose signatures have different numbers of buckets are compared at the
    smaller one.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    widths = _widths(signatures)
    for buckets in np.unique(widths):
        own = np.flatnonzero((widths == buckets) | (widths == 2 * buckets))
        levels = [_bitmaps(signatures[own], sizes[own], int(buckets))]
        while len(levels[-1].least) > FAN_OUT:
            levels.append(levels[-1].above())
        top = np.arange(len(levels[-1].least))
        todo = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
        while todo:
            depth, a, b = todo.pop()
            a, b = a[a <= b], b[a <= b]
            if len(a) > PAIRS_AT_ONCE:
                todo += [(depth, a[k:k + PAIRS_AT_ONCE], b[k:k + PAIRS_AT_ONCE]) for k in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            a, b, margin = _fitting(levels[depth], a, b, similarity)
            if depth:
                below = np.arange(FAN_OUT)
                x = (a[:, None, None] * FAN_OUT + below[None, :, None] + np.zeros((1, 1, FAN_OUT), int)).ravel()
                y = (b[:, None, None] * FAN_OUT + below[None, None, :] + np.zeros((1, FAN_OUT, 1), int)).ravel()
                count = len(levels[depth - 1].least)
                todo.append((depth - 1, x[(x < count) & (y < count)], y[(x < count) & (y < count)]))
            else:
                fits = (a < b) & ((widths[own[a]] == buckets) | (widths[own[b]] == buckets))
                found.append((own[a[fits]], own[b[fits]], margin[fits]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def forest(a: np.ndarray, b: np.ndarray, margin: np.ndarray, n: int) -> np.ndarray:
    """The pairs that connect everything the pairs connect, best margins first."""
    root, kept = list(range(n)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    order = np.argsort(-margin, kind="stable")
    for k, x, y in zip(order.tolist(), a[order].tolist(), b[order].tolist(), strict=True):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            kept.append(k)
            if len(kept) == n - 1:
                break
    return np.array(kept, np.int64)


def _print_sets(size: int):
    """Per document, the number of its n-grams, a hash of their set, and its signature."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                sets = list(shingles(part.column("text"), size))
                ids = hashed(pa.array([s.tobytes() for s in sets], pa.binary())).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids),
                                                  pa.array([signature(s) for s in sets], pa.binary())], ["doc_id", "row", "n_shingles", "set_id", "signature"])
    return task


def _send_hashes(size: int, similarity: Fraction):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                sets = {s.tobytes(): s for s in shingles(batch.column("text").slice(i, j - i), size) if len(s)}
                if sets:
                    ids = hashed(pa.array(list(sets), pa.binary())).view(np.int64)
                    sent = [s[:sent_hashes(len(s), similarity)] for s in sets.values()]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sent).view(np.int64)), pa.array(np.repeat([len(s) for s in sets.values()], [len(s) for s in sent])),
                                                      pa.array(np.repeat(ids, [len(s) for s in sent]))], ["hash", "n_shingles", "set_id"])
    return task


def _group_members(batches: Iterator[pa.RecordBatch], group_rows: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Name each group of rows with the same hash after its members, so that equal groups get one name.

    Rows come in order of hash, size, set.  Sets without another of fitting
    size beside them in their group are left out.  A group of more than
    ``group_rows`` rows is sent on in parts as ``large``, under its hash, so
    none is ever held in memory as a whole.
    """
    def rows(names: np.ndarray, ids: np.ndarray, large: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(ids), pa.array(np.full(len(ids), large))], ["grp", "set_id", "large"])

    held = [np.zeros(0, np.int64)] * 3
    sending = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate((old, batch.column(k).to_numpy())) for k, old in enumerate(held)]
        if sending is not None and (k := int(np.searchsorted(held[0], sending, side="right"))):
            yield rows(held[0][:k], held[2][:k], True)
            held = [x[k:] for x in held]
        if not len(held[0]):
            continue
        last = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
        (hashes, sizes, ids), held = [x[:last] for x in held], [x[last:] for x in held]
        if len(held[0]) > group_rows:
            yield rows(held[0], held[2], True)
            sending, held = held[0][-1], [x[:0] for x in held]
        if len(hashes):
            once = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])))
            hashes, sizes, ids = hashes[once], sizes[once], ids[once]
            next_fits = (hashes[1:] == hashes[:-1]) & (sizes[:-1] >= similarity * sizes[1:] - 1e-6)
            fits = np.concatenate((next_fits, [False])) | np.concatenate(([False], next_fits))
            hashes, ids = hashes[fits], ids[fits]
        if len(hashes):
            starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            names = np.bitwise_xor.reduceat(combined(ids.view(np.uint64), np.zeros(len(ids), np.uint64)), starts).view(np.int64)
            yield rows(np.repeat(names, np.diff(np.append(starts, len(ids)))), ids, False)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``grp``, regrouped so that no group is cut; a group has a bounded number of rows."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not rows.num_rows:
            continue
        names = rows["grp"].to_numpy()
        last = int(np.searchsorted(names, names[-1]))
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None and held.num_rows:
        yield held


def _pairs_in_groups(similarity: float, connect: bool):
    """Pairs to compare exactly, from rows in order of group, then size.

    With ``connect``, the pairs that would connect each group come as ``now``.
    Its other pairs come as ``later`` if they are few; if not, the group's pairs
    ``now`` say that there are ``more``.  Without, all pairs that would link two
    components.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            names, sizes, ids = (rows[c].to_numpy() for c in ("grp", "n_shingles", "set_id"))
            signatures = np.array(rows["signature"].to_pylist() + [None], object)[:-1]
            starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
            counts = np.diff(np.append(starts, len(names)))
            # Small groups: every row with each of those behind it.
            behind = np.repeat(starts + counts, counts) - np.arange(len(names)) - 1
            behind[np.repeat(counts, counts) > SMALL_GROUP] = 0
            a = np.repeat(np.arange(len(names)), behind)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(behind) - behind, behind)
            found = [listed_pairs(signatures, sizes, a, b, similarity)]
            for start, count in zip(starts[counts > SMALL_GROUP].tolist(), counts[counts > SMALL_GROUP].tolist(), strict=True):
                a, b, margin = possible_pairs(signatures[start:start + count], sizes[start:start + count], similarity)
                found.append((a + start, b + start, margin))
            a, b, margin = (np.concatenate(x) for x in zip(*found, strict=True))
            if connect:
                kept = forest(a, b, margin, len(ids))
                now = np.isin(np.arange(len(a)), kept)
                group = np.searchsorted(starts, a, side="right") - 1
                others = np.bincount(group[~now], minlength=len(starts))
                few = (others <= FEW_PAIRS * counts)[group]
                state = np.where(~now, 1, np.where(few, 0, 2))
                a, b, state = (x[now | few] for x in (a, b, state))
            else:
                component = rows["component"].to_numpy()
                apart = component[a] != component[b]
                a, b, state = a[apart], b[apart], np.ones(apart.sum(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[a]), pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b])), pa.array(np.array(STATES, object)[state], pa.string())],
                ["grp", "a", "b", "state"])
    return task


def _similar(size: int, similarity: Fraction):
    """The pairs whose sets are similar, compared n-gram by n-gram."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text_a"), SLICE_BYTES // 2):
                part = batch.slice(i, j - i)
                good = []
                for x, y in zip(shingles(part.column("text_a"), size), shingles(part.column("text_b"), size), strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(similarity.denominator * both >= similarity.numerator * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))
    return task


def similar_groups(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5), group_rows: int = GROUP_ROWS) -> DataFrame:
    """Group documents by links between those whose sets of word ``size``-grams have at least this Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``.  Words are runs of characters other
    than ASCII white space, with A-Z in lower case; a text of fewer than
    ``size`` words is one n-gram.  Returns per row ``doc_id``, ``n_shingles``
    (the size of its set), ``component_id``, the smallest ``doc_id`` that it
    reaches by links, its own included, ``row``, a hash of its id and text, and
    ``first``, the ``row`` that stands for its group: that of the smallest id,
    then of the smallest hash.

    ``group_rows`` bounds how many sets one task compares at a time.

    Null texts and texts without words have an empty set and link with nothing.
    Equal rows are in one group.  Rows without an id can connect others; their
    group's id is null if no row in it has one.  A similarity below one half is
    refused, as signatures of very different sizes are not compared.
    """
    if similarity < Fraction(1, 2):
        raise ValueError("the similarity must be one half or more")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(docs.mapInArrow(_print_sets(size), f"doc_id {kind}, row long, n_shingles long, set_id long, signature binary"), "similarity")
    sets = stored(prints.where("n_shingles > 0").dropDuplicates(["set_id"]).drop("doc_id"), "similarity")

    sent = docs.select("text").mapInArrow(_send_hashes(size, similarity), "hash long, n_shingles long, set_id long")
    members = stored(sent.repartition("hash").sortWithinPartitions("hash", "n_shingles", "set_id")
                     .mapInArrow(partial(_group_members, group_rows=group_rows, similarity=float(similarity)), "grp long, set_id long, large boolean").distinct(), "similarity")
    # A large group is cut into parts, and each pair of parts is a group of its own.
    parts = members.where("large").groupBy("grp").agg(F.ceil(F.count("*") / group_rows).alias("parts"))
    cut = (members.where("large").join(parts, "grp").withColumn("own", F.pmod("set_id", "parts"))
           .select("grp", "set_id", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
           .select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("grp"), "set_id"))
    members = members.where("not large").select("grp", "set_id").union(cut)

    signed = sets.select("set_id", "n_shingles", "signature")

    def candidates(rows: DataFrame, connect: bool) -> DataFrame:
        return (rows.join(signed, "set_id").repartition("grp").sortWithinPartitions("grp", "n_shingles", "set_id")
                .mapInArrow(_pairs_in_groups(float(similarity), connect), "grp long, a long, b long, state string"))

    proposed = stored(candidates(members, True), "similarity")
    first = proposed.where("state <> 'later'").select("a", "b").distinct()
    # Whatever may be compared later is in one of these pairs too, so its text is fetched once.
    needed = first.select(F.col("a").alias("set_id")).union(first.select("b")).distinct().join(sets.select("set_id", "row"), "set_id")
    texts = stored(docs.select("row", "text").join(needed, "row").select("set_id", "text"), "similarity")

    def compare(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                      .mapInArrow(_similar(size, similarity), "a long, b long"), "similarity")

    links = compare(first)
    found = connected_components(links)
    component = F.coalesce("component", "set_id")
    placed = found.toDF("set_id", "component")
    ends = [placed.select(F.col("set_id").alias(end), F.col("component").alias(f"component_{end}")) for end in ("a", "b")]
    later = (proposed.where("state = 'later'").select("a", "b").distinct().join(ends[0], "a", "left").join(ends[1], "b", "left")
             .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b"))
    left = members.join(proposed.where("state = 'more'").select("grp").distinct(), "grp").join(placed, "set_id", "left").withColumn("component", component)
    open_groups = left.groupBy("grp").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most").select("grp")
    rest = candidates(left.join(open_groups, "grp"), False).select("a", "b").union(later).distinct().join(first, ["a", "b"], "left_anti")
    more = compare(rest)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    grouped = prints.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select("doc_id", "row", "n_shingles", component.alias("component"))
    least = grouped.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    return (grouped.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    "row", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("row")).alias("first")))


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of its groups from :func:`similar_groups`; of equal rows one stays."""
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    copies = stored(groups.groupBy(F.col("row").alias(row), "first").agg(F.count("*").alias("n")).where((F.col(row) != F.col("first")) | (F.col("n") > 1)), "similarity")
    single = keyed.join(copies.select(row), row, "left_anti")
    repeated = keyed.join(copies.where(F.col(row) == F.col("first")).select(row), row, "left_semi").dropDuplicates([row])
    return single.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
