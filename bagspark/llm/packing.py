"""Packing of documents into training sequences of fixed length.

Best fit is planned over the histogram of piece lengths, not over the pieces:
there are at most as many lengths as a sequence has places, however large the
corpus.  The plan says which ranks within a length go to which sequences, and
every piece finds its slot by joining on its length and its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.llm.ranking import number_within
from bagspark.llm.storage import stored
from bagspark.llm.tokens import encoded_slices
from bagspark.llm.words import SLICE_BYTES


class Run(NamedTuple):
    """Pieces of one length with ranks ``first`` to ``last``: ``each`` of them lie in a row in every sequence from ``sequence`` on, beginning at ``offset``."""

    length: int
    first: int
    last: int
    sequence: int
    offset: int
    each: int


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan the slots of ``counts[length]`` pieces per length, longest first.

    Each piece goes to the sequence in which it leaves the least room, as if
    pieces were placed one by one; sequences with equal room are handled
    together, so the effort depends on the lengths alone.
    """
    runs: list[Run] = []
    open_by_room: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    rooms: list[int] = []
    n_sequences = 0

    def leave_open(room: int, first: int, count: int) -> None:
        if room and count:
            if not open_by_room[room]:
                insort(rooms, room)
            open_by_room[room].append((first, count))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                leave_open(capacity, n_sequences, new)
                n_sequences += new
                continue
            room = rooms[at]
            first, count = open_by_room[room].popleft()
            if not open_by_room[room]:
                rooms.pop(at)
            each = min(room // length, left)
            used = min(count, left // each)
            runs.append(Run(length, rank, rank + used * each, first, capacity - room, each))
            rank += used * each
            leave_open(room, first + used, count - used)
            leave_open(room - each * length, first, used)
    return runs


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """The token ids of every text, closed by the id ``end``, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers)
    and, if asked for, ``ids``.  Null texts are empty and still have their end.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, bounds in encoded_slices(batch, tokenizer, end, SLICE_BYTES):
                n = -(-np.diff(bounds) // capacity)
                text = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                begins = bounds[text] + piece * capacity
                ends = np.minimum(begins + capacity, bounds[text + 1])
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                crc = [zlib.crc32(data[4 * b:4 * e]) for b, e in zip(begins.tolist(), ends.tolist(), strict=True)]
                columns = {"doc_id": part.column("doc_id").take(pa.array(text)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * capacity),
                           "length": pa.array(ends - begins), "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begins, ends[-1:]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(task, schema)


#: Pieces of one length that a task numbers at a time.
ROWS_PER_SPLIT = 250_000


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    ``pieces`` is read three times, so it should be a stored table.  Equal rows
    get a slot each.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit(counts, capacity) or [Run(0, 0, 0, 0, 0, 1)], "length long, first long, last long, sequence long, place long, each long")
    # The rows travel as one column, so whatever their own columns are called, no name clashes.
    kept = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("row"), "length", F.struct("doc_id", "piece").alias("key"))
    # Most pieces of long texts have the full length, so the parts of a length follow the number of pieces.
    ranked = number_within(rows, "length", ["key"], "rank", splits=max(64, sum(counts.values()) // ROWS_PER_SPLIT))
    # The plan has a few runs per length, whatever the number of pieces.
    return (ranked.join(F.broadcast(plan), "length").where("rank >= first and rank < last")
            .withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
            .withColumn("offset", F.expr("place + (rank - first) % each * length"))
            .select("row.*", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Cut all of ``docs`` into pieces and pack them; see :func:`cut_pieces` and :func:`pack`."""
    return pack(stored(cut_pieces(docs, tokenizer, capacity, end, with_ids), "packing"), capacity)
