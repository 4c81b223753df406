"""Token ids as flat binary files that a training job maps into memory.

A folder holds, for each part ``<p>`` of the corpus in order of document id:

- ``tokens-<p>.bin``: the ids of all its documents in a row, as little-endian
  unsigned integers of 16 bits, or 32 for a larger vocabulary
- ``offsets-<p>.bin``: where its documents begin in that file, and its end, as
  little-endian 64-bit integers
- ``documents-<p>.bin``: the document ids, as 64-bit integers (the least one
  stands for null)

Parts are written without knowledge of each other.  Each reports its size, and
prefix sums of the sizes give the base at which it begins in the whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.llm.tokens import Encoder, encoded_slices
from bagspark.llm.words import SLICE_BYTES

NO_ID = np.iinfo(np.int64).min


def _names(folder: str, part: int) -> list[str]:
    return [f"{folder}/{kind}-{part:06d}.bin" for kind in ("tokens", "offsets", "documents")]


def write_tokens(docs: DataFrame, root: str, tokenizer: str, end: int = 1) -> DataFrame:
    """Encode every text of ``docs`` and write the files described above to the folder ``root``.

    ``root`` is a path or URI on storage that all workers reach.  Each text's
    ids are closed by the id ``end``; a null text has that id only.  Documents
    are in ascending order of ``doc_id``, null first.

    Returns the parts: ``part``, ``base`` (ids before it), ``n_tokens`` and
    ``n_docs``.  A repeated attempt of a task writes the same files anew and
    moves them into place when they are complete.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        context = TaskContext.get()
        part, attempt = context.partitionId(), context.taskAttemptId()
        store.create_dir(folder, recursive=True)
        names = _names(folder, part)
        files = [store.open_output_stream(f"{name}.{attempt}") for name in names]
        width, tokens, n_docs = Encoder.of(tokenizer).width, 0, 0
        for batch in batches:
            for piece, ids, bounds in encoded_slices(batch, tokenizer, end, SLICE_BYTES):
                for file, data in zip(files, (ids.astype(width), (tokens + bounds[:-1]).astype("<i8"), piece.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8")), strict=True):
                    file.write(data.tobytes())
                tokens, n_docs = tokens + len(ids), n_docs + len(piece)
        files[1].write(np.array([tokens], "<i8").tobytes())
        for file, name in zip(files, names, strict=True):
            file.close()
            store.move(f"{name}.{attempt}", name)
        yield pa.RecordBatch.from_pydict({"part": [part], "n_tokens": [tokens], "n_docs": [n_docs]})

    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions(F.asc_nulls_first("doc_id"), F.xxhash64("text")))
    parts = sorted(tuple(r) for r in ordered.mapInArrow(task, "part long, n_tokens long, n_docs long").collect())
    bases = accumulate((n for _, n, _ in parts), initial=0)
    return spark.createDataFrame([(p, b, n, d) for (p, n, d), b in zip(parts, bases, strict=False)], "part long, base long, n_tokens long, n_docs long")


def _mapped(store: fs.FileSystem, name: str, kind: str) -> np.ndarray:
    """The file's numbers: mapped into memory where it is a local or mounted file, read otherwise."""
    if not store.get_file_info(name).size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read(), kind)


def read_tokens(spark: SparkSession, root: str, parts: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    The checksum is that of the ids as little-endian 32-bit integers.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        width = Encoder.of(tokenizer).width
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, documents = (_mapped(store, name, kind) for name, kind in zip(_names(folder, row["part"]), (width, "<i8", "<i8"), strict=True))
                for at in range(0, len(documents), 5000):
                    bounds, own = offsets[at:at + 5001], documents[at:at + 5000]
                    texts = [tokens[b:e].astype("<u4") for b, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                    columns = {"doc_id": pa.array(own, mask=own == NO_ID), "start": pa.array(row["base"] + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)),
                               "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64())}
                    if with_ids:
                        columns["ids"] = pa.array([t.astype(np.int32) for t in texts], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(task, schema)
