"""Texts kept in blocks that ask each other questions.

Operators that look for text occurring elsewhere read the corpus several
times.  Here the texts are written once, in blocks that later passes read
without a shuffle.  What moves are packed lists: a block asks about many
hashes in one row, the rows meet by hash, and each block gets its answers back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.session import work_path

BLOCK_BYTES = 8 << 20
QUESTION_BYTES = 64 << 20


def in_blocks(docs: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """Store ``docs`` with a column ``block``, and say to how many places their questions should be dealt.

    Blocks hold about 8 MB of text, or less where that would give a task under
    two of them.  The table is bucketed, so grouping it by
    ``block`` needs no shuffle.  Its files lie in the shared work folder; the
    name it has in the catalog while it is written goes again.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(2 * buckets, size // BLOCK_BYTES)
    name = f"blocks_{uuid.uuid4().hex}"
    (docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int")).repartition(buckets, "block")
     .write.option("path", work_path(spark, "blocks")).option("compression", "zstd").bucketBy(buckets, "block").format("parquet").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table, max(buckets, size // QUESTION_BYTES)


def ask(table: DataFrame, answers: DataFrame | None, task: Callable[[pa.Table, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """Run ``task`` on the rows of each block and, from the second pass on, the answers it got."""
    own = table.groupBy("block")
    if answers is None:
        return own.applyInArrow(lambda rows: task(rows, None), schema)
    return own.cogroup(answers.groupBy("block")).applyInArrow(task, schema)


def dealt(keys: np.ndarray, places: int, block: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per place with all values of ``columns`` that ``keys`` deal to it, as lists."""
    place = (keys % np.uint64(places)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    used, first = np.unique(place[order], return_index=True)
    ends = np.append(first, len(order)).astype(np.int32)
    lists = {name: pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order])) for name, values in columns.items()}
    return pa.table({"place": pa.array(used.astype(np.int32)), "block": pa.array(np.full(len(used), block, np.int32)), **lists})


def flat(table: pa.Table, name: str, kind: type = np.uint64) -> np.ndarray:
    """All values of a list column, one after another."""
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks]
    return np.concatenate(values).view(kind) if values else np.zeros(0, kind)


def asked_by(table: pa.Table, name: str) -> np.ndarray:
    """The block that each value of a list column comes from."""
    lengths = pc.list_value_length(table.column(name)).to_numpy()
    return np.repeat(table.column("block").to_numpy(), lengths)


def answered(blocks: np.ndarray, columns: dict[str, tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """One row per block with the marked values of each column (a pair of values and marks) as lists."""
    used = np.unique(np.concatenate([blocks[marked] for _, marked in columns.values()]))
    lists = {}
    for name, (values, marked) in columns.items():
        own, order = blocks[marked], np.argsort(blocks[marked], kind="stable")
        ends = np.append(np.searchsorted(own[order], used), len(order)).astype(np.int32)
        lists[name] = pa.ListArray.from_arrays(pa.array(ends), pa.array(values[marked][order].view(np.int64)))
    return pa.table({"block": pa.array(used.astype(np.int32)), **lists})
