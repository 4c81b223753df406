"""Output tables written once per micro-batch and read back by batch id.

A batch writes ``<table>/batch=<id>-<attempt>/``.  A version counts once
its ``_SUCCESS`` marker exists; an attempt that died mid-write is ignored
and the replayed batch writes a new attempt.

Tables that merge by key are kept in levels: every batch adds its own merged
rows at level 0, and each ``FAN`` blocks of a level are merged into one block
of the next.  A row is so rewritten once per level, and a reader combines a
few blocks of each, however long the stream ran.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

_BATCH = re.compile(r"batch=(\d+)-")
FAN = 16


def batch_versions(spark: SparkSession, root: str, ids: Iterable[int] | None = None) -> dict[int, str]:
    """Committed version per batch id (the first completed attempt), of all batches or of ``ids`` only."""
    chosen = "*" if ids is None else "{" + ",".join(f"{i:012d}" for i in ids) + "}-*"
    literal = re.sub(r"([\[\]{}*?\\])", r"\\\1", root.rstrip("/"))
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{literal}/batch={chosen}/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getParent().getName() for status in fs.globStatus(markers) or [])
    out: dict[int, str] = {}
    for name in names:
        out.setdefault(int(_BATCH.match(name).group(1)), f"{root.rstrip('/')}/{name}")
    return out


def committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return bool(batch_versions(spark, root, [batch_id]))


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as the version of ``batch_id`` unless one is committed; True if written."""
    spark = df.sparkSession
    if committed(spark, root, batch_id):
        return False
    df.write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/batch={batch_id:012d}-{time.time_ns():020d}{uuid.uuid4().hex[:6]}")
    return True


def all_batches(spark: SparkSession, root: str) -> DataFrame | None:
    versions = batch_versions(spark, root)
    return spark.read.parquet(*versions.values()) if versions else None


def merge_batch(rows: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` to the levelled table at ``root`` as batch ``batch_id``; a replay changes nothing.

    ``merge`` turns any rows of the table into one row per key.
    """
    spark = rows.sparkSession
    write_batch(merge(rows), f"{root}/level=0", batch_id)
    level, width = 0, 1
    while (batch_id + 1) % (width * FAN) == 0:
        blocks = batch_versions(spark, f"{root}/level={level}", range(batch_id - width * (FAN - 1), batch_id + 1, width))
        write_batch(merge(spark.read.parquet(*blocks.values())), f"{root}/level={level + 1}", batch_id)
        level, width = level + 1, width * FAN


def merged_table(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """One row per key over all batches of a levelled table."""
    levels = []
    while blocks := batch_versions(spark, f"{root}/level={len(levels)}"):
        levels.append(blocks)
    paths, following = [], 0
    for level in range(len(levels) - 1, 0, -1):
        while (last := following + FAN ** level - 1) in levels[level]:
            paths.append(levels[level][last])
            following = last + 1
    paths += [path for batch, path in levels[0].items() if batch >= following] if levels else []
    return merge(spark.read.parquet(*paths)) if paths else None
