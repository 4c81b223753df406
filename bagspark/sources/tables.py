"""Reading the input tables of a dataset folder, and sizing partitions for the work that follows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables a dataset folder holds, one Parquet file or folder each.
TABLES = ("patients", "image_files", "instance_classes", "instance_embeddings",
          "class_scores", "instance_logits", "training_runs", "run_metrics")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def sized_for_iteration(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """``df`` coalesced to about one partition per ``rows_per_partition`` rows, for iterative fitting.

    An iterative estimator runs one or more Spark jobs per step, each with a
    task per partition; a small table spread over many partitions pays that
    scheduling cost on every step for nothing.  Counting costs one job, and
    ``coalesce`` merges partitions without a shuffle, so a cached ``df`` is
    read from the cache.  A table large enough to need its partitions keeps
    them.
    """
    n = df.count()
    wanted = max(1, -(-n // rows_per_partition))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


def persist_sized(df: DataFrame) -> DataFrame:
    """Cache ``df`` in partitions sized by its data.

    By default Spark caches one partition per shuffle partition however few
    rows there are, and every job that reads the cache runs a task for each.
    """
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return df.persist()
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``max_rows`` narrow rows, else as it is.

    For joins with rows that carry pixels, which a shuffle would move.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


#: Bytes of pixels that a task holds at once.
PIXEL_BATCH_BYTES = 16 * 1024 * 1024


@contextmanager
def pixel_batches(images: DataFrame) -> Iterator[None]:
    """Within it, jobs read Parquet and feed Python in batches of few rows, by the size of the largest of ``images``.

    Spark's batches are cut at thousands of rows whatever their width: 4,096
    images of 224 pixels are 600 MB.
    """
    conf = images.sparkSession.conf
    largest = images.agg(F.max(F.col("height").cast("long") * F.col("width") * 3)).first()[0]
    rows = min(4096, max(16, PIXEL_BATCH_BYTES // max(1, largest or 1)))
    before = {name: conf.get(name, None) for name in ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for name in before:
            conf.set(name, str(rows))
        yield
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
