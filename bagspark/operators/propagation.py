"""Labels spread along a graph of similar rows until every open row is the mean of those it points to."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.session import work_path

#: Open rows that one task settles among themselves.
BLOCK_ROWS = 50_000


def _settle(key: str, tolerance: float, sweeps: int = 10_000):
    """Within one block, repeat the means until they stay, with the values of other blocks as they are."""
    def task(block: pa.Table) -> pa.Table:
        ids = block.column(key).combine_chunks()
        inner = block.column("inner").combine_chunks()
        row, place = pc.list_parent_indices(inner).to_numpy(), pc.index_in(inner.flatten(), ids).to_numpy()
        sums, n = block.column("sum").to_numpy(), block.column("n").to_numpy()
        first = last = block.column("p1").fill_null(np.nan).to_numpy()
        for _ in range(sweeps):
            values = last[place]
            there = ~np.isnan(values)
            total = sums + np.bincount(row, np.where(there, values, 0.0), len(ids))
            count = n + np.bincount(row, there, len(ids))
            new = np.divide(total, count, out=np.full(len(ids), np.nan), where=count > 0)
            still = np.array_equal(np.isnan(new), np.isnan(last)) and np.nanmax(np.abs(new - last), initial=0.0) <= tolerance
            last = new
            if still:
                break
        return pa.table({key: ids, "last": pa.array(first, from_pandas=True), "p1": pa.array(last, from_pandas=True)})
    return task


def propagate(graph: DataFrame, known: DataFrame, key: str = "bag_id", tolerance: float = 1e-9, max_rounds: int = 2000) -> DataFrame:
    """``key`` and ``p1`` of each row of ``graph`` that has no label in ``known`` (``key``, ``p1``).

    ``graph`` has a row per pointer, from ``key`` to ``neighbour``.  The open
    rows are dealt into blocks.  Every round settles each block for itself and
    then passes its values on to the others.  Means are over the pointers to
    rows that have a value by then, so rows from which no path leads to a label
    end without one.  Each round is stored, and the next reads it.  Raises if
    values still move after ``max_rounds``.
    """
    spark = graph.sparkSession
    folder = work_path(spark, "propagate_labels")
    labels = known.select(key, F.col("p1").cast("double").alias("p1"))
    pointers = graph.select(key, "neighbour").join(labels.select(F.col(key).alias("neighbour"), F.col("p1").alias("fixed")), "neighbour", "left")
    pointers.join(labels, key, "left_anti").write.parquet(f"{folder}/pointers")
    pointers = spark.read.parquet(f"{folder}/pointers")
    blocks = max(1, -(-pointers.select(key).distinct().count() // BLOCK_ROWS))
    block = lambda id: F.pmod(F.xxhash64(id), F.lit(blocks)).cast("int")
    # What labelled rows contribute never changes; pointers to open rows are followed within the block or across.
    inside = F.col("fixed").isNull() & (block(key) == block("neighbour"))
    rows = pointers.groupBy(key).agg(F.coalesce(F.sum("fixed"), F.lit(0.0)).alias("sum"), F.count("fixed").alias("n"), F.collect_list(F.when(inside, F.col("neighbour"))).alias("inner"))
    rows.withColumn("block", block(key)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    across = pointers.where(F.col("fixed").isNull() & (block(key) != block("neighbour"))).select(key, "neighbour")
    kind = rows.schema[key].dataType.simpleString()
    state = rows.withColumn("p1", F.lit(None).cast("double"))
    for done in range(max_rounds):
        state.groupBy("block").applyInArrow(_settle(key, tolerance), f"{key} {kind}, last double, p1 double").write.parquet(f"{folder}/round-{done}")
        after = spark.read.parquet(f"{folder}/round-{done}")
        change = after.agg(F.max(F.when(F.col("last").isNull() & F.col("p1").isNotNull(), 1.0).otherwise(F.abs(F.col("p1") - F.col("last"))))).first()[0]
        if blocks == 1 or change is None or change <= tolerance:
            return after.select(key, "p1")
        moved = across.join(after.select(F.col(key).alias("neighbour"), "p1"), "neighbour").groupBy(key).agg(F.coalesce(F.sum("p1"), F.lit(0.0)).alias("more"), F.count("p1").alias("m"))
        state = rows.join(after.select(key, "p1"), key).join(moved, key, "left").select(
            key, "block", "inner", "p1", (F.col("sum") + F.coalesce("more", F.lit(0.0))).alias("sum"), (F.col("n") + F.coalesce("m", F.lit(0))).alias("n"))
    raise RuntimeError(f"labels still move after {max_rounds} rounds")
