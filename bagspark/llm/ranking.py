"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.llm.storage import stored

#: Bits of monotonically_increasing_id() that count the rows of a partition.
ROW_BITS = 33


def number_within(df: DataFrame, group: str, order: list[str], out: str, splits: int = 256) -> DataFrame:
    """Number the rows of each ``group`` from 0 without a gap, in column ``out``.

    A group may hold most of the table, so its rows are dealt to ``splits``
    buckets by a hash of the ``order`` columns and numbered there; the sizes of
    the earlier buckets are added.  Rows are in ``order`` within a bucket only.
    """
    # The rows travel as one column, so whatever their own columns are called, no name clashes.
    dealt = df.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.struct(*order).alias("key"), F.pmod(F.xxhash64(*order), F.lit(splits)).alias("bucket"))
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("group", "bucket").count().select("group", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("group", "bucket").orderBy("key")
    return dealt.withColumn("place", F.row_number().over(inside)).join(sizes, ["group", "bucket"]).select("row.*", (F.col("before") + F.col("place") - 1).alias(out))


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add each row's ``position`` among those of its ``tree``, gapless from 0 in ``order``, and the tree's ``size``.

    Rows are sorted across partitions once, whatever share of them one tree
    holds; sizes of the partitions before give the rest.
    """
    placed = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("at", F.monotonically_increasing_id()), "ranking")
    part = F.shiftright("at", ROW_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table.
    parts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = placed.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("rank", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    trees = ranked.groupBy(tree).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    return ranked.join(trees, tree).withColumn("position", F.col("rank") - F.col("first")).drop("at", "part", "before", "rank", "first")
