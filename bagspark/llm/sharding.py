"""Shards that follow a Hilbert curve through several metadata dimensions.

Each dimension is cut into levels of about equal row counts, so a row lies in
a cell of a grid.  The curve visits every cell and mostly moves to a
neighbour, so a run of the curve is narrow in every dimension at once, and the
column statistics of its files let a reader skip most of them whichever
dimension it filters on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagspark.llm.ranking import number_within, numbered


def text_ranks(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Add the rank of each text column among its distinct values, null first, under the name given for it.

    Whole values are compared, however many of them begin alike.
    """
    for column, out in names.items():
        values = numbered(df.select(F.col(column).alias("value")).distinct().withColumn("all", F.lit(0)), "all", ["value"])
        ranks = values.select(F.struct("value").alias("value"), F.col("position").alias(out))
        df = df.select(F.struct("*").alias("row"), F.struct(F.col(column).alias("value")).alias("value")).join(ranks, "value").select("row.*", out)
    return df


def levels(df: DataFrame, dimensions: Mapping[str, Column], bits: int) -> dict[str, Column]:
    """Each dimension as a level from 0 to ``2 ** bits - 1``; null is level 0.

    Levels are cut at approximate percentiles, which tasks compute in part and
    Spark merges; only the cuts reach the driver.  A value that is more common
    than a level is wide keeps a level of its own.
    """
    shares = [k / 2 ** bits for k in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(value, shares, 1000).alias(name) for name, value in dimensions.items()]).first()

    def level(value: Column, bounds: list | None) -> Column:
        above = F.array(*[F.lit(c) for c in sorted(set(bounds or []))]).cast("array<double>")
        return F.coalesce(F.size(F.filter(above, lambda cut: cut < value)), F.lit(0))

    return {name: level(value, cuts[name]) for name, value in dimensions.items()}


def curve_index(cell: Column, dimensions: int, bits: int) -> Column:
    """Place on the Hilbert curve of a cell, an array of ``dimensions`` levels of ``bits`` bits.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the
    rotations from the highest bit down, Gray-encode, and interleave the bits.
    """
    turns = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(dimensions)])

    def turn(x: Column, step: Column) -> Column:
        own, low = F.get(x, step["axis"]), step["bit"] - 1
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.when(own.bitwiseAND(step["bit"]) != 0, F.transform(x, lambda v, j: F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))).otherwise(
            F.transform(x, lambda v, j: F.when((j == 0) | (j == step["axis"]), v.bitwiseXOR(swap)).otherwise(v)))

    def gray(x: Column) -> Column:
        sums = F.transform(x, lambda v, j: F.aggregate(F.slice(x, F.lit(1), j + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))
        return F.transform(F.array(sums), lambda s: F.transform(s, lambda v: v.bitwiseXOR(_carry(F.element_at(s, -1), bits))))[0]

    turned = F.aggregate(turns, cell, turn) if bits > 1 else cell
    order = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, -1, -1) for i in range(dimensions)])
    return F.transform(F.array(gray(turned)), lambda x: F.aggregate(
        order, F.lit(0).cast("long"), lambda at, s: at * 2 + F.call_function("shiftright", F.get(x, s["axis"]), s["bit"]).bitwiseAND(F.lit(1))))[0]


def _carry(last: Column, bits: int) -> Column:
    found = F.lit(0)
    for b in range(bits - 1, 0, -1):
        found = found.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
    return found


def hilbert_shards(df: DataFrame, dimensions: Mapping[str, Column], order: list[str], shards: int = 16, bits: int = 4) -> DataFrame:
    """Deal all rows to shards that are runs of a Hilbert curve with equal row counts.

    ``dimensions`` gives two or more orderable numbers per row (see
    :func:`text_ranks` for strings).  ``order`` names columns that tell rows
    of one cell apart.  Adds ``curve`` (place of the row's cell on the curve),
    ``shard`` (0 to ``shards - 1``; row counts differ by one at most) and
    ``slot`` (place in the shard, gapless from 0, along the curve).

    Nulls count as the lowest level.  Rows equal in every column of ``order``
    still get a slot each.  Columns of ``df`` with the added names are replaced.
    """
    cell = F.array(*levels(df, dimensions, bits).values())
    # The rows travel as one column, so whatever their own columns are called, no name clashes.
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("curve", "shard", "slot")]
    staged = df.select(F.struct(*kept).alias("row"), F.struct(*order).alias("key"), cell.alias("cell"))
    # There are at most 2 ** (bits * dimensions) cells, so their sizes fit one task and a broadcast.
    sizes = staged.groupBy("cell").count().withColumn("curve", curve_index(F.col("cell"), len(dimensions), bits))
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cells = sizes.select("cell", "curve", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"), F.sum("count").over(everything.orderBy("curve")).alias("total"))
    return (number_within(staged, "cell", ["key"], "inside").join(F.broadcast(cells), "cell").withColumn("rank", F.col("before") + F.col("inside"))
            .withColumn("shard", F.expr(f"cast((rank * {shards}) div total as int)"))
            .select("row.*", "curve", "shard", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot")))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of :func:`hilbert_shards` as Parquet files, one folder per shard, each file one run of the curve."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
