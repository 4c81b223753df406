"""Global ranks and per-group top-N without funnelling rows through one task.

A window with no partition (or partitioned by a binary label) runs in one or
two tasks.  These helpers rank in two levels instead: rows are cut into
ordered buckets, bucket sizes are counted (a table bounded by the number of
buckets), their running offsets are broadcast, and ``row_number`` runs only
within a bucket.  The result equals the single window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagspark.functions.hashing import hash_bucket

DEFAULT_BUCKET_BITS = 10


def _with_offsets(df: DataFrame, by: Sequence[str], bucket: str) -> DataFrame:
    counts = df.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, bucket, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return df.join(F.broadcast(offsets), [*by, bucket])


def rank_by_hash(df: DataFrame, h: str, by: Sequence[str] = (), ties: Sequence[str] = (),
                 out: str = "rank", bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """0-based rank within ``by`` ordered by a uniform 60-bit hash, then ``ties``.

    Buckets are the top bits of the hash, so they are in hash order and hold
    about the same number of rows whatever the data.  ``by`` must have few
    distinct values (labels, folds), as offsets are broadcast per bucket.
    """
    bucket = "_bucket"
    staged = df.withColumn(bucket, hash_bucket(h, bits))
    within = Window.partitionBy(*by, bucket).orderBy(h, *ties)
    return (_with_offsets(staged, by, bucket)
            .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
            .drop(bucket, "_offset"))


def _value_boundaries(df: DataFrame, col: str, n_buckets: int, seed: int) -> list:
    n = df.count()
    if n == 0:
        return []
    fraction = min(1.0, 32.0 * n_buckets / n)
    sample = sorted(r[0] for r in df.select(col).sample(False, fraction, seed).collect()
                    if r[0] is not None)
    if not sample:
        return []
    step = max(1, len(sample) // n_buckets)
    return sorted(set(sample[step::step]))


def rank_by_value(df: DataFrame, col: str, out: str = "rank", n_buckets: int = 256,
                  seed: int = 17) -> DataFrame:
    """0-based dense rank of the distinct values of ``col`` in ascending order.

    Buckets are value ranges cut at boundaries drawn from a seeded sample (at
    most ``n_buckets`` values reach the driver), so equal values share a bucket.
    """
    bounds = _value_boundaries(df.select(col).distinct(), col, n_buckets, seed)
    bucket_expr: Column = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]),
                                          lambda b: b <= F.col(col))) if bounds else F.lit(0)
    keys = df.select(col).distinct().withColumn("_bucket", bucket_expr)
    within = Window.partitionBy("_bucket").orderBy(col)
    ranked = (_with_offsets(keys, (), "_bucket")
              .select(col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint").alias(out)))
    return df.join(ranked, col)


def smallest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int,
                       salt: Column, salt_buckets: int = 64) -> DataFrame:
    """Rows with the ``n`` smallest ``order`` values in each group, exactly.

    The first pass keeps the top ``n`` of every (group, salt) slice, so a hot
    group is spread over ``salt_buckets`` slices; the second pass ranks at most
    ``salt_buckets * n`` candidates per group.  No row outside the true top
    ``n`` can survive both passes, and none inside is lost.
    """
    staged = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (staged.withColumn("_r", F.row_number().over(first))
                  .filter(F.col("_r") <= n).drop("_r", "_salt"))
    second = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("_r", F.row_number().over(second)).filter(F.col("_r") <= n).drop("_r")


def value_bucket(df: DataFrame, col: str, n_buckets: int = 256, seed: int = 17) -> Column:
    """Bucket index of ``col`` by sampled range boundaries (equal values share a bucket)."""
    bounds = _value_boundaries(df.select(col).distinct(), col, n_buckets, seed)
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col(col)))


def running_max_before(df: DataFrame, order: str, value: str, out: str, n_buckets: int = 256) -> DataFrame:
    """Largest ``value`` over rows whose ``order`` is strictly smaller; null for the first.

    ``df`` must hold one row per distinct ``order`` value.  Rows are cut into
    ordered ranges; the maximum of earlier ranges comes from a table bounded
    by the number of ranges, and a window runs only inside each range.
    """
    staged = df.withColumn("_bucket", value_bucket(df, order, n_buckets))
    per_bucket = staged.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_prefix"))
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (staged.join(F.broadcast(prefix), "_bucket")
            .withColumn(out, F.greatest(F.col("_prefix"), F.max(value).over(inside)))
            .drop("_bucket", "_prefix"))
