"""Exact percentiles with linear interpolation, computed without one big buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here a first aggregate brackets each wanted rank with
``percentile_approx`` (rank error at most n / accuracy), a second counts the
values below the bracket and the distinct values inside it, and only that
narrow bracket is ranked.  The result equals ``percentile`` (and DuckDB's
``quantile_cont``).  Groups whose bracket misses the rank -- not expected --
fall back to ``percentile``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


# Groups with at most this many values are small enough for one aggregation
# buffer; larger ones are bracketed first.
BUFFER_LIMIT = 1_000_000


def exact_quantiles(values: DataFrame, group: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY, buffer_limit: int = BUFFER_LIMIT) -> DataFrame:
    """Rows (group..., ``prob``, ``q``, ``n``) for each group and probability.

    ``values`` holds one row per observation; nulls are ignored.  The number
    of groups times probabilities must be small: results are computed eagerly
    and returned as a small local table.  A first pass counts each group;
    groups of at most ``buffer_limit`` values use Spark's exact percentile,
    larger ones the bracketed selection.
    """
    group = list(group)
    v = F.col(value)
    spark = values.sparkSession
    data = values.filter(v.isNotNull()).select(*group, v.cast("double").alias("_v")).persist()
    try:
        sizes = data.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.agg(F.max("n")).first()[0] or 0
        if largest <= buffer_limit:
            all_probs = F.array(*[F.lit(float(p)) for p in probs])
            result = (data.groupBy(*group)
                      .agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", all_probs).alias("_qs"))
                      .select(*group, "n", F.posexplode("_qs").alias("_j", "q"))
                      .select(*group, F.element_at(all_probs, F.col("_j") + 1).alias("prob"), "q", "n"))
        else:
            result = _bracketed_quantiles(data, group, probs, accuracy)
        rows = result.collect()
        return spark.createDataFrame(rows, result.schema)
    finally:
        data.unpersist()


def _bracketed_quantiles(data: DataFrame, group: list[str], probs: Sequence[float],
                         accuracy: int) -> DataFrame:
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    stats = data.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(x) for x in lows]), accuracy).alias("_lo"),
        F.percentile_approx("_v", F.array(*[F.lit(x) for x in highs]), accuracy).alias("_hi"))
    targets = stats.select(*group, "n", F.posexplode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_lo").alias("lo"),
        F.col("_hi").alias("hi"))).alias("_j", "_t"))
    pos = (F.col("n") - 1) * F.col("_t.prob")
    targets = targets.select(*group, "n", "_j", F.col("_t.prob").alias("prob"), F.col("_t.lo").alias("lo"),
                             F.col("_t.hi").alias("hi"), F.floor(pos).cast("bigint").alias("r0"),
                             F.ceil(pos).cast("bigint").alias("r1"), (pos - F.floor(pos)).alias("frac"))
    keyed = data.join(F.broadcast(targets), group)
    below = keyed.groupBy(*group, "_j").agg(F.count_if(F.col("_v") < F.col("lo")).alias("below"))
    bracket = (keyed.filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
               .groupBy(*group, "_j", "_v").agg(F.count(F.lit(1)).alias("_c")))
    run = Window.partitionBy(*group, "_j").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ends = (bracket.join(below, [*group, "_j"]).join(F.broadcast(targets), [*group, "_j"])
            .withColumn("_end", F.col("below") + F.sum("_c").over(run)))
    picked = ends.groupBy(*group, "_j", "prob", "n", "frac", "r0", "r1", "below").agg(
        F.min(F.when(F.col("_end") > F.col("r0"), F.col("_v"))).alias("_v0"),
        F.min(F.when(F.col("_end") > F.col("r1"), F.col("_v"))).alias("_v1"),
        F.max("_end").alias("_top"))
    ok = (F.col("below") <= F.col("r0")) & (F.col("_top") > F.col("r1"))
    exact = (picked.filter(ok)
             .select(*group, "prob", (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("frac")).alias("q"),
                     "n"))
    missed = targets.join(picked.filter(ok).select(*group, "_j"), [*group, "_j"], "left_anti")
    all_probs = F.array(*[F.lit(float(p)) for p in probs])
    fallback = (data.join(F.broadcast(missed.select(*group).distinct()), group)
                .groupBy(*group).agg(F.percentile("_v", all_probs).alias("_qs"))
                .join(F.broadcast(missed.select(*group, "_j", "prob", "n")), group)
                .select(*group, "prob", F.element_at("_qs", F.col("_j") + 1).alias("q"), "n"))
    return exact.unionByName(fallback)


def approx_quantiles(values: DataFrame, group: Sequence[str], value: str, probs: Sequence[float],
                     rank_error: float = 0.01) -> DataFrame:
    """Rows (group..., ``prob``, ``q``, ``n``) where ``q`` is a value whose rank is within
    ``rank_error * n`` of ``prob * n``: a mergeable sketch, one pass, fixed memory."""
    accuracy = max(100, int(math.ceil(4.0 / rank_error)))
    v = F.col(value)
    stats = (values.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*group)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(v.cast("double"), F.array(*[F.lit(p) for p in probs]),
                                      accuracy).alias("_q")))
    return stats.select(*group, "n", F.posexplode("_q").alias("_j", "q")).select(
        *group, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_j") + 1).alias("prob"),
        "q", "n")
