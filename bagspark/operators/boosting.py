"""AdaBoost with one-question trees, each found by sums over sorted feature values.

A row's weight is a column: the product of the factors of the rounds that got
it wrong.  Each round is one job.  It adds up the weights per distinct feature
value, then per range of values, so no task sorts a whole feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagspark.sources.tables import sized_for_iteration

#: Ranges of values that each feature is cut into.
RANGES = 64


@dataclass(frozen=True)
class Stump:
    """Predicts ``below`` up to ``threshold`` of ``feature`` and ``above`` beyond; ``weight`` is its say, None if it is never wrong."""

    feature: str
    threshold: float
    below: int
    above: int
    error: float
    weight: float | None

    def prediction(self) -> Column:
        return F.when(F.col(self.feature).cast("double") <= self.threshold, self.below).otherwise(self.above)


def _weight(stumps: Sequence[Stump], features: Sequence[str]) -> Column:
    """The weight of a row (``y``, ``x``) after the given rounds, relative to that of a row never predicted wrongly.

    The rounds are data to one fixed expression, which Spark compiles once.
    """
    rounds = F.array(*[F.struct(*[F.lit(v).alias(name) for name, v in zip(("i", "threshold", "below", "above", "weight"), values, strict=True)])
                       for values in [(0, 0.0, 0, 0, 0.0), *((features.index(s.feature), s.threshold, s.below, s.above, s.weight) for s in stumps)]])
    return F.exp(F.aggregate(rounds, F.lit(0.0), lambda sum_, s: sum_ + F.when(
        F.when(F.get("x", s["i"]) <= s["threshold"], s["below"]).otherwise(s["above"]) != F.col("y"), s["weight"]).otherwise(0.0)))


def _best_split(rows: DataFrame, ranges: Column):
    """The split of least weighted impurity: a row with feature, threshold, and each side's weight per label."""
    long = rows.select("weight", "y", F.posexplode("x").alias("i", "value"))
    sums = long.groupBy("i", "value").agg(F.sum(F.when(F.col("y") == 0, F.col("weight")).otherwise(0.0)).alias("w0"),
                                          F.sum(F.when(F.col("y") == 1, F.col("weight")).otherwise(0.0)).alias("w1"))
    sums = sums.withColumn("range", F.size(F.filter(F.get(ranges, F.col("i")), lambda c: c < F.col("value"))))
    # One row per feature and range: what lies before it, and the value that follows it.
    earlier = Window.partitionBy("i").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("i")
    parts = (sums.groupBy("i", "range").agg(F.sum("w0").alias("p0"), F.sum("w1").alias("p1"), F.min("value").alias("least"))
             .select("i", "range", *[F.coalesce(F.sum(p).over(earlier), F.lit(0.0)).alias(f"before{p}") for p in ("p0", "p1")],
                     *[F.sum(p).over(whole).alias(f"all{p}") for p in ("p0", "p1")], F.lead("least").over(Window.partitionBy("i").orderBy("range")).alias("after")))
    inside = Window.partitionBy("i", "range").orderBy("value")
    below = [F.col(f"beforep{y}") + F.sum(f"w{y}").over(inside.rowsBetween(Window.unboundedPreceding, 0)) for y in (0, 1)]
    following = F.coalesce(F.lead("value").over(inside), F.col("after"))
    splits = (sums.join(F.broadcast(parts), ["i", "range"]).select("i", "value", following.alias("next"), below[0].alias("b0"), below[1].alias("b1"), "allp0", "allp1")
              .where("next is not null").withColumns({"a0": F.greatest(F.col("allp0") - F.col("b0"), F.lit(0.0)), "a1": F.greatest(F.col("allp1") - F.col("b1"), F.lit(0.0))}))
    mixed = lambda a, b: F.when((F.col(a) > 0) & (F.col(b) > 0), 2 * F.col(a) * F.col(b) / (F.col(a) + F.col(b))).otherwise(0.0)
    return splits.agg(F.min(F.struct((mixed("b0", "b1") + mixed("a0", "a1")).alias("impurity"), "i", ((F.col("value") + F.col("next")) / 2).alias("threshold"), "b0", "b1", "a0", "a1"))).first()[0]


def fit(rows: DataFrame, features: Sequence[str], rounds: int = 50, label: str = "label") -> list[Stump]:
    """Fit up to ``rounds`` stumps to complete rows of label 0 or 1.

    Fitting ends before a stump that is wrong half of the time, and after one
    that is never wrong.  A side's label is the heavier one, 0 on a tie.
    """
    cuts = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), [i / RANGES for i in range(1, RANGES)], 1000) for f in features]).first()
    if cuts[0] is None:
        return []
    staged = rows.select(F.col(label).alias("y"), F.array(*[F.col(f).cast("double") for f in features]).alias("x")).persist()
    try:
        data = sized_for_iteration(staged)
        ranges = F.lit([sorted(set(c)) for c in cuts])
        stumps: list[Stump] = []
        while len(stumps) < rounds:
            best = _best_split(data.withColumn("weight", _weight(stumps, features)), ranges)
            if best is None:
                break
            below, above = int(best["b1"] > best["b0"]), int(best["a1"] > best["a0"])
            wrong = min(best["b0"], best["b1"]) + min(best["a0"], best["a1"])
            error = wrong / (best["b0"] + best["b1"] + best["a0"] + best["a1"])
            if error >= 0.5:
                break
            stumps.append(Stump(features[best["i"]], best["threshold"], below, above, error, math.log((1 - error) / error) if error > 0 else None))
            if error == 0:
                break
        return stumps
    finally:
        staged.unpersist()


def vote(stumps: Sequence[Stump]) -> Column:
    """1 if the stumps for label 1 have more say than those for label 0; a stump that is never wrong decides alone."""
    sure = [s for s in stumps if s.weight is None]
    if sure:
        return sure[0].prediction()
    return (sum((F.when(s.prediction() == 1, s.weight).otherwise(-s.weight) for s in stumps), F.lit(0.0)) > 0).cast("int")
