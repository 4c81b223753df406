"""Linear and quadratic discriminant analysis from covariance sums.

The scatter matrix of each label is a sum of outer products, so tasks add up
their rows and Spark merges the sums.  Only matrices of features x features
reach the driver, where they are factorised; scoring is a projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE = 0.001


@dataclass(frozen=True)
class Gaussian:
    """One label's share of the training rows, its mean and its covariance matrix."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    def score(self, x: Column) -> Column:
        """Log of prior times density at ``x``, without the part all labels share."""
        root = np.linalg.inv(np.linalg.cholesky(self.covariance))
        centred = F.zip_with(x, F.lit(self.mean.tolist()), lambda a, b: a - b)
        dot = lambda row: F.aggregate(F.zip_with(row, centred, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        squares = F.aggregate(F.transform(F.lit(root.tolist()), dot), F.lit(0.0), lambda s, v: s + v * v)
        return F.lit(math.log(self.prior) + float(np.log(np.diag(root)).sum())) - squares / 2


def scatter(rows: DataFrame, label: str = "label", vector: str = "scaled") -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per label: the number of rows, their mean vector, and the sum of outer products around it."""
    sums = (rows.select(label, F.posexplode(vector).alias("i", "x")).groupBy(label, "i").agg(F.count("*").alias("n"), F.avg("x").alias("mean")).collect())
    means = {y: np.array([r["mean"] for r in sorted((r for r in sums if r[label] == y), key=lambda r: r["i"])]) for y in {r[label] for r in sums}}
    if not means:
        return {}
    size = len(next(iter(means.values())))
    mean = F.element_at(F.create_map(*[F.lit(v) for y, m in means.items() for v in (y, m.tolist())]), F.col(label))
    centred = rows.select(label, F.zip_with(vector, mean, lambda a, b: a - b).alias("v"))
    # One row per pair of features, added up within tasks before the shuffle.
    pairs = F.lit([i * size + j for i in range(size) for j in range(i, size)])
    products = (centred.select(label, "v", F.explode(pairs).alias("pair"))
                .groupBy(label, "pair").agg(F.sum(F.get("v", F.expr(f"pair div {size}").cast("int")) * F.get("v", (F.col("pair") % size).cast("int"))).alias("s")).collect())
    counts, matrices = {r[label]: r["n"] for r in sums}, {y: np.zeros((size, size)) for y in means}
    for r in products:
        i, j = divmod(r["pair"], size)
        matrices[r[label]][i, j] = matrices[r[label]][j, i] = r["s"]
    return {y: (counts[y], means[y], matrices[y]) for y in means}


def fit(rows: DataFrame, ridge: float = RIDGE) -> dict[str, dict[int, Gaussian]] | None:
    """Models ``linear`` (labels share a covariance) and ``quadratic``; None if a label of 0 and 1 has under two rows."""
    found = scatter(rows)
    if any(found.get(y, (0,))[0] < 2 for y in (0, 1)):
        return None
    n = sum(count for count, *_ in found.values())
    eye = ridge * np.eye(len(found[0][1]))
    shared = (found[0][2] + found[1][2]) / (n - 2) + eye
    return {"linear": {y: Gaussian(found[y][0] / n, found[y][1], shared) for y in (0, 1)},
            "quadratic": {y: Gaussian(found[y][0] / n, found[y][1], found[y][2] / (found[y][0] - 1) + eye) for y in (0, 1)}}


def log_odds(model: dict[int, Gaussian], vector: str = "scaled") -> Column:
    """How much likelier label 1 is than label 0."""
    return model[1].score(F.col(vector)) - model[0].score(F.col(vector))
