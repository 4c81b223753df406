"""The mixture of two experts fitted by expectation-maximisation with MLlib models.

Each round gives every row a share for either expert: how likely it is that
this expert made the row's label.  Both experts and the gate are then refitted
as logistic regressions weighted by those shares.  No round lowers the
penalised likelihood.  The shares are columns computed from the last round's
parameters, so a round reads the cached table and nothing piles up behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.operators.experts import Layout, MixtureModel, compute_moments, score_columns

#: Rows that one task reads in each round; a row holds its vectors twice, about 2 KB at 64 elements.
ROWS_PER_TASK = 20_000


def _standardized(vector: str, mean: list[float], std: list[float]) -> Column:
    """Elements as deviations from the mean; a missing one is 0."""
    ref = F.arrays_zip(F.lit(mean).alias("m"), F.lit(std).alias("s"))
    scaled = F.zip_with(vector, ref, lambda v, r: (v.cast("double") - r["m"]) / r["s"])
    return F.transform(scaled, lambda v: F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)))


def _logistic(rows: DataFrame, features: str, penalty: float) -> np.ndarray:
    """Weights and bias of a logistic regression on ``label``, weighted by ``weight``.

    MLlib divides the loss by the sum of weights but not the penalty, so the
    penalty is given relative to that sum to mean the same in every round.
    """
    total = rows.agg(F.sum("weight")).first()[0]
    fitted = LogisticRegression(featuresCol=features, labelCol="label", weightCol="weight", standardization=False, maxIter=100, tol=1e-8, regParam=penalty / total).fit(rows)
    return np.append(fitted.coefficients.toArray(), fitted.intercept)


def rounds_of_expectation(table: DataFrame, ratio: float = 2.0, penalty: float = 5.0) -> Iterator[tuple[MixtureModel, float]]:
    """The mixture after each round, without end, and its penalised log-likelihood.

    ``table`` has ``x`` (pooled embedding), ``z`` (attributes) and the label
    ``y``, 0 or 1, and must hold both labels.  Rows of label 1 weigh ``ratio``.
    ``penalty`` times half the squared weights of each part is taken off the
    log-likelihood.  Null and NaN elements count as the mean.
    """
    first = table.where("x is not null and z is not null").select(F.size("x").alias("d"), F.size("z").alias("a")).first()
    if first is None or table.agg(F.count_distinct("y")).first()[0] < 2:
        raise ValueError("rows of both labels are needed")
    layout = Layout(*first)
    ((xm, xs), (zm, zs)), = compute_moments(table.select("x", "z", F.lit(-1).alias("fold")), layout, 1)
    x, z = _standardized("x", xm.tolist(), xs.tolist()), _standardized("z", zm.tolist(), zs.tolist())
    dealt = table.repartition(max(1, -(-table.count() // ROWS_PER_TASK)))
    rows = dealt.select("x", "z", "y", F.col("y").cast("double").alias("label"), F.when(F.col("y") == 1, ratio).otherwise(1.0).alias("w"),
                        array_to_vector(x).alias("image"), array_to_vector(z).alias("attributes"), array_to_vector(F.concat(x, z)).alias("both")).persist()
    try:
        share = F.lit(0.5)
        scored = rows
        while True:
            shared = scored.withColumn("share", share)
            image = shared.withColumn("weight", F.col("w") * F.col("share"))
            attributes = shared.withColumn("weight", F.col("w") * (1 - F.col("share")))
            gate = image.withColumn("label", F.lit(1.0)).unionByName(attributes.withColumn("label", F.lit(0.0)))
            with ThreadPoolExecutor(3) as pool:
                parts = list(pool.map(lambda job: _logistic(*job, penalty), ((image, "image"), (attributes, "attributes"), (gate, "both"))))
            model = MixtureModel(layout, np.concatenate(parts).tolist(), xm.tolist(), xs.tolist(), zm.tolist(), zs.tolist())
            scored = rows.select("*", *score_columns(model))
            # How likely either expert makes the row's own label.
            sign = F.when(F.col("y") == 1, 1.0).otherwise(-1.0)
            by_image, by_attributes = (1 / (1 + F.exp(-sign * F.col(c))) for c in ("image_logit", "attribute_logit"))
            likelihood = F.col("gate") * by_image + (1 - F.col("gate")) * by_attributes
            share = F.col("gate") * by_image / likelihood
            fit = scored.agg(F.sum(F.col("w") * F.log(likelihood))).first()[0]
            yield model, fit - penalty / 2 * sum(float(p[:-1] @ p[:-1]) for p in parts)
    finally:
        rows.unpersist()
