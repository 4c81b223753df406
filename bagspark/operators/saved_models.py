"""Scoring new rows with saved parameters; nothing is fitted here.

A saved model is one row of a parameter table.  It is small whatever the data,
so it is read to the driver and put into column expressions as literals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bagspark.operators.features import minmax_scaled, outlier_count


def latest_model(models: DataFrame) -> Row:
    """The model in use: saved last, then the larger id."""
    row = models.orderBy(F.col("saved_at").desc(), F.col("model_id").desc()).first()
    if row is None:
        raise ValueError("no saved model")
    return row


def _dot(weights: Sequence[float], *inputs: Column) -> Column:
    """Dot product of ``weights`` with arrays laid end to end and a final 1; null if an element is null."""
    values = F.concat(*inputs, F.array(F.lit(1.0)))
    products = F.zip_with(values, F.array(*[F.lit(float(w)) for w in weights]), lambda v, w: v * w)
    return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _halves(values: Sequence[float]) -> tuple[Sequence[float], Sequence[float]]:
    middle = len(values) // 2
    return values[:middle], values[middle:]


def score_saved_mixture(bags: DataFrame, model: Row) -> DataFrame:
    """Class scores ``p0``, ``p1`` and the ``predicted`` class of bags (bag_id, x, z).

    x is the pooled embedding and z holds the three scaled attributes.  The
    attribute expert adds the same amount to both scores, so a bag without
    attributes still gets a class, though no scores.
    """
    x, z = F.col("x"), F.col("z")
    expert0, expert1 = _halves(model["image_expert"])
    hidden0, hidden1 = _halves(model["attribute_hidden"])
    logits = bags.select("bag_id", "z", _dot(expert0, x).alias("y0"), _dot(expert1, x).alias("y1"),
                         F.tanh(_dot(model["gate_map"], x)).alias("mapped"))
    hidden = F.array(_sigmoid(_dot(hidden0, z)), _sigmoid(_dot(hidden1, z)))
    parts = logits.select("bag_id", "y0", "y1", _sigmoid(_dot(model["gate_output"], F.array("mapped"), z)).alias("gate"),
                          _sigmoid(_dot(model["attribute_output"], hidden)).alias("attribute"))
    rest = (1 - F.col("gate")) * F.col("attribute")
    return parts.select("bag_id", *[(F.col("gate") * _sigmoid(F.col(f"y{c}")) + rest).alias(f"p{c}") for c in (0, 1)],
                        (F.col("y1") > F.col("y0")).cast("int").alias("predicted"))


def score_saved_features(bags: DataFrame, names: Sequence[str], model: Row) -> DataFrame:
    """``log_odds`` of label 1 and ``predicted`` for bags with the thresholded features ``names``.

    The outlier count is added as the last feature, all are scaled by the saved
    bounds, and Gaussian naive Bayes scores them.  A bag with a null feature
    gets a null score.
    """
    counted = bags.withColumn("outliers", outlier_count(dict(zip(names, model["thresholds"]))))
    means, variances = _halves(model["means"]), _halves(model["variances"])

    def density(x: Column, label: int, i: int) -> Column:
        mean, variance = means[label][i], variances[label][i]
        return F.lit(-0.5 * math.log(2 * math.pi * variance)) - (x - mean) * (x - mean) / (2 * variance)

    prior0, prior1 = (math.log(p) if p > 0 else -math.inf for p in model["priors"])
    scaled = [minmax_scaled(name, low, high) for name, low, high in zip([*names, "outliers"], model["low"], model["high"])]
    terms = (density(x, 1, i) - density(x, 0, i) for i, x in enumerate(scaled))
    return (counted.withColumn("log_odds", sum(terms, F.lit(prior1 - prior0)))
            .withColumn("predicted", (F.col("log_odds") > 0).cast("int")))


def nearest_centres(rows: DataFrame, centres: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``image_id``, ``bag_id``, ``cluster`` and ``distance`` of each row's nearest centre; the first wins a tie.

    Every vector must have the centres' length and no missing elements.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            vectors = vectors.reshape(-1, centres.shape[1])
            squares = np.stack([((vectors - centre) ** 2).sum(axis=1) for centre in centres], axis=1)
            nearest = squares.argmin(axis=1)
            distance = np.sqrt(squares[np.arange(len(nearest)), nearest])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["image_id", "bag_id", "cluster", "distance"])

    return rows.select("image_id", "bag_id", vector).mapInArrow(
        assign, "image_id bigint, bag_id string, cluster int, distance double")
