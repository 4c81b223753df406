"""The bag feature table: attributes, class mix, entropy, variety and outliers.

Fitted statistics (percentile thresholds, min-max bounds) are one number per
feature, so they are collected to the driver -- a size bounded by the number
of features -- saved, and applied as literals in a projection, which needs no
join and no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.operators.bags import class_counts, entropy, proportions, variety
from bagspark.operators.quantiles import approx_quantiles, exact_quantiles

ATTRIBUTES = ("gender_f", "lymph_count", "age")


def profile_features(k: int) -> list[str]:
    """The K proportions and the two class-mix summaries, in table order."""
    return [f"p_{c}" for c in range(k)] + ["entropy", "variety"]


def threshold_features(k: int) -> list[str]:
    """Features that get a percentile threshold: attributes and profile."""
    return list(ATTRIBUTES) + profile_features(k)


def model_features(k: int) -> list[str]:
    """All model inputs: the thresholded features plus the outlier count."""
    return threshold_features(k) + ["outliers"]


def bag_features(bags: DataFrame, valid: DataFrame, k: int) -> DataFrame:
    """Clean bags with their class profile, matched on (bag_id, cohort).

    Bags without valid class rows keep null profile features.
    """
    counts = class_counts(valid, k)
    profile = counts.select("cohort", "bag_id", *proportions(k), entropy(k).alias("entropy"),
                            variety(k).alias("variety"))
    return (bags.select("bag_id", "cohort", "label", *ATTRIBUTES)
            .join(profile, ["bag_id", "cohort"], "left"))


def unpivot(df: DataFrame, ids: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Long form (ids..., feature, value) with values as doubles; nulls kept."""
    cast = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features])
    return cast.unpivot(list(ids), list(features), "feature", "value")


def fit_thresholds(train: DataFrame, features: Sequence[str], q: float = 0.9) -> DataFrame:
    """Interpolated ``q`` percentile of every feature over non-null training values."""
    long = unpivot(train, [], features)
    return (exact_quantiles(long, ["feature"], "value", [q])
            .select("feature", F.col("q").alias("threshold"), "n"))


def fit_thresholds_approx(train: DataFrame, features: Sequence[str], q: float = 0.9,
                          rank_error: float = 0.01) -> DataFrame:
    """A value of each feature whose rank is within ``rank_error * n`` of ``q * n``."""
    long = unpivot(train, [], features)
    return (approx_quantiles(long, ["feature"], "value", [q], rank_error)
            .select("feature", F.col("q").alias("threshold"), "n"))


def collect_thresholds(thresholds: DataFrame) -> dict[str, float | None]:
    return {r["feature"]: r["threshold"] for r in thresholds.collect()}


def outlier_count(thresholds: Mapping[str, float | None]) -> Column:
    """Number of non-null features strictly above their threshold."""
    terms = [F.coalesce((F.col(f) > F.lit(t)).cast("int"), F.lit(0))
             for f, t in thresholds.items() if t is not None]
    return sum(terms, F.lit(0)).cast("int") if terms else F.lit(0)


def non_null_count(features: Sequence[str]) -> Column:
    return sum((F.col(f).isNotNull().cast("int") for f in features), F.lit(0)).cast("int")


def fit_minmax(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Training minimum and maximum of every feature (one aggregate, 2 numbers per feature)."""
    row = train.agg(*[F.min(F.col(f).cast("double")).alias(f"lo_{f}") for f in features],
                    *[F.max(F.col(f).cast("double")).alias(f"hi_{f}") for f in features]).first()
    return {f: (row[f"lo_{f}"], row[f"hi_{f}"]) for f in features}


def minmax_scaled(feature: str, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo), 0 when the training range is empty; not clipped."""
    x = F.col(feature).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def save_parameters(spark, path: str, kind: str, values: Mapping) -> str:
    """Store fitted parameters as a one-row JSON table next to the outputs."""
    payload = json.dumps({"kind": kind, "values": values}, sort_keys=True)
    spark.createDataFrame([(kind, payload)], "kind string, parameters string").write.mode(
        "errorifexists").json(path)
    return path


def load_parameters(spark, path: str) -> dict:
    row = spark.read.json(path).first()
    return json.loads(row["parameters"])["values"]
