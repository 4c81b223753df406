"""Per-image class assignments: the class count and the rows that can be used.

The number of classes K is fixed from training rows only; test rows with a
class id of K or more cannot be profiled and are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.sources.sinks import write_snapshot


def training_class_count(assignments: DataFrame) -> int:
    """K = largest training class id + 1 (a single scalar, fixed before profiling)."""
    row = (assignments.filter(F.col("cohort") == "trainset")
           .agg(F.max("prediction").alias("m")).collect()[0])
    if row["m"] is None:
        raise ValueError("no training class assignments")
    return int(row["m"]) + 1


def class_count_summary(assignments: DataFrame) -> DataFrame:
    """One row: K, rows whose class is outside 0..K-1, rows without a class.

    Rows are first counted per (cohort, class id); that table is bounded by
    the number of distinct class ids, so the rest runs on a handful of rows.
    """
    per_class = assignments.groupBy("cohort", "prediction").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    p = F.col("prediction")
    with_k = per_class.withColumn(
        "k", (F.max(F.when(F.col("cohort") == "trainset", p)).over(whole) + 1).cast("int"))
    return with_k.agg(
        F.first("k").alias("k"),
        F.coalesce(F.sum(F.when(p.isNotNull() & ((p < 0) | (p >= F.col("k"))), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("n_out_of_range"),
        F.coalesce(F.sum(F.when(p.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"))


def assignment_reason(k: int) -> F.Column:
    p = F.col("prediction")
    return (F.when(p.isNull(), F.lit("missing class"))
            .when((p < 0) | (p >= k), F.lit("class out of range")))


def valid_assignments(assignments: DataFrame, k: int) -> DataFrame:
    """Rows with a class in 0..K-1 as ``(bag_id, cohort, class_id)``; repeats are distinct images."""
    p = F.col("prediction")
    return (assignments.filter(p.isNotNull() & (p >= 0) & (p < k))
            .select(F.col("id").alias("bag_id"), "cohort", p.alias("class_id")))


def read_class_assignments(assignments: DataFrame, k: int | None = None,
                           quarantine_root: str | None = None) -> DataFrame:
    """Valid rows with ``k`` on each; invalid rows go to the quarantine with a reason."""
    k = training_class_count(assignments) if k is None else k
    if quarantine_root:
        write_snapshot(assignments.withColumn("reason", assignment_reason(k))
                       .filter(F.col("reason").isNotNull()), quarantine_root)
    return valid_assignments(assignments, k).withColumn("k", F.lit(k).cast("int"))
