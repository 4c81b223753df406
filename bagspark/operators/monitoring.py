"""Cheap approximate monitoring figures for very large instance tables.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
percentile sketches: one pass, fixed memory per group, partial aggregation
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.operators.quantiles import approx_quantiles


def approx_bag_counts(assignments: DataFrame, folders: DataFrame, cohorts=("trainset", "testset"),
                      rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct bags per cohort; estimated distinct image folders per cohort."""
    spark = assignments.sparkSession
    rows = assignments.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.approx_count_distinct("id", rsd).alias("approx_bags"))
    dirs = folders.groupBy("cohort").agg(F.approx_count_distinct("bag_id", rsd).alias("approx_folders"))
    wanted = spark.createDataFrame([(c,) for c in cohorts], "cohort string")
    return (wanted.join(rows, "cohort", "left").join(dirs, "cohort", "left")
            .select("cohort", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("n_rows", "approx_bags", "approx_folders")]))


def approx_embedding_summary(embeddings: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per (cohort, dim): exact count and mean, sketched quartiles; NaN elements skipped."""
    long = (embeddings.filter(F.col("embedding").isNotNull())
            .select("cohort", F.posexplode("embedding").alias("dim", "value"))
            .filter(~F.isnan("value")).withColumn("value", F.col("value").cast("double")))
    moments = long.groupBy("cohort", "dim").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    q = approx_quantiles(long, ["cohort", "dim"], "value", [0.25, 0.5, 0.75], rank_error)
    wide = q.groupBy("cohort", "dim").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("q"))).alias("q3"))
    return (moments.join(wide, ["cohort", "dim"])
            .select("cohort", F.col("dim").cast("int").alias("dim"), "n", "mean", "q1", "median", "q3"))
