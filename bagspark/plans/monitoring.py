"""Approximate monitoring jobs for very large instance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions.paths import bag_from_path, cohort_from_path
from bagspark.operators import monitoring as MO
from bagspark.sources.tables import read_table


def approx_bag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and sketched distinct bags per cohort, and sketched distinct image folders."""
    assignments = read_table(spark, base, "instance_classes")
    folders = read_table(spark, base, "image_files").select(
        cohort_from_path("path").alias("cohort"), bag_from_path("path").alias("bag_id"))
    return MO.approx_bag_counts(assignments, folders)


def approx_embedding_summary(spark: SparkSession, base: str) -> DataFrame:
    """Exact count and mean, sketched quartiles of every embedding dimension per cohort."""
    emb = read_table(spark, base, "instance_embeddings").select("image_id", "embedding")
    cohorts = read_table(spark, base, "image_files").select("image_id", cohort_from_path("path").alias("cohort"))
    return MO.approx_embedding_summary(emb.join(cohorts, "image_id").filter(F.col("cohort").isNotNull()))
