"""Jobs that score new patients and images with saved models; nothing is fitted again."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions.annotations import DEFAULT_AS_OF
from bagspark.operators import bags as B
from bagspark.operators import encoders as EN
from bagspark.operators import features as FT
from bagspark.operators import saved_models as M
from bagspark.session import work_path
from bagspark.sources import annotations as A
from bagspark.sources import assignments as S
from bagspark.sources import images as I
from bagspark.sources.sinks import write_predictions_csv, write_snapshot
from bagspark.sources.tables import read_table

# Classes of the saved tabular model's features.
CLASSES = 15


def _test_bags(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    return A.clean_bags(read_table(spark, base, "patients"), as_of).filter(F.col("cohort") == "testset")


def _submit(scores: DataFrame, bags: DataFrame, reason: str, out: str) -> DataFrame:
    """Write the scores, the submission and a report of the bags without a score."""
    result = scores.sparkSession.read.parquet(write_snapshot(scores, f"{out}/scores"))
    write_predictions_csv(result, f"{out}/submission")
    missing = bags.select("bag_id").join(result.select(F.col("Id").alias("bag_id")), "bag_id", "left_anti")
    write_snapshot(missing.withColumn("reason", F.lit(reason)), f"{out}/unscored")
    return result


def submission_from_images(spark: SparkSession, base: str, make_encoder=EN.colour_grid_encoder, batch_size: int = 64,
                           as_of: str = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Encode the test patients' images, pool them per patient and score them with the saved mixture.

    ``make_encoder`` must give embeddings of the length for which the mixture
    was trained.
    """
    model = M.latest_model(read_table(spark, base, "saved_mixtures"))
    bags = _test_bags(spark, base, as_of)
    images = I.pixel_images(read_table(spark, base, "image_files")).filter(F.col("cohort") == "testset")
    length = len(model["gate_map"]) - 1
    pooled = B.mean_pool(EN.embed_images(images, make_encoder, batch_size), dims=length)
    attributes = F.array(F.col("gender_f").cast("double"), "count_scaled", "age_scaled")
    scores = M.score_saved_mixture(bags.join(pooled, "bag_id").select("bag_id", F.col("pooled").alias("x"), attributes.alias("z")),
                                   model)
    return _submit(scores.select(F.col("bag_id").alias("Id"), "p0", "p1", F.col("predicted").alias("Predicted")), bags,
                   "no embedded image", out_root or work_path(spark, "submission_from_images"))


def predict_with_saved_features(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                                out_root: str | None = None) -> DataFrame:
    """Score the test patients with the saved thresholds, scaling bounds and naive Bayes parameters."""
    model = M.latest_model(read_table(spark, base, "saved_feature_models"))
    bags = _test_bags(spark, base, as_of)
    assigned = read_table(spark, base, "instance_classes").filter(F.col("cohort") == "testset")
    features = FT.bag_features(bags, S.valid_assignments(assigned, CLASSES), CLASSES)
    scores = M.score_saved_features(features, FT.threshold_features(CLASSES), model).filter(F.col("log_odds").isNotNull())
    return _submit(scores.select(F.col("bag_id").alias("Id"), "log_odds", F.col("predicted").alias("Predicted")), bags,
                   "missing feature", out_root or work_path(spark, "predict_with_saved_features"))


def assign_new_instances(spark: SparkSession, base: str, cohort: str = "testset",
                         out_root: str | None = None) -> DataFrame:
    """Class of each embedded image by the nearest saved centre and the saved merging of clusters.

    The classes are also written in the layout of ``instance_classes``, under
    ``cohort``.  Images whose embedding is missing or incomplete are reported.
    """
    out = out_root or work_path(spark, "assign_new_instances")
    model = M.latest_model(read_table(spark, base, "saved_clusterings"))
    centres = np.array(model["centres"], dtype=np.float64).reshape(len(model["merged"]), -1)
    rows = read_table(spark, base, "instance_embeddings")
    usable = F.coalesce((F.size("embedding") == centres.shape[1])
                        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)), F.lit(False))
    merged = F.array(*[F.lit(int(c)) for c in model["merged"]])
    assigned = M.nearest_centres(rows.filter(usable), centres).withColumn("prediction", F.get(merged, F.col("cluster")))
    result = spark.read.parquet(write_snapshot(assigned, f"{out}/assigned"))
    write_snapshot(result.select(F.col("bag_id").alias("id"), "prediction", F.lit(cohort).alias("cohort")),
                   f"{out}/instance_classes")
    write_snapshot(rows.filter(~usable).select("image_id", "bag_id", F.lit("missing or incomplete embedding").alias("reason")),
                   f"{out}/unassigned")
    return result
