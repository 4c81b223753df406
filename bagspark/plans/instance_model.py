"""The per-image baseline: a weighted logistic model on fused image features, voted per bag.

Every image of a labelled training bag inherits its bag's label and trains
MLlib's ``LogisticRegression`` (distributed gradient aggregation, positives
weighted twice).  A bag-level stratified fifth is held out first to measure
the model; the final model is then fitted on all training images.  Test
images are scored on the executors and reduced to one majority vote per bag,
a tie giving 0.  Missing feature elements of test images are replaced by the
training mean of their position, so every usable image votes.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions.annotations import DEFAULT_AS_OF
from bagspark.functions.arrays import fuse
from bagspark.operators import evaluation as E
from bagspark.operators import splits as SP
from bagspark.session import work_path
from bagspark.sources import annotations as A
from bagspark.sources.run_store import RunStore, now_utc
from bagspark.sources.sinks import write_snapshot
from bagspark.sources.tables import read_table

ATTRIBUTES = ("gender_f", "count_scaled", "age_scaled")


def fused_instances(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """image_id, bag_id, cohort, label, features (embedding then scaled attributes), complete flag."""
    emb = read_table(spark, base, "instance_embeddings").filter(F.col("embedding").isNotNull())
    bags = A.clean_bags(read_table(spark, base, "patients"), as_of)
    features = fuse("embedding", *ATTRIBUTES)
    return (emb.join(bags, "bag_id")
            .select("image_id", "bag_id", "cohort", "label", features.alias("features"))
            .withColumn("complete", F.forall("features", lambda e: e.isNotNull() & ~F.isnan(e))))


def _training(fused: DataFrame, ratio: float) -> DataFrame:
    return (fused.filter((F.col("cohort") == "trainset") & F.col("label").isin(0, 1) & F.col("complete"))
            .withColumn("w", F.when(F.col("label") == 1, F.lit(ratio)).otherwise(F.lit(1.0)))
            .withColumn("y", F.col("label").cast("double")))


def _estimator(max_iter: int, reg: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="vec", labelCol="y", weightCol="w", maxIter=max_iter, regParam=reg,
                              standardization=True, family="binomial")


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector("features"))


def _impute(df: DataFrame, means: list[float]) -> DataFrame:
    ref = F.array(*[F.lit(float(m)) for m in means])
    filled = F.transform("features", lambda e, i: F.coalesce(F.nanvl(e, F.lit(None).cast("double")),
                                                             F.element_at(ref, i + 1)))
    return df.withColumn("features", filled)


def bag_votes(predictions: DataFrame) -> DataFrame:
    """Per bag: usable images, positive predictions and the vote (a tie gives 0)."""
    counts = predictions.groupBy("bag_id").agg(F.count(F.lit(1)).alias("n_images"),
                                               F.count_if(F.col("prediction") == 1.0).alias("n_positive"))
    return counts.withColumn("predicted", (2 * F.col("n_positive") > F.col("n_images")).cast("int"))


def votes_of_fitted(fused: DataFrame, bags: DataFrame, ratio: float = 2.0, max_iter: int = 100, reg: float = 1e-3) -> DataFrame:
    """Fit on the images of ``bags`` and vote on every bag of ``fused``."""
    train = _vectors(_training(fused.join(bags, "bag_id", "left_semi"), ratio)).persist()
    try:
        model = _estimator(max_iter, reg).fit(train)
        means = _means(train)
    finally:
        train.unpersist()
    return bag_votes(model.transform(_vectors(_impute(fused, means))))


def _means(train: DataFrame) -> list[float]:
    """Mean of each feature over complete rows: one vector aggregate, however many features."""
    return train.select(Summarizer.mean(F.col("vec")).alias("m")).first()["m"].toArray().tolist()


def fit_instance_classifier(spark: SparkSession, base: str, ratio: float = 2.0, max_iter: int = 100,
                            reg: float = 1e-3, seed: int = 42, run_root: str | None = None) -> DataFrame:
    """Fit on fused features of training images, log and save the run, and vote per test bag."""
    run_root = run_root or work_path(spark, "fit_instance_classifier")
    run_id = f"instance-lr-{hashlib.md5(run_root.encode()).hexdigest()[:10]}"
    store = RunStore(spark, run_root)
    fused = fused_instances(spark, base)
    # Both fits and the imputation means read the training rows: build them once.
    train = cached = _vectors(_training(fused, ratio)).persist()

    split = SP.stratified_split(A.training_bags(A.clean_bags(read_table(spark, base, "patients")))
                                .select("bag_id", "label"), 0.2, seed).persist()
    routed = train.join(split.select("bag_id", "split"), "bag_id")
    # The holdout model and the final model are independent: fit them as
    # concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        holdout_fit = pool.submit(_estimator(max_iter, reg).fit, routed.filter(F.col("split") == "train"))
        final_fit = pool.submit(_estimator(max_iter, reg).fit, train)
        holdout_model, model = holdout_fit.result(), final_fit.result()
    held = holdout_model.transform(routed.filter(F.col("split") == "validation"))
    votes = bag_votes(held).join(split.select("bag_id", "label"), "bag_id")
    holdout = E.balanced_accuracy_of(votes, [], predicted="predicted").first()
    stamp = now_utc().isoformat()
    lines = [{"run_id": run_id, "metric": "train_loss", "epoch": i, "value": float(v), "logged_at": stamp}
             for i, v in enumerate(model.summary.objectiveHistory)]
    last = len(lines) - 1
    lines.append({"run_id": run_id, "metric": "holdout_bag_balanced_accuracy", "epoch": max(last, 0),
                  "value": None if holdout is None else holdout["balanced_accuracy"], "logged_at": stamp})
    store.save_round(max(last, 0), "{}", lines)
    model.write().save(f"{run_root}/model/{run_id}")
    store.finish([(run_id, "instance_logistic_regression", now_utc(), "finished", None, None,
                   [{"name": "ratio", "value": str(ratio)}, {"name": "max_iter", "value": str(max_iter)},
                    {"name": "reg", "value": str(reg)}, {"name": "seed", "value": str(seed)}])])

    test = _vectors(_impute(fused.filter(F.col("cohort") == "testset"), _means(train)))
    result = bag_votes(model.transform(test)).select("bag_id", "n_images", "predicted")
    path = write_snapshot(result, f"{run_root}/predictions")
    cached.unpersist()
    split.unpersist()
    return spark.read.parquet(path)


def load_instance_classifier(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)
