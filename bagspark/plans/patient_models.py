"""Further classifiers of patients on the bag features, each fitted and applied on Spark."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions.hashing import HASH_BITS, seeded_hash
from bagspark.operators import boosting, discriminants, features, naive_bayes, neighbours, propagation, splits
from bagspark.plans.bag_features import feature_table
from bagspark.plans.tabular_models import complete, long_form, model_inputs
from bagspark.session import work_path
from bagspark.sources.sinks import write_predictions_csv, write_snapshot

#: Chance of at most 0, 1, 2, ... draws when the mean is one.
POISSON = list(itertools.accumulate(math.exp(-1) / math.factorial(n) for n in range(12)))


def _scaled_inputs(spark: SparkSession, base: str, job: str) -> tuple[DataFrame, DataFrame, str]:
    """Labelled training bags and test bags with all features scaled to the training range, and the job's folder.

    Test bags that miss a feature are reported there under ``unscored``.
    """
    table, k, _ = feature_table(spark, base)
    names, out = features.model_features(k), work_path(spark, job)
    bounds = features.fit_minmax(table.filter(F.col("cohort") == "trainset"), names)
    whole = complete(table, names).select("bag_id", "cohort", "label", F.array(*[features.minmax_scaled(f, *bounds[f]) for f in names]).alias("scaled"))
    rows = spark.read.parquet(write_snapshot(whole, f"{out}/inputs"))
    test = rows.filter(F.col("cohort") == "testset")
    missing = table.filter(F.col("cohort") == "testset").join(test, "bag_id", "left_anti")
    write_snapshot(missing.select("bag_id", F.lit("null feature").alias("reason")), f"{out}/unscored")
    return rows.filter((F.col("cohort") == "trainset") & F.col("label").isin(0, 1)), test, out


def predict_discriminant_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Log odds and class of every complete test bag by linear and by quadratic discriminant analysis; the model is saved."""
    train, test, out = _scaled_inputs(spark, base, "discriminant_analysis")
    models = discriminants.fit(train)
    if models is None:
        none = F.lit(None)
        return test.select("bag_id", none.cast("double").alias("linear_log_odds"), none.cast("double").alias("quadratic_log_odds"),
                           none.cast("int").alias("linear_predicted"), none.cast("int").alias("quadratic_predicted")).limit(0)
    saved = [(name, y, g.prior, g.mean.tolist(), g.covariance.ravel().tolist()) for name, model in models.items() for y, g in model.items()]
    write_snapshot(spark.createDataFrame(saved, "model string, label int, prior double, mean array<double>, covariance array<double>"), f"{out}/model")
    scored = test.select("bag_id", *[discriminants.log_odds(model).alias(f"{name}_log_odds") for name, model in models.items()])
    return scored.select("*", *[(F.col(f"{name}_log_odds") > 0).cast("int").alias(f"{name}_predicted") for name in models])


def predict_nearest_patients(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` training bags most similar to each complete test bag, and their majority label."""
    train, test, _ = _scaled_inputs(spark, base, "nearest_patients")
    found = neighbours.nearest(test, train, k).join(train.select(F.col("bag_id").alias("neighbour"), "label"), "neighbour")
    listed = found.groupBy("bag_id").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour", "distance"))).alias("near"), F.sum("label").cast("int").alias("n_positive"))
    return listed.select("bag_id", F.col("near.neighbour").alias("nearest"), F.col("near.distance").alias("distances"), "n_positive",
                         (2 * F.col("n_positive") > F.size("near")).cast("int").alias("predicted"))


def propagate_labels(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Share of label 1 that reaches each complete test bag along a graph of ``k`` most similar bags."""
    train, test, _ = _scaled_inputs(spark, base, "label_propagation")
    rows = train.unionByName(test)
    spread = propagation.propagate(neighbours.nearest(rows, rows, k), train.select("bag_id", F.col("label").alias("p1")))
    return test.select("bag_id").join(spread, "bag_id", "left").select("bag_id", "p1", (F.col("p1") > 0.5).cast("int").alias("predicted"))


def fit_boosted_stumps(spark: SparkSession, base: str, rounds: int = 50) -> DataFrame:
    """One row per round of AdaBoost on the unscaled features; test bags are predicted and written as a submission."""
    train, test, names, _ = model_inputs(spark, base)
    stumps = boosting.fit(train, names, rounds)
    predictions = test.select(F.col("bag_id").alias("Id"), boosting.vote(stumps).alias("Predicted"))
    write_predictions_csv(predictions, f"{work_path(spark, 'boosted_stumps')}/submission", single_file=True)  # one row per test bag
    rows = [(n, s.feature, s.threshold, s.below, s.above, s.error, s.weight) for n, s in enumerate(stumps, 1)]
    return spark.createDataFrame(rows, "round int, feature string, threshold double, label_below int, label_above int, error double, stump_weight double")


def _resample(train: DataFrame, attempts: list[int], seed: int) -> DataFrame:
    """How often each training bag enters each model: ``bag_id``, ``label``, ``model``, ``copies``, from a seeded hash alone."""
    models = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(a).alias("attempt")) for m, a in enumerate(attempts)]))
    drawn = train.select("bag_id", "label", models.alias("m")).select("bag_id", "label", "m.model", "m.attempt")
    share = seeded_hash(seed, "bagging", "model", "attempt", "bag_id") / F.lit(float(1 << HASH_BITS))
    return drawn.select("bag_id", "label", "model", sum((share >= p).cast("int") for p in POISSON).alias("copies"))


def bagged_predictions(spark: SparkSession, base: str, n_models: int = 50, seed: int = 42) -> DataFrame:
    """Votes of naive Bayes models fitted on resamples; a training bag is judged by the models it did not enter."""
    train, test, names, _ = model_inputs(spark, base)
    attempts = [0] * n_models
    labels = {r[0] for r in train.select("label").distinct().collect()}
    while labels == {0, 1}:
        drawn = _resample(train, attempts, seed)
        good = {r["model"] for r in drawn.where("copies > 0").groupBy("model").agg(F.count_distinct("label").alias("n")).where("n = 2").collect()}
        if len(good) == n_models:
            break
        attempts = [a + (m not in good) for m, a in enumerate(attempts)]
    drawn = spark.read.parquet(write_snapshot(_resample(train, attempts, seed), f"{work_path(spark, 'bagged_predictions')}/resamples"))
    rows = long_form(train, names)
    entered = drawn.where("copies > 0").select("bag_id", "model", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
    models = naive_bayes.fit(rows.join(entered, "bag_id"), by=["model"])
    asked = long_form(train, names, ("bag_id",)).join(drawn.where("copies = 0").select("bag_id", "model"), "bag_id").unionByName(
        long_form(test, names, ("bag_id",)).withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(n_models - 1)))))
    votes = naive_bayes.predictions(naive_bayes.log_odds(asked, models, by=["model"])).groupBy("bag_id").agg(
        F.count("*").cast("int").alias("n_votes"), F.sum("predicted").cast("int").alias("n_positive"))
    bags = train.select("bag_id", "cohort", "label").unionByName(test.select("bag_id", "cohort", "label"))
    counts = bags.join(votes, "bag_id", "left").fillna(0, ["n_votes", "n_positive"])
    return counts.withColumn("predicted", F.when(F.col("n_votes") > 0, (2 * F.col("n_positive") > F.col("n_votes")).cast("int")))


def calibrate_predictions(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Naive Bayes scores of all complete bags as probabilities, by isotonic regression on out-of-fold scores; the steps are saved."""
    from pyspark.ml.regression import IsotonicRegression

    train, test, names, _ = model_inputs(spark, base)
    folds = splits.stratified_folds(train.select("bag_id", "label"), k, seed).select("bag_id", "fold")
    rows = long_form(train, names).join(folds, "bag_id")
    # Model f leaves fold f out; model k is fitted on all and scores the test bags.
    entered = rows.withColumn("model", F.explode(F.filter(F.sequence(F.lit(0), F.lit(k)), lambda m: m != F.col("fold"))))
    models = naive_bayes.fit(entered, by=["model"])
    asked = rows.select("bag_id", F.col("fold").alias("model"), "feature", "value").unionByName(long_form(test, names, ("bag_id",)).withColumn("model", F.lit(k)))
    bags = train.select("bag_id", "cohort", "label").unionByName(test.select("bag_id", "cohort", "label"))
    out = work_path(spark, "calibration")
    scored = bags.join(folds, "bag_id", "left").join(naive_bayes.log_odds(asked, models, by=["model"]).drop("model"), "bag_id")
    scored = spark.read.parquet(write_snapshot(scored, f"{out}/scores"))
    own = scored.filter(F.col("cohort") == "trainset").select("log_odds", F.col("label").cast("double").alias("label"))
    if own.isEmpty():
        return scored.select("bag_id", "cohort", "label", "fold", "log_odds", F.lit(None).cast("double").alias("probability"))
    model = IsotonicRegression(featuresCol="log_odds", predictionCol="probability").fit(own)
    model.write().save(f"{out}/model")
    return model.transform(scored).select("bag_id", "cohort", "label", "fold", "log_odds", "probability")
