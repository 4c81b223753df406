"""Bag-feature models: Gaussian naive Bayes, its holdout and cross-validation, and model comparison."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import evaluation as E
from bagspark.operators import features as FT
from bagspark.operators import naive_bayes as NB
from bagspark.operators import splits as SP
from bagspark.plans.bag_features import feature_table
from bagspark.session import work_path
from bagspark.sources.sinks import write_predictions_csv, write_snapshot
from bagspark.sources.tables import sized_for_iteration


def complete(table: DataFrame, names: list[str]) -> DataFrame:
    """The bags without a null among the named features."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return table.filter(cond)


def model_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, list[str], dict]:
    """Complete labelled training bags, complete test bags, feature names and thresholds."""
    return _inputs_of(*feature_table(spark, base))


def _inputs_of(table: DataFrame, k: int, thresholds: dict) -> tuple[DataFrame, DataFrame, list[str], dict]:
    names = FT.model_features(k)
    train = complete(table.filter((F.col("cohort") == "trainset") & F.col("label").isin(0, 1)), names)
    test = complete(table.filter(F.col("cohort") == "testset"), names)
    return train, test, names, thresholds


def long_form(df: DataFrame, names: list[str], ids=("bag_id", "label")) -> DataFrame:
    """One row per bag and feature."""
    return FT.unpivot(df, list(ids), names)


def fit_gaussian_nb(spark: SparkSession, base: str) -> DataFrame:
    """Priors, means and smoothed variances per label and feature."""
    train, _, names, _ = model_inputs(spark, base)
    return NB.fit(long_form(train, names)).select("label", "feature", "prior", "mean", "variance")


def predict_gaussian_nb(spark: SparkSession, base: str) -> DataFrame:
    """Log odds and class of every complete test bag; incomplete ones are reported aside."""
    table, k, thresholds = feature_table(spark, base)
    train, test, names, _ = _inputs_of(table, k, thresholds)
    model = NB.fit(long_form(train, names))
    incomplete = table.filter(F.col("cohort") == "testset").join(test.select("bag_id"), "bag_id", "left_anti")
    write_snapshot(incomplete.select("bag_id", F.lit("null feature").alias("reason")),
                   f"{work_path(spark, 'predict_gaussian_nb')}/unscored")
    return NB.predictions(NB.log_odds(long_form(test, names, ("bag_id",)), model)).select(
        "bag_id", "log_odds", "predicted")


def tabular_model_holdout(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Hold out a stratified fifth, fit on the rest, report both balanced accuracies,
    predict the test bags and write the submission with the model and thresholds."""
    out = work_path(spark, "tabular_model_holdout")
    train, test, names, thresholds = model_inputs(spark, base)
    train = train.persist()
    split = SP.stratified_split(train.select("bag_id", "label"), 0.2, seed)
    rows = train.join(split.select("bag_id", "split"), "bag_id")
    fit_part = rows.filter(F.col("split") == "train")
    model = NB.fit(long_form(fit_part, names)).persist()
    scored = NB.predictions(NB.log_odds(long_form(rows, names, ("bag_id", "split")), model, by=()).join(
        rows.select("bag_id", "split", "label"), "bag_id"))
    report = E.balanced_accuracy_of(scored, ["split"]).select("split", "n", "balanced_accuracy")
    write_snapshot(report, f"{out}/report")
    write_snapshot(model, f"{out}/model")
    FT.save_parameters(spark, f"{out}/thresholds", "outlier_thresholds", thresholds)
    preds = NB.predictions(NB.log_odds(long_form(test, names, ("bag_id",)), model)).select(
        F.col("bag_id").alias("Id"), F.col("predicted").alias("Predicted"))
    path = write_snapshot(preds, f"{out}/predictions")
    result = spark.read.parquet(path)
    write_predictions_csv(result, f"{out}/submission", single_file=True)   # one row per test bag
    train.unpersist()
    model.unpersist()
    return result


def cross_validate_gnb(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Train and validation balanced accuracy of naive Bayes on each of k stratified folds.

    All k models are fitted in one aggregate: each row is replicated into the
    k - 1 models it trains, then every row is scored by every model.
    """
    train, _, names, _ = model_inputs(spark, base)
    folds = SP.stratified_folds(train.select("bag_id", "label"), k, seed)
    # One row per bag: cached once, as every model and every score reads it.
    with_folds = train.join(folds.select("bag_id", "fold"), "bag_id").persist()
    long = long_form(with_folds, names, ("bag_id", "label", "fold"))
    replicated = long.withColumn("model", F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)),
                                                             lambda m: m != F.col("fold"))))
    models = NB.fit(replicated, by=["model"]).persist()
    every = long.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    scores = NB.predictions(NB.log_odds(every, models, by=["model"]))
    labels = with_folds.select("bag_id", "label", "fold")
    parts = (scores.join(labels, "bag_id")
             .withColumn("part", F.when(F.col("model") == F.col("fold"), "val").otherwise("train")))
    ba = E.balanced_accuracy_of(parts, ["model", "part"])
    wide = ba.groupBy(F.col("model").cast("int").alias("fold")).agg(
        F.max(F.when(F.col("part") == "train", F.col("n"))).alias("n_train"),
        F.max(F.when(F.col("part") == "val", F.col("n"))).alias("n_val"),
        F.max(F.when(F.col("part") == "train", F.col("balanced_accuracy"))).alias("train_ba"),
        F.max(F.when(F.col("part") == "val", F.col("balanced_accuracy"))).alias("val_ba"))
    result = wide.select("fold", "n_train", "n_val", "train_ba", "val_ba")
    rows = result.collect()
    models.unpersist()
    with_folds.unpersist()
    return spark.createDataFrame(rows, result.schema)


def _estimators(seed: int):
    from pyspark.ml.classification import (DecisionTreeClassifier, FMClassifier, GBTClassifier, LinearSVC,
                                           LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes,
                                           RandomForestClassifier)
    return {
        "logistic_regression": lambda n: LogisticRegression(maxIter=100),
        "linear_svc": lambda n: LinearSVC(maxIter=100),
        "decision_tree": lambda n: DecisionTreeClassifier(seed=seed),
        "random_forest": lambda n: RandomForestClassifier(numTrees=20, seed=seed),
        "gradient_boosted_trees": lambda n: GBTClassifier(maxIter=10, seed=seed),
        "gaussian_naive_bayes": lambda n: NaiveBayes(modelType="gaussian"),
        "multilayer_perceptron": lambda n: MultilayerPerceptronClassifier(layers=[n, 16, 2], seed=seed, maxIter=100),
        "factorization_machine": lambda n: FMClassifier(seed=seed, maxIter=50),
    }


def compare_models(spark: SparkSession, base: str, k: int = 5, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Cross-validate each available MLlib classifier on the bag features and rank them by worst fold.

    Each fold refits the min-max scaler on its own training part.  A model
    that fails on a fold is kept as an unranked row with its error.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import MinMaxScaler, VectorAssembler

    train, _, names, _ = model_inputs(spark, base)
    folds = SP.stratified_folds(train.select("bag_id", "label"), k, seed)
    cached = (train.join(folds.select("bag_id", "fold"), "bag_id")
              .select("bag_id", "fold", F.col("label").cast("double").alias("label"),
                      *[F.col(n).cast("double").alias(n) for n in names])).persist()
    # One row per bag: few partitions, so each optimizer step schedules few tasks.
    data = sized_for_iteration(cached)
    estimators = _estimators(seed)

    def run(job):
        name, fold = job
        try:
            pipe = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="raw"),
                                    MinMaxScaler(inputCol="raw", outputCol="features"),
                                    estimators[name](len(names))])
            model = pipe.fit(data.filter(F.col("fold") != fold))
            pred = model.transform(data.filter(F.col("fold") == fold)).select(
                "label", F.col("prediction").cast("int").alias("predicted"))
            row = E.balanced_accuracy_of(pred, []).first()
            return name, fold, row["balanced_accuracy"], None
        except Exception as exc:  # a failing estimator is reported, not fatal
            return name, fold, None, f"{type(exc).__name__}: {str(exc)[:200]}"

    jobs = [(n, f) for n in estimators for f in range(k)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, jobs))
    cached.unpersist()
    scores = spark.createDataFrame(results, "model string, fold int, val_ba double, error string")
    per_model = scores.groupBy("model").agg(
        F.count("val_ba").alias("n_folds"), F.avg("val_ba").alias("mean_val_ba"),
        F.min(F.nanvl("val_ba", F.lit(0.0))).alias("worst_val_ba"), F.first("error", ignorenulls=True).alias("error"))
    ok = per_model.filter(F.col("error").isNull())
    from pyspark.sql import Window
    ranked = ok.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("worst_val_ba"), F.asc("model"))).cast("int"))
    failed = per_model.filter(F.col("error").isNotNull()).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(failed).select("model", "n_folds", "mean_val_ba", "worst_val_ba", "rank", "error")
