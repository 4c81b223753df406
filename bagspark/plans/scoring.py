"""Jobs over the per-image logits of scoring runs: predictions, votes and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import evaluation as E
from bagspark.session import work_path
from bagspark.sources import annotations as A
from bagspark.sources import logits as L
from bagspark.sources.sinks import write_predictions_csv, write_snapshot
from bagspark.sources.tables import read_table


def _logits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "instance_logits")


def _train_labels(spark: SparkSession, base: str) -> DataFrame:
    bags = A.clean_bags(read_table(spark, base, "patients"))
    return A.training_bags(bags).select("bag_id", "label")


def _counts(spark: SparkSession, base: str) -> DataFrame:
    return E.confusion_counts(E.bag_score_summary(_logits(spark, base)), _train_labels(spark, base))


def instance_argmax(spark: SparkSession, base: str) -> DataFrame:
    """Hard prediction of every current image score: 1 only when s1 > s0."""
    return L.instance_predictions(_logits(spark, base))


def compact_instance_logits(spark: SparkSession, base: str, table_root: str | None = None,
                            delivery: str | None = None) -> DataFrame:
    """Merge the appended score rows into a compacted table, one row per run and image.

    ``table_root`` names a table to merge into, by default a new one; a named
    ``delivery`` is merged once.
    """
    return L.compact_into(_logits(spark, base), table_root or work_path(spark, "compact_instance_logits"), delivery)


def majority_vote(spark: SparkSession, base: str) -> DataFrame:
    """Per run and bag, the majority of hard instance predictions (ties give 0)."""
    return E.majority_vote(E.bag_score_summary(_logits(spark, base)))


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """tp, fp, tn, fn per run, per image and per patient vote, on labelled training bags."""
    return _counts(spark, base)


def class_rates(spark: SparkSession, base: str) -> DataFrame:
    """True positive and true negative rates per run and level."""
    return E.rates(_counts(spark, base)).select("run_id", "level", "tpr", "tnr")


def balanced_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the class rates present, per run and level."""
    r = E.rates(_counts(spark, base))
    return r.select("run_id", "level", E.balanced_accuracy_expr(F.col("tpr"), F.col("tnr"))
                    .alias("balanced_accuracy"))


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of correct predictions per run and level."""
    return E.accuracy(_counts(spark, base))


def weighted_cross_entropy(spark: SparkSession, base: str, ratio: float = 2.0) -> DataFrame:
    """Class-weighted mean cross-entropy of each run's image logits."""
    return E.weighted_cross_entropy(E.bag_score_summary(_logits(spark, base)), _train_labels(spark, base),
                                    ratio)


def predict_bags_by_vote(spark: SparkSession, base: str) -> DataFrame:
    """One prediction per run and test patient, written as one submission CSV per run.

    Test bags that a run did not score are written to a side table rather
    than guessed.
    """
    out = work_path(spark, "predict_bags_by_vote")
    logits = _logits(spark, base)
    bags = A.clean_bags(read_table(spark, base, "patients"))
    test_bags = bags.filter(F.col("cohort") == "testset").select("bag_id")
    votes = E.majority_vote(E.bag_score_summary(logits)).join(test_bags, "bag_id", "left_semi")
    path = write_snapshot(votes.select("run_id", F.col("bag_id").alias("Id"), F.col("vote").alias("Predicted")),
                          f"{out}/predictions")
    result = spark.read.parquet(path)
    write_predictions_csv(result, f"{out}/submission", per="run_id")
    runs = [r[0] for r in logits.select("run_id").distinct().collect()]
    write_snapshot(E.unscored_bags(result.withColumnRenamed("Id", "bag_id"), test_bags, runs),
                   f"{out}/unscored")
    return result


def unscored_bags(spark: SparkSession, base: str) -> DataFrame:
    """Per scoring run, the clean test patients that none of its score rows belongs to."""
    scored = _logits(spark, base).select("run_id", "bag_id").distinct()
    bags = A.clean_bags(read_table(spark, base, "patients"))
    runs = [r[0] for r in scored.select("run_id").distinct().collect()]
    return E.unscored_bags(scored, bags.filter(F.col("cohort") == "testset").select("bag_id"), runs).select("run_id", "bag_id")
