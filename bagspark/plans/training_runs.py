"""Jobs over training runs and their metric logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import training_logs as T
from bagspark.session import work_path
from bagspark.sources import metrics as M
from bagspark.sources import runs as R
from bagspark.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_metrics")


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "training_runs")


def _val(spark: SparkSession, base: str, skip_nan: bool = True) -> DataFrame:
    return M.metric_values(_lines(spark, base), T.VALIDATION_METRIC, skip_nan=skip_nan)


def ingest_run_metrics(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Upsert metric lines into the store at ``table_root`` (by default a new one); one current value per key."""
    return M.ingest_run_metrics(_lines(spark, base), table_root or work_path(spark, "run_metrics_store"))


def register_runs(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Upsert training runs, with typed settings, into the registry at ``table_root`` (by default a new one)."""
    return R.upsert_runs(_runs(spark, base), table_root or work_path(spark, "run_registry"))


def running_best(spark: SparkSession, base: str) -> DataFrame:
    """Best validation score so far at each epoch, flagging epochs a checkpoint would save."""
    return T.running_best(_val(spark, base))


def best_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Each run's best validation epoch, the latest winning ties."""
    return T.best_epoch(_val(spark, base))


def run_progress(spark: SparkSession, base: str) -> DataFrame:
    """Last epoch, best validation score and resume epoch of every run."""
    return T.run_progress(_runs(spark, base), _lines(spark, base), _val(spark, base))


def learning_curves(spark: SparkSession, base: str) -> DataFrame:
    """All metrics of every run aligned by epoch."""
    return T.learning_curves(M.merge_metric_lines(_lines(spark, base)))


def fold_summary(spark: SparkSession, base: str) -> DataFrame:
    """Spread of best validation scores over the folds of each cross-validation group."""
    return T.fold_summary(_runs(spark, base), _val(spark, base))


def rank_models(spark: SparkSession, base: str) -> DataFrame:
    """Models of each cross-validation group ranked by their worst fold."""
    runs = _runs(spark, base).filter(F.col("cv_group").isNotNull()).select("run_id", "cv_group", "model")
    scores = runs.join(T.run_scores(_val(spark, base, skip_nan=False), nan_as_zero=True), "run_id")
    return T.rank_models(scores).select("cv_group", "model", "n_runs", "worst", "rank")


def late_metric_lines(spark: SparkSession, base: str, delay_seconds: float = 3600.0) -> DataFrame:
    """Lines a stream with this watermark delay would have dropped as late."""
    return T.late_lines(_lines(spark, base), delay_seconds)
