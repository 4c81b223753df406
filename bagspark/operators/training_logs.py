"""Training-run statistics from merged metric lines.

Per-run windows are bounded by the number of epochs of a run, which does
not grow with the data; comparisons across runs work on one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.operators.ranking import running_max_before

VALIDATION_METRIC = "val_accuracy"
CURVE_METRICS = ("train_loss", "val_loss", "train_accuracy", "val_accuracy", "train_tpr", "train_tnr",
                 "val_tpr", "val_tnr", "learning_rate")


def running_best(values: DataFrame) -> DataFrame:
    """Best score so far (from 0) per run and epoch; flags epochs that reach the earlier best."""
    before = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.greatest(F.lit(0.0), F.coalesce(F.max("value").over(before), F.lit(0.0)))
    return (values.withColumn("_earlier", earlier)
            .select("run_id", "epoch", "value", F.greatest(F.col("_earlier"), F.col("value")).alias("best_so_far"),
                    (F.col("value") >= F.col("_earlier")).alias("is_best")))


def best_epoch(values: DataFrame) -> DataFrame:
    """Epoch with the largest score per run; the latest epoch wins a tie."""
    best = values.groupBy("run_id").agg(F.max(F.struct("value", "epoch")).alias("b"))
    return best.select("run_id", F.col("b.epoch").alias("best_epoch"), F.col("b.value").alias("best_value"))


def run_scores(values: DataFrame, nan_as_zero: bool = False) -> DataFrame:
    """One score per run: its largest validation value (NaN skipped, or taken as 0)."""
    v = F.nanvl(F.col("value"), F.lit(0.0)) if nan_as_zero else F.col("value")
    rows = values if nan_as_zero else values.filter(~F.isnan("value"))
    return rows.groupBy("run_id").agg(F.max(v).alias("score"))


def run_progress(runs: DataFrame, lines: DataFrame, values: DataFrame) -> DataFrame:
    """Last logged epoch (any metric), best validation score and the epoch to resume from."""
    last = lines.groupBy("run_id").agg(F.max("epoch").alias("last_epoch"))
    best = run_scores(values)
    return (runs.select("run_id", "status").join(last, "run_id", "left").join(best, "run_id", "left")
            .select("run_id", "status", F.coalesce("last_epoch", F.lit(0)).cast("int").alias("last_epoch"),
                    F.col("score").alias("best_value"),
                    (F.coalesce("last_epoch", F.lit(0)) + 1).cast("int").alias("resume_epoch")))


def learning_curves(merged: DataFrame, metrics: Sequence[str] = CURVE_METRICS) -> DataFrame:
    """One row per (run, epoch), one column per metric; null where not logged, NaN kept."""
    return (merged.filter(F.col("metric").isin(*metrics)).groupBy("run_id", "epoch")
            .pivot("metric", list(metrics)).agg(F.first("value")))


def fold_summary(runs: DataFrame, values: DataFrame) -> DataFrame:
    """Mean, population deviation, min and max of run scores per (cv_group, model)."""
    scored = runs.filter(F.col("cv_group").isNotNull()).select("run_id", "cv_group", "model").join(
        run_scores(values), "run_id")
    return scored.groupBy("cv_group", "model").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("score").alias("mean"), F.stddev_pop("score").alias("std"),
        F.min("score").alias("min"), F.max("score").alias("max"))


def rank_models(scores: DataFrame, group: str = "cv_group", model: str = "model", score: str = "score") -> DataFrame:
    """Order models in each group by their worst score, best first, ties by name."""
    per_model = scores.groupBy(group, model).agg(F.count(F.lit(1)).alias("n_runs"),
                                                 F.min(F.nanvl(F.col(score), F.lit(0.0))).alias("worst"))
    order = Window.partitionBy(group).orderBy(F.desc("worst"), F.asc(model))
    return per_model.withColumn("rank", F.row_number().over(order).cast("int"))


def late_lines(lines: DataFrame, delay_seconds: float = 3600.0) -> DataFrame:
    """Lines whose ``logged_at`` is below the watermark when they were ingested.

    The watermark at a line is the largest ``logged_at`` among lines ingested
    strictly earlier, minus ``delay_seconds``.  Lines are first reduced to one
    row per ingest time, so a burst of lines sharing one time is one row.
    """
    per_time = lines.groupBy("ingested_at").agg(F.max("logged_at").alias("_m"))
    marks = running_max_before(per_time, "ingested_at", "_m", "_seen").select("ingested_at", "_seen")
    lag = (F.unix_micros(F.col("_seen")) - F.unix_micros(F.col("logged_at"))) / 1e6 - F.lit(float(delay_seconds))
    return (lines.join(marks, "ingested_at")
            .filter(F.col("_seen").isNotNull() & (lag > 0))
            .select("run_id", "metric", "epoch", "logged_at", "ingested_at", lag.alias("lag_seconds")))
