"""Training-log metric lines: merging re-logged epochs and idempotent ingest.

A run resumed after a stop logs a span of epochs again, with new values and
a later ``logged_at``; the later line is the current one.  Lines are merged
per (run, metric, epoch) with one hash aggregate.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.sources.sinks import exists

LINE_COLUMNS = ("run_id", "metric", "epoch", "value", "logged_at", "ingested_at")
KEY = ("run_id", "metric", "epoch")


def merge_metric_lines(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per (run, metric, epoch): value of the latest line, ties to the larger value.

    Spark orders NaN above every number, so a NaN line wins a tie; its value
    stays NaN.  ``n_lines`` counts input lines, repeats included.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return (lines.groupBy(*KEY)
            .agg(F.max(F.struct("logged_at", "value")).alias("m"), n.cast("bigint").alias("n_lines"))
            .select(*KEY, F.col("m.value").alias("value"), F.col("m.logged_at").alias("logged_at"),
                    "n_lines"))


def metric_values(lines: DataFrame, metric: str | None = None, skip_nan: bool = False) -> DataFrame:
    """Merged values, optionally of one metric and without NaN."""
    merged = merge_metric_lines(lines if metric is None else lines.filter(F.col("metric") == metric))
    return merged.filter(~F.isnan("value")) if skip_nan else merged


STORED = ("run_id string, version bigint, metric string, epoch int, value double, logged_at timestamp, "
          "ingested_at timestamp, n_copies bigint")


def ingest_run_metrics(lines: DataFrame, table_root: str) -> DataFrame:
    """Upsert lines into the metric table at ``table_root`` and return the merged table.

    The table is partitioned by run.  It holds each distinct line with the most
    copies that one delivery had of it, so lines may come again, in any order
    and any number of times, and repeats within one delivery are counted.  A
    delivery writes only the runs for which it brings something new: each as a
    new version in the run's own folder, which takes effect with its one file.
    Nothing is overwritten, so a job that dies leaves every run readable.
    """
    spark = lines.sparkSession
    batch = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    stored = _current_lines(spark, table_root)
    if stored is not None:
        size = lambda rows: rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum("n_copies").alias("copies"))
        known = stored.join(batch.select("run_id").distinct(), "run_id", "left_semi")
        merged = known.select(*batch.columns).unionByName(batch).groupBy(*LINE_COLUMNS).agg(F.max("n_copies").alias("n_copies"))
        # Merging only ever adds, so a run of the same size is the same.
        batch = merged.join(size(merged).join(size(known), ["run_id", "n", "copies"], "left_anti").select("run_id"), "run_id", "left_semi")
    (batch.withColumn("version", F.lit(time.time_ns())).repartition("run_id")
     .write.mode("append").partitionBy("run_id", "version").parquet(table_root))
    return current_metric_table(spark, table_root)


def _current_lines(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The lines of every run's newest version; None before the first delivery."""
    if not exists(spark, table_root):
        return None
    table = spark.read.schema(STORED).parquet(table_root)
    # Versions are folder names, so finding the newest reads no lines.
    newest = table.groupBy("run_id").agg(F.max("version").alias("version"))
    return table.join(newest, ["run_id", "version"], "left_semi")


def current_metric_table(spark: SparkSession, table_root: str) -> DataFrame:
    """One current value per run, metric and epoch."""
    return merge_metric_lines(_current_lines(spark, table_root), weight="n_copies")
