"""Run progress kept current while metric lines stream in.

Each micro-batch appends two small change sets: line counts and last epoch
per run (later summed and maximised), and the validation value of every
(run, epoch) it logged, where the line with the latest ``logged_at`` wins
whichever batch it arrives in.  No line is dropped as late: a re-logged
epoch that arrives after later epochs still replaces its earlier value.
Every few batches a snapshot of both totals is written, and the progress
table is derived from the newest snapshot and the change sets after it, so
a batch's cost follows its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bagspark.sources.metrics import merge_metric_lines
from bagspark.streaming.batches import batch_versions, write_batch

VALIDATION_METRIC = "val_accuracy"
LINE_KEY_VALUE = ("run_id", "metric", "epoch", "value", "logged_at")


# A snapshot of both tables is written every this many batches; in between,
# each batch appends only its own per-run counts and per-epoch values.
COMPACT_EVERY = 16


def _tables(spark: SparkSession, root: str, upto: int | None = None) -> tuple[DataFrame, DataFrame] | None:
    """Per-run counts and per-(run, epoch) current values after every committed batch before ``upto``.

    The newest snapshot plus the batches after it; both merges are
    associative (sums, maxima, latest line wins), so the order of combining
    does not matter.
    """
    snapshots = {b: p for b, p in batch_versions(spark, f"{root}/snapshot_counts").items()
                 if upto is None or b < upto}
    since = max(snapshots) if snapshots else -1

    def newer(table: str) -> list[str]:
        return [p for b, p in sorted(batch_versions(spark, f"{root}/{table}").items())
                if b > since and (upto is None or b < upto)]
    count_paths = ([snapshots[since]] if snapshots else []) + newer("counts")
    if not count_paths:
        return None
    epoch_snapshot = batch_versions(spark, f"{root}/snapshot_epochs").get(since)
    epoch_paths = ([epoch_snapshot] if epoch_snapshot else []) + newer("epochs")
    counts = (spark.read.parquet(*count_paths).groupBy("run_id")
              .agg(F.sum("n_lines").cast("bigint").alias("n_lines"), F.max("last_epoch").alias("last_epoch")))
    if epoch_paths:
        epochs = merge_metric_lines(spark.read.parquet(*epoch_paths).select(*LINE_KEY_VALUE))
    else:
        epochs = spark.createDataFrame([], "run_id string, metric string, epoch int, value double, "
                                           "logged_at timestamp, n_lines bigint")
    return counts, epochs.select(*LINE_KEY_VALUE)


def _merge(batch: DataFrame, batch_id: int, root: str, metric: str) -> None:
    """Append this batch's counts and merged epoch values; every ``COMPACT_EVERY`` batches, a snapshot.

    Every write is keyed by batch id, so a replayed batch writes nothing twice.
    """
    spark = batch.sparkSession
    batch = batch.select(*LINE_KEY_VALUE).persist()
    try:
        counts = batch.groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                                             F.max("epoch").alias("last_epoch"))
        epochs = merge_metric_lines(batch.filter(F.col("metric") == metric)).select(*LINE_KEY_VALUE)
        write_batch(counts, f"{root}/counts", batch_id)
        write_batch(epochs, f"{root}/epochs", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            total_counts, total_epochs = _tables(spark, root, batch_id + 1)
            write_batch(total_epochs, f"{root}/snapshot_epochs", batch_id)
            write_batch(total_counts, f"{root}/snapshot_counts", batch_id)
    finally:
        batch.unpersist()


def start_run_progress(lines: DataFrame, root: str, metric: str = VALIDATION_METRIC,
                       available_now: bool = False, processing_time: str | None = None,
                       query_name: str | None = None) -> StreamingQuery:
    """Start the query over a stream of metric lines; state and output live under ``root``."""
    writer = (lines.writeStream.foreachBatch(lambda df, bid: _merge(df, bid, root, metric))
              .option("checkpointLocation", f"{root}/_checkpoint").outputMode("update"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_run_progress(spark: SparkSession, root: str) -> DataFrame | None:
    """The progress table after the newest committed batch: last epoch, best value and lines per run."""
    tables = _tables(spark, root)
    if tables is None:
        return None
    counts, epochs = tables
    best = epochs.filter(~F.isnan("value")).groupBy("run_id").agg(F.max("value").alias("best_value"))
    return counts.join(best, "run_id", "left").select(
        "run_id", F.col("last_epoch").cast("int").alias("last_epoch"), "best_value",
        F.col("n_lines").cast("bigint").alias("n_lines"))
