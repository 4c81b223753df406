"""Incremental image ingest: accept or quarantine image files as they appear.

Files are deduplicated by ``image_id`` in the stream's state, so a file
delivered twice is handled once, and each micro-batch appends its accepted
rows to the instance table and its rejected candidates, with a reason, to
the quarantine.  Both are written once per batch id, so a restart replays
nothing twice.  The dedup state holds one id per file (use the RocksDB state
store provider on a large cluster), or only the ids within a chosen delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bagspark.sources.images import image_candidates, rejection_reason
from bagspark.streaming.batches import all_batches, write_batch

IMAGE_COLUMNS = ("image_id", "bag_id", "cohort", "height", "width", "modified_at")


def _ingest(files: DataFrame, batch_id: int, root: str) -> None:
    candidates = image_candidates(files).withColumn("reason", rejection_reason("n_bytes")).persist()
    try:
        write_batch(candidates.filter(F.col("reason").isNull()).select(*IMAGE_COLUMNS),
                    f"{root}/images", batch_id)
        write_batch(candidates.filter(F.col("reason").isNotNull()).select("image_id", "path", "reason"),
                    f"{root}/quarantine", batch_id)
    finally:
        candidates.unpersist()


def start_image_ingest(files: DataFrame, root: str, available_now: bool = False,
                       processing_time: str | None = None, query_name: str | None = None,
                       dedup_within: str | None = None) -> StreamingQuery:
    """Start the ingest query over a stream of image file rows.

    By default every image id ever seen stays in the dedup state, which is
    exact for any redelivery.  ``dedup_within`` (such as ``"7 days"``)
    bounds that state: a file delivered again within that delay of its
    ``modified_at`` is still dropped, and ids older than the watermark are
    forgotten.
    """
    # Only the length of the pixel data is checked, so no pixels go through the shuffle of the deduplication.
    cols = files.select("image_id", "path", "modified_at", "height", "width", "n_channels", F.octet_length("data").alias("n_bytes"))
    if dedup_within:
        deduped = cols.withWatermark("modified_at", dedup_within).dropDuplicatesWithinWatermark(["image_id"])
    else:
        deduped = cols.dropDuplicates(["image_id"])
    writer = (deduped.writeStream.foreachBatch(lambda df, bid: _ingest(df, bid, root))
              .option("checkpointLocation", f"{root}/_checkpoint").outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_images(spark: SparkSession, root: str) -> DataFrame | None:
    """Every accepted image written so far."""
    return all_batches(spark, f"{root}/images")


def quarantined_files(spark: SparkSession, root: str) -> DataFrame | None:
    return all_batches(spark, f"{root}/quarantine")
