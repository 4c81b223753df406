"""The compacted score table, one current row per run and image, kept up to date while score rows stream in.

The current row is the one with the latest ``scored_at`` (then the larger
``s1``, ``s0`` and ``bag_id``), which does not depend on the order of arrival.
Each micro-batch merges its own rows and adds them to a levelled table, so the
query needs no state and a replayed batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bagspark.sources.logits import counted_scores, merge_scores
from bagspark.streaming.batches import merge_batch, merged_table


def _merge(logits: DataFrame, batch_id: int, root: str) -> None:
    merge_batch(counted_scores(logits), f"{root}/scores", batch_id, merge_scores)


def start_score_table(logits: DataFrame, root: str, available_now: bool = False,
                      processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start the query over a stream of score rows; checkpoint and table live under ``root``."""
    writer = (logits.writeStream.foreachBatch(lambda df, bid: _merge(df, bid, root))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_scores(spark: SparkSession, root: str) -> DataFrame | None:
    """The score table after the newest committed batch."""
    return merged_table(spark, f"{root}/scores", merge_scores)
