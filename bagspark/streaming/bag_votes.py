"""Per-run, per-bag majority votes kept current while instance logits stream in.

The stream keeps the compacted score table (see ``score_table``), in which
repeated and older score rows count once.  Votes are one aggregate over its
current rows, with partial sums before the shuffle, so a bag with a huge share
of the images costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.streaming.score_table import current_scores, start_score_table

start_bag_votes = start_score_table


def current_bag_votes(spark: SparkSession, root: str) -> DataFrame | None:
    """The vote table after the newest committed batch: one row per (run, bag) with instances."""
    scores = current_scores(spark, root)
    if scores is None:
        return None
    votes = scores.groupBy("run_id", "bag_id").agg(F.count(F.lit(1)).alias("n_instances"),
                                                   F.count_if(F.col("s1") > F.col("s0")).alias("n_positive"))
    return votes.withColumn("vote", (2 * F.col("n_positive") > F.col("n_instances")).cast("int"))
