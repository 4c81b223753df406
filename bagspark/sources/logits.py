"""Per-image logits appended by scoring runs.

Reruns append rows, so the current score of an image in a run is the row
with the latest ``scored_at`` (then the larger ``s1``).  Collapsing is a hash
aggregate keyed by (run, image): partial aggregation runs before the shuffle
and the key has no hot value, however large one bag is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.sources.sinks import read_latest, write_snapshot

KEY = ("run_id", "image_id")


def _pick(weight: F.Column) -> list[F.Column]:
    latest = F.max(F.struct("scored_at", "s1", "s0", "bag_id")).alias("m")
    return [latest, weight.alias("n_versions")]


def latest_logits(logits: DataFrame) -> DataFrame:
    """One row per (run_id, image_id): the current score row and how many rows it merged."""
    return (logits.groupBy(*KEY).agg(*_pick(F.count(F.lit(1))))
            .select(*KEY, F.col("m.bag_id").alias("bag_id"), F.col("m.s0").alias("s0"),
                    F.col("m.s1").alias("s1"), F.col("m.scored_at").alias("scored_at"),
                    "n_versions"))


def instance_predictions(logits: DataFrame) -> DataFrame:
    """Hard prediction of each current score row: class 1 only when s1 > s0."""
    return (latest_logits(logits)
            .select("run_id", "image_id", "bag_id",
                    (F.col("s1") > F.col("s0")).cast("int").alias("predicted")))


def counted_scores(logits: DataFrame) -> DataFrame:
    """Raw score rows in the layout of the compacted table, each as one version."""
    return logits.select(*KEY, "bag_id", "s0", "s1", "scored_at", F.lit(1).cast("bigint").alias("n_versions"))


def merge_scores(scores: DataFrame) -> DataFrame:
    """One row per (run_id, image_id) of compacted or counted rows; version counts add up."""
    return (scores.groupBy(*KEY).agg(*_pick(F.sum("n_versions")))
            .select(*KEY, F.col("m.bag_id").alias("bag_id"), F.col("m.s0").alias("s0"),
                    F.col("m.s1").alias("s1"), F.col("m.scored_at").alias("scored_at"),
                    F.col("n_versions").cast("bigint").alias("n_versions")))


def merge_compacted(existing: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Merge raw score rows into a compacted table."""
    incoming = counted_scores(new_rows)
    return merge_scores(incoming if existing is None else existing.select(*incoming.columns).unionByName(incoming))


def compact_into(logits: DataFrame, table_root: str, delivery: str | None = None) -> DataFrame:
    """Merge score rows into the compacted table at ``table_root`` (a new version).

    The names of merged deliveries are stored with the table, in the same
    write, so a ``delivery`` that comes again changes nothing.  Rows without a
    name are counted every time.
    """
    spark = logits.sparkSession
    existing = read_latest(spark, table_root)
    known = [] if existing is None else list(existing.schema["n_versions"].metadata.get("deliveries", []))
    if delivery in known:
        return existing
    names = known if delivery is None else [*known, delivery]
    merged = merge_compacted(existing, logits).withMetadata("n_versions", {"deliveries": names})
    return spark.read.parquet(write_snapshot(merged, table_root))
