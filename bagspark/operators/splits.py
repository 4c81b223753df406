"""Reproducible bag-level splits, folds, batches and per-epoch instance samples.

Draws come from a seeded hash of the bag id, so a split never depends on
partitioning or on the order rows arrive in, and all instances of a bag
follow it.  Ranking within a label is done in two levels (hash buckets and
broadcast offsets), never in a window holding a whole label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.functions.hashing import seeded_hash
from bagspark.operators.ranking import rank_by_hash, rank_by_value


def label_counts(bags: DataFrame, label: str = "label") -> dict:
    """Bags per label (one number per label reaches the driver)."""
    return {r[label]: r["n"] for r in bags.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(counts: dict, test_size: float) -> dict:
    """ceil(test_size * n) slots shared by largest remainder; ties go to the larger label."""
    n = sum(counts.values())
    total = math.ceil(test_size * n - 1e-12)
    quotas = {k: math.floor(test_size * v + 1e-12) for k, v in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda k: (-(test_size * counts[k] - quotas[k]), -counts[k], k))
    for k in order[:max(0, left)]:
        quotas[k] += 1
    return quotas


def stratified_split(bags: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "label",
                     key: str = "bag_id") -> DataFrame:
    """Bag-level holdout: each label sends its quota of hash-ranked bags to validation."""
    quotas = holdout_quotas(label_counts(bags, label), test_size)
    ranked = rank_by_hash(bags.withColumn("_h", seeded_hash(seed, "split", key)), "_h", by=[label], ties=[key],
                          out="_rank")
    quota = F.coalesce(F.element_at(F.create_map(*[x for k, q in quotas.items() for x in (F.lit(k), F.lit(q))]),
                                    F.col(label)), F.lit(0)) if quotas else F.lit(0)
    return ranked.select(key, label, F.when(F.col("_rank") < quota, "validation").otherwise("train").alias("split"))


def stratified_folds(bags: DataFrame, k: int = 5, seed: int = 42, label: str = "label",
                     key: str = "bag_id") -> DataFrame:
    """Fold 0..k-1 per bag; sizes differ by at most one overall and within each label.

    Bags are ranked within their label by hash and laid out label after
    label; fold = position mod k.
    """
    counts = label_counts(bags, label)
    offsets, running = {}, 0
    for lab in sorted(counts):
        offsets[lab] = running
        running += counts[lab]
    offset = F.element_at(F.create_map(*[x for lab, o in offsets.items() for x in (F.lit(lab), F.lit(o))]),
                          F.col(label)) if offsets else F.lit(0)
    ranked = rank_by_hash(bags.withColumn("_h", seeded_hash(seed, "folds", key)), "_h", by=[label], ties=[key],
                          out="_rank")
    return ranked.select(key, label, F.pmod(F.col("_rank") + offset, F.lit(k)).cast("int").alias("fold"))


def assign_batches(bags: DataFrame, batch_size: int = 8, seed: int = 42, epoch: int = 0, shuffle: bool = True,
                   key: str = "bag_id") -> DataFrame:
    """Batch id per bag for one epoch; all batches full except possibly the last."""
    if shuffle:
        ranked = rank_by_hash(bags.withColumn("_h", seeded_hash(seed, f"batches:{epoch}", key)), "_h", ties=[key],
                              out="_rank")
    else:
        ranked = rank_by_value(bags.select(key), key, out="_rank")
    return ranked.select(key, F.floor(F.col("_rank") / batch_size).cast("int").alias("batch_id"),
                         F.lit(epoch).cast("int").alias("epoch"))


def apply_split(instances: DataFrame, split: DataFrame, key: str = "bag_id") -> DataFrame:
    """Route every instance to its bag's split; instances of other bags are dropped.

    The split table has one row per bag.  Adaptive execution broadcasts it
    when its measured size allows and otherwise splits the largest bag's
    partition on the instance side.
    """
    return instances.join(split.select(key, "split"), key)
