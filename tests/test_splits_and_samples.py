"""Laws of the pseudo-random bag-level jobs: splits, folds, batches and per-epoch samples.

Membership is a seeded hash of the key, so the laws checked are sizes,
proportions, exclusivity and independence from partitioning.
"""

from collections import Counter

from pyspark.sql import functions as F

from bagspark.operators import bags as B
from bagspark.operators import splits as SP
from bagspark.plans import instances as IN


def _bags(spark, n_pos=23, n_neg=11):
    rows = [(f"P{i}", 1) for i in range(n_pos)] + [(f"P{100 + i}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "bag_id string, label int")


def test_split_quotas_and_partition_independence(spark):
    bags = _bags(spark)
    a = {r["bag_id"]: r["split"] for r in SP.stratified_split(bags, 0.2, 42).collect()}
    b = {r["bag_id"]: r["split"] for r in SP.stratified_split(bags.repartition(7), 0.2, 42).collect()}
    assert a == b
    held = Counter(lab for (bag, lab) in [(r["bag_id"], r["label"]) for r in bags.collect()]
                   if a[bag] == "validation")
    assert sum(held.values()) == 7            # ceil(0.2 * 34)
    assert held[1] in (4, 5) and held[0] in (2, 3)
    c = {r["bag_id"]: r["split"] for r in SP.stratified_split(bags, 0.2, 7).collect()}
    assert c != a                             # another seed draws another split


def test_folds_are_balanced_overall_and_per_label(spark):
    bags = _bags(spark)
    folds = SP.stratified_folds(bags, 5, 42).collect()
    assert len(folds) == 34 and len({r["bag_id"] for r in folds}) == 34
    sizes = Counter(r["fold"] for r in folds)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for lab in (0, 1):
        per = Counter(r["fold"] for r in folds if r["label"] == lab)
        assert max(per.values()) - min(per.values()) <= 1


def test_batches_full_except_last_and_each_bag_once(spark):
    bags = _bags(spark).select("bag_id")
    for epoch in (0, 1):
        rows = SP.assign_batches(bags, 8, 42, epoch).collect()
        assert sorted(r["bag_id"] for r in rows) == sorted(r["bag_id"] for r in bags.collect())
        sizes = Counter(r["batch_id"] for r in rows)
        assert sorted(sizes) == list(range(5))
        assert all(sizes[b] == 8 for b in range(4)) and sizes[4] == 2
    e0 = {r["bag_id"]: r["batch_id"] for r in SP.assign_batches(bags, 8, 42, 0).collect()}
    e1 = {r["bag_id"]: r["batch_id"] for r in SP.assign_batches(bags, 8, 42, 1).collect()}
    assert e0 != e1


def test_cap_bags_keeps_at_most_n_and_whole_small_bags(spark):
    # one hot bag with most of the rows, small bags, and a bag of exactly N
    rows = [(i, "HOT") for i in range(500)] + [(1000 + i, f"S{i % 7}") for i in range(20)] + \
           [(2000 + i, "EXACT") for i in range(5)]
    inst = spark.createDataFrame(rows, "image_id long, bag_id string")
    kept = B.sample_instances(inst, 5, 42, 0).collect()
    per = Counter(r["bag_id"] for r in kept)
    assert per["HOT"] == 5 and per["EXACT"] == 5
    small = Counter(r[1] for r in rows if r[1].startswith("S"))
    assert all(per[b] == min(5, n) for b, n in small.items())
    assert len({r["image_id"] for r in kept}) == len(kept)
    again = B.sample_instances(inst.repartition(5), 5, 42, 0).collect()
    assert sorted(r["image_id"] for r in again) == sorted(r["image_id"] for r in kept)
    other = B.sample_instances(inst, 5, 42, 1).collect()
    assert sorted(r["image_id"] for r in other) != sorted(r["image_id"] for r in kept)


def test_apply_split_routes_whole_bags(spark, sf001):
    routed = IN.apply_split(spark, sf001).groupBy("bag_id").agg(
        F.countDistinct("split").alias("n_splits"), F.count(F.lit(1)).alias("n")).collect()
    assert routed and all(r["n_splits"] == 1 for r in routed)
    split = {r["bag_id"] for r in IN.stratified_split(spark, sf001).collect()}
    assert {r["bag_id"] for r in routed} <= split
