"""Bag profiles from per-instance class assignments, and bag-level pooling.

A bag is a (cohort, bag id) pair.  Class counts per bag come from one hash
aggregate with K conditional counts; partial aggregation runs before the
shuffle, so a bag holding a third of all rows costs no more than any other.
Everything else -- proportions, entropy, variety, dominance -- is a
projection of those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.functions.hashing import seeded_hash
from bagspark.operators.ranking import rank_by_value

ENTROPY_EPS = 1e-3
BAG = ("cohort", "bag_id")


def count_col(c: int) -> str:
    return f"c_{c}"


def class_counts(valid: DataFrame, k: int, bag: Sequence[str] = BAG) -> DataFrame:
    """Per bag: ``n`` valid rows and ``c_0 .. c_{K-1}`` rows of each class."""
    cls = F.col("class_id")
    return valid.groupBy(*bag).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(cls == c).alias(count_col(c)) for c in range(k)])


def proportions(k: int) -> list[Column]:
    """p_c = rows of class c / n; zero for absent classes."""
    return [(F.col(count_col(c)) / F.col("n")).alias(f"p_{c}") for c in range(k)]


def entropy(k: int, eps: float = ENTROPY_EPS) -> Column:
    """-sum_c p_c * ln(p_c + eps), summed in class order.

    The constant sits inside the logarithm, so a one-class bag scores
    -ln(1 + eps) rather than 0; this is the project's definition.
    """
    total: Column | None = None
    for c in range(k):
        p = F.col(count_col(c)) / F.col("n")
        term = p * F.log(p + F.lit(eps))
        total = term if total is None else total + term
    return -total


def variety(k: int) -> Column:
    """Number of classes present."""
    return sum((F.col(count_col(c)) > 0).cast("int") for c in range(k)).cast("int")


def dominance_ratio(k: int) -> Column:
    """Largest class count over the largest strictly smaller count; null when all present classes tie."""
    counts = [F.col(count_col(c)) for c in range(k)]
    top = F.greatest(*counts)
    nxt = F.greatest(*[F.when((x > 0) & (x < top), x) for x in counts])
    return (top / nxt).cast("double")


def bag_profile(counts: DataFrame, k: int, extras: Sequence[str] = ("entropy", "variety")) -> DataFrame:
    """Feature array per bag: K proportions, then the extras in the order
    entropy, variety, ratio, total (those requested)."""
    available = {"entropy": entropy(k), "variety": variety(k).cast("double"),
                 "ratio": dominance_ratio(k), "total": F.col("n").cast("double")}
    unknown = set(extras) - set(available)
    if unknown:
        raise ValueError(f"unknown profile extras: {sorted(unknown)}")
    chosen = [available[e] for e in ("entropy", "variety", "ratio", "total") if e in extras]
    parts = [F.col(count_col(c)) / F.col("n") for c in range(k)] + chosen
    return counts.select(*BAG, F.array(*[p.cast("double") for p in parts]).alias("features"))


def bag_sizes(assignments: DataFrame, k: int) -> DataFrame:
    """Per bag of the raw assignments: all rows, and rows with a class in 0..K-1."""
    p = F.col("prediction")
    return (assignments.groupBy("cohort", F.col("id").alias("bag_id"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(p.isNotNull() & (p >= 0) & (p < k)).alias("n_valid")))


# Vectors longer than this are pooled in long form (one row per position),
# which keeps the aggregate narrow enough for generated code.
WIDE_VECTOR = 128


def mean_pool(instances: DataFrame, vector: str = "embedding", bag: str = "bag_id",
              dims: int | None = None, skip_nan: bool = False, wide_limit: int = WIDE_VECTOR) -> DataFrame:
    """Element-wise mean of each bag's non-null vectors.

    Sums are taken per position inside one hash aggregate (partial sums merge
    across tasks), so a bag's instances are never gathered together.  A NaN
    element makes its position NaN, unless ``skip_nan`` averages each
    position over the values present.  Vectors longer than ``wide_limit``
    are summed as (bag, position) rows instead of one column per position.
    """
    rows = instances.filter(F.col(vector).isNotNull())
    if dims is None:
        dims = rows.select(F.max(F.size(vector))).first()[0] or 0
    if dims > wide_limit:
        return _mean_pool_long(rows, vector, bag, dims, skip_nan)
    v = F.col(vector)
    if skip_nan:
        parts = [x for i in range(dims) for x in (
            F.sum(F.when(~F.isnan(v[i]), v[i].cast("double"))).alias(f"_s{i}"),
            F.count_if(~F.isnan(v[i])).alias(f"_c{i}"))]
        agg = rows.groupBy(bag).agg(F.count(F.lit(1)).alias("n_pooled"), *parts)
        pooled = F.array(*[F.try_divide(F.col(f"_s{i}"), F.col(f"_c{i}")) for i in range(dims)])
    else:
        agg = rows.groupBy(bag).agg(F.count(F.lit(1)).alias("n_pooled"),
                                    *[F.sum(v[i].cast("double")).alias(f"_s{i}") for i in range(dims)])
        pooled = F.array(*[F.col(f"_s{i}") / F.col("n_pooled") for i in range(dims)])
    return agg.select(bag, "n_pooled", pooled.alias("pooled"))


def _mean_pool_long(rows: DataFrame, vector: str, bag: str, dims: int, skip_nan: bool) -> DataFrame:
    """``mean_pool`` for long vectors: partial sums per (bag, position), then one array per bag.

    The array a bag collects holds one entry per position, so its size is
    bounded by the vector length whatever the number of instances.
    """
    counts = rows.groupBy(bag).agg(F.count(F.lit(1)).alias("n_pooled"))
    cells = rows.select(bag, F.posexplode(vector).alias("_i", "_x")).filter(F.col("_i") < dims)
    x = F.col("_x").cast("double")
    if skip_nan:
        sums = cells.groupBy(bag, "_i").agg(F.sum(F.when(~F.isnan(x), x)).alias("_s"),
                                            F.count_if(~F.isnan(x)).alias("_c"))
        mean = F.try_divide(F.col("_s"), F.col("_c"))
        per_position = sums.join(counts, bag).select(bag, "_i", mean.alias("_m"))
    else:
        sums = cells.groupBy(bag, "_i").agg(F.sum(x).alias("_s"))
        per_position = sums.join(counts, bag).select(bag, "_i", (F.col("_s") / F.col("n_pooled")).alias("_m"))
    by_bag = per_position.groupBy(bag).agg(F.map_from_entries(F.collect_list(F.struct("_i", "_m"))).alias("_by"))
    pooled = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda i: F.element_at(F.col("_by"), i))
    return counts.join(by_bag, bag, "left").select(bag, "n_pooled", pooled.alias("pooled"))


def collect_bags(instances: DataFrame, fields: Sequence[str] = ("image_id", "embedding"),
                 order: str = "image_id", bag: str = "bag_id") -> DataFrame:
    """Nest each bag's instances into one sorted array, for export to bag-level consumers.

    This is the one operator that gathers a bag into one row by design; it
    is meant for writing bag files, never as an input to aggregation.
    """
    # Structs compare field by field, so leading with ``order`` sorts by it
    # with generated code rather than an interpreted comparator.
    rest = [f for f in fields if f != order]
    item = F.struct(F.col(order), *[F.col(f) for f in rest])
    grouped = instances.groupBy(bag).agg(F.count(F.lit(1)).alias("n_instances"),
                                         F.sort_array(F.collect_list(item)).alias("_items"))
    if list(fields)[:1] == [order]:
        return grouped.withColumnRenamed("_items", "instances")
    return grouped.select(bag, "n_instances", F.transform(
        "_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("instances"))


def flatten_bags(instances: DataFrame, batch_size: int = 8, bag: str = "bag_id") -> DataFrame:
    """Batch id and 0-based position in the batch of every instance's bag,
    with bags in ascending string order (so 'P10' precedes 'P2')."""
    ranked = rank_by_value(instances.select(bag).distinct(), bag, out="_r")
    return (instances.join(ranked, bag)
            .withColumn("batch_id", F.floor(F.col("_r") / batch_size).cast("int"))
            .withColumn("bag_index", F.pmod(F.col("_r"), F.lit(batch_size)).cast("int"))
            .drop("_r"))


def order_bags(ids: DataFrame, col: str = "id") -> DataFrame:
    """Distinct ids with their numeric part and 1-based position in code-point order."""
    from bagspark.functions.paths import bag_number
    distinct = ids.select(F.col(col).alias("bag_id")).filter(F.col("bag_id").isNotNull()).distinct()
    ranked = rank_by_value(distinct, "bag_id", out="_r")
    return ranked.select("bag_id", bag_number("bag_id").alias("bag_number"),
                         (F.col("_r") + 1).cast("int").alias("position"))


def sample_instances(instances: DataFrame, max_instances: int, seed: int, epoch: int,
                     bag: str = "bag_id", key: str = "image_id") -> DataFrame:
    """At most ``max_instances`` rows per bag, uniformly without replacement, per epoch.

    Draws are a seeded hash of (seed, epoch, instance), so they are
    reproducible and independent of partitioning; the top-N selection is
    salted so a hot bag is ranked in many tasks.
    """
    from bagspark.operators.ranking import smallest_per_group
    h = seeded_hash(seed, f"cap:{epoch}", key)
    staged = instances.withColumn("_h", h)
    kept = smallest_per_group(staged, [bag], ["_h", key], max_instances,
                              salt=seeded_hash(seed, f"salt:{epoch}", key))
    return kept.drop("_h").withColumn("epoch", F.lit(epoch).cast("int"))


