"""Cohort statistics: sizes, category shares, histograms and box-plot figures.

These are the tables behind the project's cohort plots.  All of them work
on one row per bag (or per bag and feature); image counts are reduced per
bag before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.operators.quantiles import exact_quantiles


def images_per_bag(images: DataFrame) -> DataFrame:
    return images.groupBy("bag_id").agg(F.count(F.lit(1)).alias("n_images"))


def cohort_sizes(bags: DataFrame, images: DataFrame) -> DataFrame:
    """Clean bags, bags with a usable image, and their images per (cohort, label)."""
    joined = bags.select("bag_id", "cohort", "label").join(images_per_bag(images), "bag_id", "left")
    return joined.groupBy("cohort", "label").agg(
        F.count(F.lit(1)).alias("n_bags"),
        F.count_if(F.col("n_images") > 0).alias("n_bags_with_images"),
        F.coalesce(F.sum("n_images"), F.lit(0)).cast("bigint").alias("n_images"))


def category_share(bags: DataFrame, category: str, by: Sequence[str] = ("cohort", "label")) -> DataFrame:
    """Share of each category value (null its own group) within each ``by`` group."""
    counts = bags.groupBy(*by, category).agg(F.count(F.lit(1)).alias("n_bags"))
    total = F.sum("n_bags").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n_bags") / total)


def density_histogram(bags: DataFrame, features: Sequence[str], n_bins: int = 19,
                      reference: str = "trainset", by: str = "cohort") -> DataFrame:
    """Density per bin on ``n_bins`` equal bins spanning the reference cohort's range.

    The last bin is closed; values outside [lo, hi] and nulls are dropped;
    density = count / (in-range values of the group * bin width).  Every bin
    of every (feature, group) is present, zeros included.
    """
    long = bags.select(by, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        .alias("_f")).select(by, "_f.feature", "_f.value").filter(F.col("value").isNotNull())
    ranges = (long.filter(F.col(by) == reference).groupBy("feature")
              .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    width = (F.col("hi") - F.col("lo")) / n_bins
    position = F.floor(F.try_divide(F.col("value") - F.col("lo"), width)) + 1
    inrange = (long.join(F.broadcast(ranges), "feature")
               .filter((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
               .withColumn("bin", F.least(F.coalesce(position, F.lit(n_bins)), F.lit(n_bins)).cast("int")))
    counts = inrange.groupBy("feature", by, "bin").agg(F.count(F.lit(1)).alias("n"))
    pairs = (bags.select(by).distinct()
             .select(by, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")))
    grid = (pairs.join(F.broadcast(ranges), "feature")
            .select("feature", by, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin")))
    totals = counts.groupBy("feature", by).agg(F.sum("n").alias("_in"))
    return (grid.join(counts, ["feature", by, "bin"], "left").join(totals, ["feature", by], "left")
            .select("feature", by, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.try_divide(F.col("n"), F.col("_in") * width), F.lit(0.0)).alias("density")))


def box_stats(long: DataFrame, by: Sequence[str] = ("feature", "label")) -> DataFrame:
    """Quartiles (linear interpolation), mean, 1.5-IQR whiskers and flier counts per group.

    ``long`` holds (by..., value).  Quartiles come from the exact distributed
    quantiles; whiskers and fliers from one more aggregate against them.
    """
    by = list(by)
    values = long.filter(F.col("value").isNotNull())
    q = exact_quantiles(values, by, "value", [0.25, 0.5, 0.75])
    wide = q.groupBy(*by).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("q"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = wide.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    v = F.col("value")
    stats = values.join(F.broadcast(fences), by).groupBy(*by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_hi"))
    fliers = (values.join(F.broadcast(stats.select(*by, "whisker_lo", "whisker_hi")), by)
              .groupBy(*by).agg(F.count_if((v < F.col("whisker_lo")) | (v > F.col("whisker_hi"))).alias("n_fliers")))
    return stats.join(fliers, by).select(*by, "n", "mean", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                         "n_fliers")


def bag_coverage(patients: DataFrame, files: DataFrame, usable: F.Column) -> DataFrame:
    """Per bag id seen in annotations or image folders: counts on both sides and which is missing."""
    from bagspark.sources.annotations import PATIENT_COLUMNS
    ann = patients.groupBy("id").agg(F.count(F.lit(1)).alias("n_annotation_rows"))
    distinct = (patients.select(*PATIENT_COLUMNS).distinct().groupBy("id")
                .agg(F.count(F.lit(1)).alias("n_distinct_annotations")))
    imgs = files.groupBy("bag_id").agg(F.count(F.lit(1)).alias("n_files"),
                                       F.count_if(usable).alias("n_usable"))
    left = ann.join(distinct, "id").withColumnRenamed("id", "bag_id")
    both = left.join(imgs, "bag_id", "full_outer")
    status = (F.when(F.col("n_annotation_rows").isNotNull() & F.col("n_files").isNotNull(), "both")
              .when(F.col("n_annotation_rows").isNotNull(), "annotation_only").otherwise("images_only"))
    return both.select("bag_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                   ("n_annotation_rows", "n_distinct_annotations", "n_files", "n_usable")],
                       status.alias("status"))
