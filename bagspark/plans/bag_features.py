"""Jobs that clean annotations and build the bag feature table.

Every job takes a session and the folder holding the input tables, and
returns its result as a DataFrame.  Jobs with side outputs (quarantines,
fitted parameters, written tables) put them in a fresh folder under the
session's shared work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions.annotations import DEFAULT_AS_OF
from bagspark.operators import bags as B
from bagspark.operators import features as FT
from bagspark.session import work_path
from bagspark.sources import annotations as A
from bagspark.sources import assignments as S
from bagspark.sources.sinks import write_snapshot
from bagspark.sources.tables import read_table


def _patients(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patients")


def _assignments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "instance_classes")


def prepare_annotations(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model attributes of every raw annotation row (repeats kept)."""
    return A.prepare_annotations(_patients(spark, base), as_of).select(
        "id", "label", "cohort", "gender_f", "lymph_count", "age", "age_scaled", "count_scaled")


def ingest_annotations(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write one clean row per bag, quarantine ambiguous ids, report bad birth dates."""
    out = work_path(spark, "ingest_annotations")
    return A.ingest_annotations(_patients(spark, base), out, as_of)


def class_count(spark: SparkSession, base: str) -> DataFrame:
    """K from training rows, with the numbers of out-of-range and missing class rows."""
    return S.class_count_summary(_assignments(spark, base))


def read_class_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a class in 0..K-1; the rest are quarantined with a reason."""
    raw = _assignments(spark, base)
    return S.read_class_assignments(raw, quarantine_root=work_path(spark, "class_assignments"))


def _counts(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    raw = _assignments(spark, base)
    k = S.training_class_count(raw)
    return B.class_counts(S.valid_assignments(raw, k), k), k


def bag_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows per bag of the class assignments, in total and with a usable class."""
    raw = _assignments(spark, base)
    return B.bag_sizes(raw, S.training_class_count(raw))


def class_proportions(spark: SparkSession, base: str) -> DataFrame:
    """Dense vector of class shares per bag."""
    counts, k = _counts(spark, base)
    return counts.select("cohort", "bag_id", "n", F.array(*B.proportions(k)).alias("proportions"))


def class_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Entropy of each bag's class shares, constant inside the logarithm."""
    counts, k = _counts(spark, base)
    return counts.select("cohort", "bag_id", B.entropy(k).alias("entropy"))


def class_variety(spark: SparkSession, base: str) -> DataFrame:
    """Distinct classes per bag."""
    counts, k = _counts(spark, base)
    return counts.select("cohort", "bag_id", B.variety(k).alias("variety"))


def dominance_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Top class count over the next smaller count, per bag."""
    counts, k = _counts(spark, base)
    return counts.select("cohort", "bag_id", B.dominance_ratio(k).alias("ratio"))


def bag_profile(spark: SparkSession, base: str, extras=("entropy", "variety")) -> DataFrame:
    """Feature array per bag: proportions, then entropy and variety (and optional extras)."""
    counts, k = _counts(spark, base)
    return B.bag_profile(counts, k, extras)


def unscaled_features(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, int]:
    """Clean bags with attributes and class profile, without outliers, and K."""
    raw = _assignments(spark, base)
    k = S.training_class_count(raw)
    bags = A.clean_bags(_patients(spark, base), as_of)
    return FT.bag_features(bags, S.valid_assignments(raw, k), k), k


def _trainset(df: DataFrame) -> DataFrame:
    return df.filter(F.col("cohort") == "trainset")


def outlier_thresholds(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """90th percentile of every bag feature over training bags."""
    feats, k = unscaled_features(spark, base, as_of)
    return FT.fit_thresholds(_trainset(feats), FT.threshold_features(k))


def approx_outlier_thresholds(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sketch-based 90th percentiles with 1% rank error, for very large bag tables."""
    feats, k = unscaled_features(spark, base, as_of)
    return FT.fit_thresholds_approx(_trainset(feats), FT.threshold_features(k))


def feature_table(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF
                  ) -> tuple[DataFrame, int, dict[str, float | None]]:
    """The 21-feature table (lazy), K and the fitted thresholds."""
    feats, k = unscaled_features(spark, base, as_of)
    # Written once per call: later passes read this input, and none outlives it in a cache.
    feats = spark.read.parquet(write_snapshot(feats, work_path(spark, "bag_features")))
    thresholds = FT.collect_thresholds(FT.fit_thresholds(_trainset(feats), FT.threshold_features(k)))
    table = feats.withColumn("outliers", FT.outlier_count(thresholds))
    return table, k, thresholds


def outlier_counts(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Features above their training threshold, per clean bag of either cohort."""
    table, k, _ = feature_table(spark, base, as_of)
    return table.select("bag_id", "cohort", "outliers",
                        FT.non_null_count(FT.threshold_features(k)).alias("n_features"))


def bag_feature_table(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the bag feature table, its thresholds and the quarantined class rows."""
    out = work_path(spark, "bag_feature_table")
    raw = _assignments(spark, base)
    table, k, thresholds = feature_table(spark, base, as_of)
    FT.save_parameters(spark, f"{out}/thresholds", "outlier_thresholds", thresholds)
    write_snapshot(raw.withColumn("reason", S.assignment_reason(k)).filter(F.col("reason").isNotNull()),
                   f"{out}/quarantine")
    path = write_snapshot(table.select("bag_id", "cohort", "label", *FT.model_features(k)), f"{out}/features")
    return spark.read.parquet(path)


def minmax_scale_features(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                          out_root: str | None = None) -> DataFrame:
    """All 21 features scaled by training min and max, unclipped; the bounds are saved under ``out_root``."""
    table, k, _ = feature_table(spark, base, as_of)
    names = FT.model_features(k)
    bounds = FT.fit_minmax(_trainset(table), names)
    FT.save_parameters(spark, f"{out_root or work_path(spark, 'minmax_scale_features')}/bounds", "minmax", bounds)
    scaled = F.array(*[FT.minmax_scaled(f, *bounds[f]) for f in names])
    return table.select("bag_id", "cohort", "label", scaled.alias("scaled"))
