"""Patient annotation rows: de-duplication, validation and model attributes.

Raw rows may repeat.  Rows identical in every column count once; an id that
still has two or more different rows is ambiguous and is quarantined instead
of being guessed.  The check is a single hash aggregate per id that keeps the
smallest and largest full row: they are equal exactly when all rows agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.functions.annotations import (AGE_BOUNDS, COUNT_BOUNDS, DEFAULT_AS_OF, age_years,
                                            gender_flag, parse_birth_date, scale_fixed)
from bagspark.sources.sinks import write_snapshot

PATIENT_COLUMNS = ("id", "label", "gender", "dob", "lymph_count", "cohort")


def annotation_versions(patients: DataFrame) -> DataFrame:
    """Per id: row count, smallest and largest full row, and whether they agree."""
    row = F.struct(*[F.col(c) for c in PATIENT_COLUMNS])
    return (patients.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .withColumn("consistent", F.col("lo").eqNullSafe(F.col("hi"))))


def clean_annotations(patients: DataFrame) -> DataFrame:
    """One raw row per id whose rows all agree (exact repeats count once)."""
    return (annotation_versions(patients).filter("consistent")
            .select(*[F.col("lo")[c].alias(c) for c in PATIENT_COLUMNS]))


def conflicting_rows(patients: DataFrame) -> DataFrame:
    """All raw rows of ids with two or more different rows, with a reason."""
    bad = annotation_versions(patients).filter(~F.col("consistent")).select("id")
    return (patients.join(bad, "id", "left_semi")
            .withColumn("reason", F.lit("conflicting rows for one id")))


def prepare_annotations(patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model attributes of every raw row: gender flag, age, scaled age and count."""
    age = age_years(parse_birth_date("dob"), as_of)
    return (patients
            .select("id", "label", "cohort", gender_flag("gender").alias("gender_f"),
                    "lymph_count", age.alias("age"))
            .withColumn("age_scaled", scale_fixed("age", AGE_BOUNDS))
            .withColumn("count_scaled", scale_fixed("lymph_count", COUNT_BOUNDS)))


def clean_bags(patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One prepared row per unambiguous bag, keyed by ``bag_id``."""
    return (prepare_annotations(clean_annotations(patients), as_of)
            .withColumnRenamed("id", "bag_id")
            .select("bag_id", "cohort", "label", "gender_f", "lymph_count", "age",
                    "age_scaled", "count_scaled"))


def training_bags(bags: DataFrame, labels=(0, 1)) -> DataFrame:
    """Clean bags of the training cohort with a usable label."""
    return bags.filter((F.col("cohort") == "trainset") & F.col("label").isin(*labels))


def unparsed_birth_dates(patients: DataFrame) -> DataFrame:
    """Raw rows whose non-null birth date does not parse."""
    return (patients.filter(F.col("dob").isNotNull() & parse_birth_date("dob").isNull())
            .withColumn("reason", F.lit("unparseable dob")))


def ingest_annotations(patients: DataFrame, out_root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the clean bag table, the quarantine and the date report; return the clean table."""
    spark = patients.sparkSession
    clean_path = write_snapshot(clean_bags(patients, as_of), f"{out_root}/clean")
    write_snapshot(conflicting_rows(patients), f"{out_root}/quarantine")
    write_snapshot(unparsed_birth_dates(patients), f"{out_root}/unparsed_dob")
    return spark.read.parquet(clean_path)
