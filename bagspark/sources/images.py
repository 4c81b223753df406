"""Image file listings: which files are instances of which bag, and are they usable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.functions.paths import (bag_from_path, cohort_from_path, has_full_pixels,
                                      is_candidate_image, is_colour_image)
from bagspark.sources.sinks import write_snapshot


def image_candidates(files: DataFrame) -> DataFrame:
    """Files named ``*.jpg`` in a ``P*`` bag folder, with bag id and cohort."""
    return (files.filter(is_candidate_image("path"))
            .withColumn("bag_id", bag_from_path("path"))
            .withColumn("cohort", cohort_from_path("path")))


def catalog_image_files(files: DataFrame) -> DataFrame:
    """The listing of candidate files; nothing is decoded, so broken files are included."""
    return image_candidates(files).select("image_id", "bag_id", "cohort", "path")


def usable_images(files: DataFrame) -> DataFrame:
    """Candidates that decoded as colour images (three channels, positive height)."""
    return image_candidates(files).filter(is_colour_image())


def pixel_images(files: DataFrame) -> DataFrame:
    """Usable images whose byte buffer holds exactly height * width * 3 values."""
    return image_candidates(files).filter(is_colour_image() & has_full_pixels())


def rejection_reason(n_bytes: str | None = None) -> F.Column:
    """Why a candidate cannot be used; null when it can.

    ``n_bytes`` names a column with the length of the pixel data, for rows without the data.
    """
    h, w, c = F.col("height"), F.col("width"), F.col("n_channels")
    return (F.when((h <= 0) | (w <= 0), F.lit("undecodable"))
            .when(c != 3, F.lit("channels"))
            .when(~has_full_pixels(n_bytes=n_bytes), F.lit("undecodable")))


def classify_candidates(files: DataFrame) -> DataFrame:
    """Candidates with a ``reason`` column (null = accepted), without the pixel bytes."""
    return (image_candidates(files)
            .select("image_id", "bag_id", "cohort", "path", "height", "width", "n_channels",
                    F.octet_length("data").cast("int").alias("n_bytes"), "modified_at",
                    rejection_reason().alias("reason")))


INSTANCE_COLUMNS = ("image_id", "bag_id", "cohort", "height", "width", "n_channels", "n_bytes")


def ingest_images(files: DataFrame, out_root: str) -> DataFrame:
    """Write the clean instance table and the quarantine; return the instance table.

    Each run writes a new version, so rerunning (or rerunning after a stop)
    yields exactly one row per accepted file.
    """
    spark = files.sparkSession
    classified = classify_candidates(files).persist()
    try:
        path = write_snapshot(classified.filter(F.col("reason").isNull()).select(*INSTANCE_COLUMNS),
                              f"{out_root}/instances")
        write_snapshot(classified.filter(F.col("reason").isNotNull())
                       .select("image_id", "path", "reason"), f"{out_root}/quarantine")
    finally:
        classified.unpersist()
    return spark.read.parquet(path)
