"""Jobs that load the files of several sites, as delivered, into typed tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.session import work_path
from bagspark.sources import site_files as S
from bagspark.sources.jpeg import decode_jpeg
from bagspark.sources.sinks import write_snapshot
from bagspark.sources.tables import read_table


def import_annotation_files(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """One typed row per patient and site; the class assignments go to a table of their own."""
    out = out_root or work_path(spark, "import_annotation_files")
    files = read_table(spark, base, "source_files")
    assignments = spark.read.parquet(write_snapshot(S.assignment_rows(files), f"{out}/instance_classes"))
    annotations = S.with_assigned(S.annotation_rows(files), assignments)
    return spark.read.parquet(write_snapshot(annotations, f"{out}/annotations"))


def import_image_folders(spark: SparkSession, base: str, decode: Callable[[bytes], np.ndarray] = decode_jpeg,
                         out_root: str | None = None) -> DataFrame:
    """The decoded images of every site; files that cannot be decoded are reported with a reason."""
    out = out_root or work_path(spark, "import_image_folders")
    # Written once with the failures in their own partition, so no file is decoded twice.
    files = S.decoded_images(read_table(spark, base, "source_files"), decode)
    path = write_snapshot(files.withColumn("decoded", F.col("reason").isNull()), f"{out}/files", ["decoded"])
    table = spark.read.schema(files.schema.add("decoded", "boolean")).parquet(path)
    write_snapshot(table.filter(~F.col("decoded")).select("file_id", "path", "reason"), f"{out}/undecodable")
    return table.filter("decoded").select("file_id", "site", "cohort", "bag_id", "height", "width", "data")


def import_run_folders(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Every logged metric value of every site's training runs, with the run's settings."""
    out = out_root or work_path(spark, "import_run_folders")
    rows = S.run_metric_rows(read_table(spark, base, "source_files"))
    return spark.read.parquet(write_snapshot(rows, f"{out}/run_metrics"))
