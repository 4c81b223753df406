"""Writing results: snapshot folders, materialized tables and CSV submissions.

Outputs are never overwritten in place.  Each write goes to a new folder
``v<time>-<id>`` under a table root, and readers take the newest folder whose
write completed (it holds ``_SUCCESS``).  A job that dies half-way therefore
leaves the previous version readable, and a rerun simply adds a version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_complete(spark: SparkSession, root: str, prefix: str = "v") -> list[str]:
    """Sub-folders of ``root`` starting with ``prefix`` whose write completed, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            success = status.getPath().suffix("/_SUCCESS")
            if fs.exists(success):
                names.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and return its path."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    versions = list_complete(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_snapshot(spark, root)
    return spark.read.parquet(path) if path else None


def read_all_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """Union of every completed version (for append-only tables)."""
    paths = list_complete(spark, root)
    return spark.read.parquet(*paths) if paths else None


def materialize(df: DataFrame, root: str, fingerprint: str, group_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Reuse a complete output written for the same input fingerprint, else build it.

    ``group_rows`` is the most rows of a Parquet row group, which readers never
    exceed in one batch; set it for wide rows.
    Returns the table and whether it was reused.  Incomplete attempts (a job
    stopped mid-write) lack ``_SUCCESS`` and are ignored, so a rebuild never
    duplicates rows.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/fingerprint={fingerprint}"
    done = list_complete(spark, folder, prefix="attempt-")
    if done:
        return spark.read.parquet(done[0]), True
    path = f"{folder}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.parquet(path), False


def write_predictions_csv(df: DataFrame, path: str, id_col: str = "Id", pred_col: str = "Predicted",
                          per: str | None = None, single_file: bool = False) -> str:
    """CSV with header ``Id,Predicted`` and no index, sorted by id.

    By default the rows are range-partitioned by id and written in parallel,
    so the part files in name order hold the ids in order.  ``single_file``
    writes one file, for consumers that need it; it passes every row through
    one task, so use it only for per-bag results.  ``per`` writes one file per
    value of that column.
    """
    cols = [id_col, pred_col]
    if per:
        (df.select(per, *cols).repartition(per).sortWithinPartitions(per, id_col)
         .write.mode("errorifexists").partitionBy(per).option("header", True).csv(path))
    elif single_file:
        (df.select(*cols).coalesce(1).sortWithinPartitions(id_col)
         .write.mode("errorifexists").option("header", True).csv(path))
    else:
        df.select(*cols).orderBy(id_col).write.mode("errorifexists").option("header", True).csv(path)
    return path
