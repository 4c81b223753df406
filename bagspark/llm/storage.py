"""Intermediate tables of the text operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bagspark.session import work_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    The table cuts the lineage: whatever reads it later does not repeat the
    work, and a lost executor takes nothing with it.
    """
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
