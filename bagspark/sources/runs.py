"""The run registry: one row per training run with its settings as typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.sources.sinks import read_all_versions, write_snapshot

# Settings promoted to typed columns: (name, Spark type).
TYPED_PARAMS = (("lr", "double"), ("weight_decay", "double"), ("ratio", "double"),
                ("batch_size", "int"), ("epochs", "int"))


def param_value(name: str, params: str = "params") -> F.Column:
    """Value of the last entry called ``name`` in a list of (name, value) pairs."""
    matches = F.filter(F.col(params), lambda p: p["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def runs_registry(runs: DataFrame) -> DataFrame:
    """Runs with typed settings; unparseable or absent settings are null."""
    typed = [param_value(n).try_cast(t).alias(n) for n, t in TYPED_PARAMS]
    names = F.array_distinct(F.transform("params", lambda p: p["name"]))
    return runs.select("run_id", "model", "started_at", "status", "cv_group", "fold", *typed,
                       F.size(names).cast("int").alias("n_params"))


def upsert_runs(runs: DataFrame, table_root: str) -> DataFrame:
    """Add a registry version; per run the newest version wins.

    Re-registering the same runs reproduces the same rows, and a run
    registered again with other settings is replaced by the new row.
    """
    spark = runs.sparkSession
    write_snapshot(runs_registry(runs).withColumn("registered_at", F.current_timestamp()), table_root)
    return current_registry(spark, table_root)


def current_registry(spark, table_root: str) -> DataFrame:
    store = read_all_versions(spark, table_root)
    cols = [c for c in store.columns if c != "registered_at"]
    latest = store.groupBy("run_id").agg(F.max_by(F.struct(*cols), "registered_at").alias("r"))
    return latest.select("r.*")
