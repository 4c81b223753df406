"""A folder per training run on the cluster filesystem: round state, metric lines, model.

Layout under the run folder::

    state/round-000012-<attempt>.json    state to resume from after round 12
    metrics/round-000012-<attempt>.json  metric lines logged in round 12 (JSON lines)
    model/<name>-<attempt>.json          the saved model(s)
    runs/v<time>-<id>/                   run rows, written when training ends
    metric_table/v<time>-<id>/           every metric line, written when training ends

Small files go through the Hadoop FileSystem API, so the folder can live on
HDFS or an object store.  Every file is written under a temporary name and
renamed when complete, and carries the attempt that wrote it, so attempts
never overwrite each other: readers take the newest attempt of each round.
A run stopped mid-write therefore resumes from the previous round.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bagspark.sources.sinks import read_latest, write_snapshot

METRIC_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("metric", T.StringType(), False),
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("logged_at", T.TimestampType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
])

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("status", T.StringType(), True),
    T.StructField("cv_group", T.StringType(), True),
    T.StructField("fold", T.IntegerType(), True),
    T.StructField("params", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                      T.StructField("value", T.StringType())])), True),
])

_ROUND = re.compile(r"round-(\d+)-([0-9a-z]+)\.json$")


class RunStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        self.attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
        self._written_states: list[str] = []

    def _path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def write_text(self, rel: str, text: str) -> None:
        """Write a new file (never replacing one) via a temporary name."""
        target = self._path(rel)
        tmp = self._path(f"{rel}._writing")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, target):
            raise OSError(f"could not publish {self.root}/{rel}")

    def read_text(self, rel: str) -> str | None:
        p = self._path(rel)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _rounds(self, folder: str) -> dict[int, str]:
        """Newest file of every round in ``folder``: round -> relative path."""
        p = self._path(folder)
        if not self._fs.exists(p):
            return {}
        found: dict[int, tuple[str, str]] = {}
        for status in self._fs.listStatus(p):
            name = status.getPath().getName()
            m = _ROUND.search(name)
            if m and not name.endswith("._writing"):
                r = int(m.group(1))
                if r not in found or m.group(2) > found[r][0]:
                    found[r] = (m.group(2), f"{folder}/{name}")
        return {r: rel for r, (_, rel) in sorted(found.items())}

    def last_state(self) -> str | None:
        """Text of the newest complete round state, if any."""
        rounds = self._rounds("state")
        return self.read_text(rounds[max(rounds)]) if rounds else None

    def save_round(self, round_no: int, state_json: str, lines: list[dict]) -> None:
        """Log the round's metric lines, then its state; drop the state this attempt wrote before."""
        self.write_text(f"metrics/round-{round_no:06d}-{self.attempt}.json", "\n".join(json.dumps(x) for x in lines))
        rel = f"state/round-{round_no:06d}-{self.attempt}.json"
        self.write_text(rel, state_json)
        for old in self._written_states:
            self._fs.delete(self._path(old), False)
        self._written_states = [rel]

    def metric_lines(self, upto: int | None = None) -> list[dict]:
        """Logged lines of every round up to ``upto``, the newest attempt of each round."""
        lines = []
        for r, rel in self._rounds("metrics").items():
            if upto is None or r <= upto:
                text = self.read_text(rel) or ""
                lines.extend(json.loads(x) for x in text.splitlines() if x.strip())
        return lines

    def save_model(self, name: str, text: str) -> str:
        rel = f"model/{name}-{self.attempt}.json"
        self.write_text(rel, text)
        return f"{self.root}/{rel}"

    def load_model(self, name: str) -> str | None:
        p = self._path("model")
        if not self._fs.exists(p):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(p)
                       if s.getPath().getName().startswith(f"{name}-") and s.getPath().getName().endswith(".json"))
        return self.read_text(f"model/{names[-1]}") if names else None

    def metric_frame(self, upto: int | None = None) -> DataFrame:
        """Logged lines in the run-metrics schema (one row per run, metric and round)."""
        rows = [(x["run_id"], x["metric"], int(x["epoch"]), None if x["value"] is None else float(x["value"]),
                 dt.datetime.fromisoformat(x["logged_at"]), dt.datetime.fromisoformat(x["logged_at"]))
                for x in self.metric_lines(upto)]
        return self.spark.createDataFrame(rows, METRIC_SCHEMA)

    def finish(self, runs: list[tuple], upto: int | None = None) -> None:
        """Write the run rows and the complete metric table as new Parquet versions."""
        write_snapshot(self.spark.createDataFrame(runs, RUN_SCHEMA), f"{self.root}/runs")
        write_snapshot(self.metric_frame(upto), f"{self.root}/metric_table")

    def runs(self) -> DataFrame | None:
        return read_latest(self.spark, f"{self.root}/runs")

    def metric_table(self) -> DataFrame | None:
        return read_latest(self.spark, f"{self.root}/metric_table")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
