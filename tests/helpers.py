"""Shared test helpers: DuckDB views over a dataset folder and tolerant row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("patients", "image_files", "instance_classes", "instance_embeddings", "class_scores",
          "instance_logits", "training_runs", "run_metrics")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else round(v, 6)))
        else:
            out.append((0, repr(v)))
    return tuple(str(x) for x in out)


def close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, duck_cols, duck_rows, rel=1e-7):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    left = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_sort_key)
    right = sorted((_norm(tuple(r)) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    for x, y in zip(left, right):
        assert close(x, y, rel), f"\nspark:  {x}\nduckdb: {y}"
