from itertools import product

import pytest
from pyspark.sql import functions as F

from bagspark.llm.sharding import curve_index, hilbert_shards, text_ranks, write_shards


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells = list(product(range(2 ** bits), repeat=dimensions))
    df = spark.createDataFrame([(list(c),) for c in cells], "cell array<int>")
    at = {r.i: r.cell for r in df.select("cell", curve_index(F.col("cell"), dimensions, bits).alias("i")).collect()}
    assert sorted(at) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(at[i], at[i + 1], strict=True)) == 1 for i in range(len(cells) - 1))


def test_shards_are_even_runs_of_the_curve(spark, tmp_path):
    rows = [(i % 97 if i % 3 else 5, f"https://example.org/{i % 7}" if i % 11 else None, i // 2) for i in range(1003)]
    clashes = {name: F.lit("clash") for name in ("slot", "_rows", "first", "row", "cell", "value")}
    df = text_ranks(spark.createDataFrame(rows, "a int, b string, id long").withColumns(clashes), {"b": "b_rank"})
    placed = hilbert_shards(df, {"a": F.col("a"), "b": F.col("b_rank")}, ["id"], shards=7, bits=3)
    assert sorted(placed.columns) == sorted({"a", "b", "b_rank", "curve", "id", "shard", *clashes})
    got = placed.collect()
    assert sorted((r.a, r.b or "", r.id) for r in got) == sorted((a, b or "", i) for a, b, i in rows)
    by = {k: sorted((r for r in got if r.shard == k), key=lambda r: r.slot) for k in range(7)}
    assert {len(v) for v in by.values()} == {143, 144}
    assert all([r.slot for r in v] == list(range(len(v))) for v in by.values())
    curve = [r.curve for v in by.values() for r in v]
    assert curve == sorted(curve)
    write_shards(placed, str(tmp_path / "shards"))
    again = spark.read.parquet(str(tmp_path / "shards"))
    assert again.count() == 1003 and again.where("shard = 3").count() == len(by[3])


def test_text_ranks_compare_whole_values(spark):
    names = [None, "", "a", "aa", "b", "common-crawl-2020-05", "common-crawl-2020-10", "common-crawl-2021", "z", "é"]
    got = text_ranks(spark.createDataFrame([(n,) for n in names[::-1] * 2], "n string"), {"n": "at"}).collect()
    assert sorted((r["at"], names.index(r.n)) for r in got) == sorted((i, i) for i in [*range(len(names))] * 2)


def test_empty_table(spark):
    df = spark.createDataFrame([], "a int, b int, id long")
    assert hilbert_shards(df, {"a": F.col("a"), "b": F.col("b")}, ["id"]).collect() == []
