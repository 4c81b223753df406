"""Partition sizing helpers for iterative fits."""


def test_iteration_sizing_merges_only_small_tables(spark):
    from bagspark.sources.tables import sized_for_iteration
    small = spark.range(1000).repartition(8)
    merged = sized_for_iteration(small, rows_per_partition=300)
    assert merged.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in merged.collect()) == list(range(1000))
    assert sized_for_iteration(small, rows_per_partition=100) is small
