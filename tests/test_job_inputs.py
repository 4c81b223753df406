"""Jobs follow the input and settings of each call, whatever ran before in the session."""

import datetime as dt
import os

import numpy as np
import pytest

from bagspark.operators.encoders import embed_images
from bagspark.plans import bag_features, experts, imaging
from bagspark.sources.metrics import ingest_run_metrics


def _copy(spark, source, target, **changed):
    for name in ("patients", "instance_classes", "image_files"):
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        changed.get(name, lambda t: t)(table).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_feature_jobs_follow_replaced_patients(spark, sf001, tmp_path):
    folder = str(tmp_path)
    _copy(spark, sf001, folder)
    before = {r.bag_id for r in bag_features.outlier_counts(spark, folder).collect()}
    patients = spark.read.parquet(os.path.join(sf001, "patients.parquet")).where("crc32(id) % 2 = 0")
    patients.write.mode("overwrite").parquet(f"{folder}/patients.parquet")
    kept = {r.id for r in patients.collect()}
    for job in (bag_features.outlier_counts, bag_features.bag_feature_table, bag_features.minmax_scale_features):
        after = {r.bag_id for r in job(spark, folder).collect()}
        assert after == before & kept and after < before


def test_one_tiny_image_changes_no_other_crop(spark, sf001, tmp_path):
    folder = str(tmp_path)
    _copy(spark, sf001, folder)
    files = spark.read.parquet(f"{folder}/image_files.parquet")
    # A made-up image of 2 x 2 pixels.
    tiny = spark.createDataFrame([(-5, "/data/trainset/P7/tiny.jpg", dt.datetime(2026, 2, 1), 2, 2, 3, 16, bytearray(12))], files.schema)
    before = imaging.center_crop(spark, folder).select("image_id", "size").collect()
    files.union(tiny).write.parquet(f"{folder}/more/image_files.parquet")
    assert sorted(imaging.center_crop(spark, f"{folder}/more").select("image_id", "size").collect()) == sorted(before)
    assert {r["size"] for r in before} == {8}


def test_two_encoders_of_one_factory(spark, sf001):
    def factory(value):
        return lambda: lambda images: np.full((len(images), 1), value)

    images = imaging._pixels(spark, sf001).limit(5)
    assert [{r.embedding[0] for r in embed_images(images, factory(v)).collect()} for v in (1.0, 2.0)] == [{1.0}, {2.0}]


def test_resuming_under_other_settings_fails(spark, sf001, tmp_path):
    root = str(tmp_path / "run")
    experts.fit_mixture(spark, sf001, rounds=2, lr=0.05, run_root=root)
    with pytest.raises(ValueError, match="own settings"):
        experts.fit_mixture(spark, sf001, rounds=3, lr=0.01, run_root=root)


def test_run_ids_stay_apart_in_the_metric_store(spark, tmp_path):
    stamp = dt.datetime(2026, 2, 1)
    lines = spark.createDataFrame([(run, "val_loss", 1, value, stamp, stamp) for run, value in (("007", 0.5), ("7", 0.25))],
                                  "run_id string, metric string, epoch int, value double, logged_at timestamp, ingested_at timestamp")
    for _ in range(2):
        got = {r.run_id: (r.value, r.n_lines) for r in ingest_run_metrics(lines, str(tmp_path / "store")).collect()}
        assert got == {"007": (0.5, 1), "7": (0.25, 1)}


def test_a_named_delivery_is_compacted_once(spark, sf001, tmp_path):
    from bagspark.plans.scoring import compact_instance_logits
    root = str(tmp_path / "scores")
    versions = [compact_instance_logits(spark, sf001, root, name).agg({"n_versions": "sum"}).first()[0] for name in ("a", "a", "b")]
    rows = spark.read.parquet(os.path.join(sf001, "instance_logits.parquet")).count()
    assert versions == [rows, rows, 2 * rows]


def test_stores_and_saved_bounds_can_be_found_again(spark, sf001, tmp_path):
    from bagspark.operators.features import load_parameters
    from bagspark.plans import training_runs
    for job in (training_runs.ingest_run_metrics, training_runs.register_runs):
        first, again = (sorted(map(str, job(spark, sf001, str(tmp_path / job.__name__)).collect())) for _ in range(2))
        assert first == again
    bag_features.minmax_scale_features(spark, sf001, out_root=str(tmp_path / "scaling"))
    assert len(load_parameters(spark, str(tmp_path / "scaling" / "bounds"))) == 21


def test_a_delivery_writes_only_the_runs_it_changes(spark, tmp_path):
    schema = "run_id string, metric string, epoch int, value double, logged_at timestamp, ingested_at timestamp"
    at = dt.datetime(2026, 2, 1)
    line = lambda run, epoch, value, minute=0: (run, "val_loss", epoch, value, at + dt.timedelta(minutes=minute), at)
    root = str(tmp_path / "metrics")

    def deliver(*lines):
        got = ingest_run_metrics(spark.createDataFrame(lines, schema), root).collect()
        files = {str(f.relative_to(root)) for f in (tmp_path / "metrics").rglob("*.parquet")}
        return {(r.run_id, r.epoch): (r.value, r.n_lines) for r in got}, files

    first = [line("007", 1, 0.5), line("007", 1, 0.5), line("a:b/c", 1, 0.7), line("2026-01-01", 1, float("nan"))]
    table, files = deliver(*first)
    assert table[("007", 1)] == (0.5, 2) and table[("a:b/c", 1)] == (0.7, 1) and len(table) == len(files) == 3
    assert deliver(*first[1:])[1] == files                                                # a replay writes nothing
    table, more = deliver(line("007", 1, 0.4, 5), first[2])
    assert table[("007", 1)] == (0.4, 3) and len(table) == 3
    assert [f.split("/")[0] for f in more - files] == ["run_id=007"]
