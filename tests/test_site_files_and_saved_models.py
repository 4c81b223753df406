"""Files of several sites read from their contents, and scoring with saved parameters.

All annotations, metric logs and parameters in this module are made up for the tests.
"""

import datetime as dt
import math
import os

import numpy as np

from bagspark.operators import saved_models as M
from bagspark.plans import saved_models as SM
from bagspark.plans import site_imports as SI

FILES = {
    "/data/a/trainset/trainset_true.csv": '﻿LABEL,ID,NOTE,DOB,GENDER,LYMPH_COUNT\r\n1,P1,"x, ""y""\r\nz"," 1/2/1950",F,7.5\r\n0,P2,,,M,\r\n',
    "/data/a/testset/testset_data.csv": "ID,LABEL,GENDER,DOB,LYMPH_COUNT\nP9,-1,,3-4-1960,1\n",
    "/data/b/trainset/trainset_true.csv": "ID,LABEL,GENDER,DOB,LYMPH_COUNT\nP1,0, M,,2\n",
    "/data/a/train_class.csv": "id,prediction\nP1,3\nP1,3\nP2,4\n",
    "/data/a/test_class.csv": "id,prediction\nP1,3\n",
    "/data/a/trainset/P1/x.jpg": "",
    "/data/a/trainset/P1/y.jpg": "<html>no image",
    "/data/a/trainset/P1/z.JPG": "<html>no image",
    "/data/a/runs/01:02/val_loss.csv": "1,0.5\n2,0.4\n2,0.3\n",
    "/data/a/runs/01:02/solution.csv": "Id,Predicted\nP1,1\n",
    "/data/a/runs/01:02/parameters.txt": "{'epochs': 100, 'batch_size': 8}",
    "/data/b/runs/01:02/val_loss.csv": "1,0.9\n",
}


def _folder(spark, tmp_path):
    rows = [(i, path, dt.datetime(2026, 2, 1), bytearray(text.encode())) for i, (path, text) in enumerate(FILES.items())]
    spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp, content binary") \
        .write.parquet(str(tmp_path / "source_files.parquet"))
    return str(tmp_path)


def test_site_files_become_typed_tables(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    patients = {tuple(r) for r in SI.import_annotation_files(spark, folder).collect()}
    assert patients == {("a", "trainset", "P1", 1, "F", " 1/2/1950", 7.5, 2), ("a", "trainset", "P2", 0, "M", None, None, 1),
                        ("a", "testset", "P9", -1, None, "3-4-1960", 1.0, 0), ("b", "trainset", "P1", 0, " M", None, 2.0, 0)}
    metrics = {tuple(r) for r in SI.import_run_folders(spark, folder).collect()}
    assert metrics == {("a", "01:02", "val_loss", 1, 0.5, 1, 100, 8), ("a", "01:02", "val_loss", 2, 0.3, 2, 100, 8),
                       ("b", "01:02", "val_loss", 1, 0.9, 1, None, None)}
    out = str(tmp_path / "images")
    assert SI.import_image_folders(spark, folder, out_root=out).collect() == []
    reasons = {r.path[-5:]: r.reason for r in spark.read.parquet(f"{out}/undecodable/v*").collect()}
    assert reasons == {"x.jpg": "empty file", "y.jpg": "undecodable: not a JPEG file"}


def test_decoded_pixels_equal_those_of_the_image_source(spark, sf001, tmp_path):
    images = SI.import_image_folders(spark, sf001).limit(40).collect()
    files = {r.file_id: r.content for r in spark.read.parquet(os.path.join(sf001, "source_files.parquet"))
             .where(f"file_id in ({','.join(str(r.file_id) for r in images)})").collect()}
    for file_id, content in files.items():
        (tmp_path / f"{file_id}.jpg").write_bytes(content)
    want = {int(os.path.basename(r.origin)[:-4]): r for r in spark.read.format("image").load(str(tmp_path)).select("image.*").collect()}
    assert len(images) == 40
    for r in images:
        w = want[r.file_id]
        assert (r.height, r.width) == (w.height, w.width)
        assert np.abs(np.frombuffer(r.data, np.uint8).astype(int) - np.frombuffer(w.data, np.uint8)).max() <= 3


def test_new_images_take_the_class_of_the_nearest_saved_centre(spark, sf001):
    model = M.latest_model(spark.read.parquet(os.path.join(sf001, "saved_clusterings.parquet")))
    centres = np.array(model.centres).reshape(20, 64)
    want = {}
    for r in spark.read.parquet(os.path.join(sf001, "instance_embeddings.parquet")).collect():
        if r.embedding is not None and all(x is not None and not math.isnan(x) for x in r.embedding):
            distances = [math.dist(r.embedding, c) for c in centres]
            want[r.image_id] = (distances.index(min(distances)), min(distances))
    got = {r.image_id: r for r in SM.assign_new_instances(spark, sf001).collect()}
    assert set(got) == set(want)
    for i, (cluster, distance) in want.items():
        assert (got[i].cluster, got[i].prediction) == (cluster, model.merged[cluster])
        assert math.isclose(got[i].distance, distance, rel_tol=1e-9)


def test_saved_mixture_scores(spark):
    rng = np.random.default_rng(3)
    sizes = {"image_expert": 8, "gate_map": 4, "gate_output": 5, "attribute_hidden": 8, "attribute_output": 3}
    model = {name: rng.normal(size=n).tolist() for name, n in sizes.items()}
    rows = [("P1", [0.5, -1.0, 2.0], [1.0, 0.2, 0.3]), ("P2", [0.1, 0.0, -2.0], [1.0, None, 0.3])]
    got = {r.bag_id: r for r in M.score_saved_mixture(
        spark.createDataFrame(rows, "bag_id string, x array<double>, z array<double>"), model).collect()}

    def s(v):
        return 1 / (1 + np.exp(-v))
    x, a = np.array([*rows[0][1], 1]), np.array(rows[0][2])
    y = np.array(model["image_expert"]).reshape(2, 4) @ x
    g = s(np.dot(model["gate_output"], [np.tanh(np.dot(model["gate_map"], x)), *a, 1]))
    hidden = s(np.array(model["attribute_hidden"]).reshape(2, 4) @ [*a, 1])
    want = g * s(y) + (1 - g) * s(np.dot(model["attribute_output"], [*hidden, 1]))
    assert np.allclose([got["P1"].p0, got["P1"].p1], want) and got["P1"].predicted == int(y[1] > y[0])
    assert got["P2"].p0 is None and got["P2"].p1 is None and got["P2"].predicted in (0, 1)


def test_saved_feature_scores(spark):
    # Two thresholded features and the outlier count; the second feature has no range.
    model = {"thresholds": [1.0, 5.0], "low": [0.0, 3.0, 0.0], "high": [2.0, 3.0, 2.0], "priors": [0.25, 0.75],
             "means": [0.1, 0.0, 0.2, 0.6, 0.0, 0.5], "variances": [0.5, 1.0, 0.4, 0.3, 1.0, 0.2]}
    rows = [("P1", 1.5, 3.0), ("P2", 1.0, 9.0), ("P3", None, 1.0)]
    got = {r.bag_id: r.log_odds for r in M.score_saved_features(
        spark.createDataFrame(rows, "bag_id string, f double, g double"), ["f", "g"], model).collect()}

    def score(label, values):
        return math.log(model["priors"][label]) + sum(
            -0.5 * math.log(2 * math.pi * v) - (x - m) ** 2 / (2 * v)
            for x, m, v in zip(values, model["means"][3 * label:], model["variances"][3 * label:]))
    for bag, values in (("P1", [0.75, 0, 0.5]), ("P2", [0.5, 0, 0.5])):
        assert math.isclose(got[bag], score(1, values) - score(0, values))
    assert got["P3"] is None


def test_submissions_name_every_scored_bag_once(spark, sf001, tmp_path):
    for job in (SM.submission_from_images, SM.predict_with_saved_features):
        out = str(tmp_path / job.__name__)
        scores = {r.Id: r.Predicted for r in job(spark, sf001, out_root=out).collect()}
        csv = spark.read.option("header", True).csv(f"{out}/submission")
        assert csv.columns == ["Id", "Predicted"] and {r.Id: int(r.Predicted) for r in csv.collect()} == scores
        missing = {r.bag_id for r in spark.read.parquet(f"{out}/unscored/v*").collect()}
        tested = {r.bag_id for r in SM._test_bags(spark, sf001, SM.DEFAULT_AS_OF).collect()}
        assert missing | set(scores) == tested and not missing & set(scores)
