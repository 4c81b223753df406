"""The mixture of experts: gradients, Spark scoring, resumable training and fold laws."""

import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from bagspark.operators import experts as X
from bagspark.plans import experts as EX


def _table(spark, n=60, d=4, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        y = int(i % 3 != 0)
        x = (rng.normal(size=d) + y).tolist()
        z = [float(i % 2), float(rng.uniform()), float(rng.uniform())]
        if i == 5:
            z[1] = None               # a missing attribute
        if i == 7:
            x[2] = float("nan")       # a NaN embedding element
        rows.append((f"P{i}", "trainset", y, x, z, i % 5))
    return spark.createDataFrame(rows, "bag_id string, cohort string, label int, x array<double>, "
                                       "z array<double>, fold int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    lay = X.Layout(3, 2)
    theta = rng.normal(size=lay.size)
    x, z = rng.normal(size=(9, 3)), rng.normal(size=(9, 2))
    y = (rng.uniform(size=9) > 0.5).astype(float)
    w = np.where(y == 1, 2.0, 1.0)
    _, grad = X.loss_and_gradient(lay, theta, x, z, y, w)
    eps = 1e-6
    for j in range(lay.size):
        e = np.zeros(lay.size)
        e[j] = eps
        num = (X.loss_and_gradient(lay, theta + e, x, z, y, w)[0]
               - X.loss_and_gradient(lay, theta - e, x, z, y, w)[0]) / (2 * eps)
        assert abs(num - grad[j]) < 1e-4 * max(1.0, abs(num))


def test_spark_scoring_equals_numpy_forward_with_missing_values(spark):
    table = _table(spark)
    model = X.train_mixture(table.select("x", "z", F.col("label").alias("y"), "fold"), 1, rounds=5)[0]
    rows = table.select("bag_id", "x", "z", *X.score_columns(model)).collect()
    x = X.as_matrix(pd.Series([r["x"] for r in rows]), model.layout.d)
    z = X.as_matrix(pd.Series([r["z"] for r in rows]), model.layout.a)
    la, lb, g, p = model.predict_numpy(x, z)
    for name, want in (("image_logit", la), ("attribute_logit", lb), ("gate", g), ("p1", p)):
        got = np.array([r[name] for r in rows])
        assert np.max(np.abs(got - want)) < 1e-9, name


def test_resumed_training_equals_uninterrupted(spark, tmp_path):
    table = _table(spark).select("x", "z", F.col("label").alias("y"), "fold")
    straight = X.train_mixture(table, 5, rounds=8)
    saved = {}

    def keep(state, metrics):
        if state.round == 3:
            saved["json"] = state.to_json()
    X.train_mixture(table, 5, rounds=3, on_round=keep)
    resumed = X.train_mixture(table, 5, rounds=8, resume=X.TrainState.from_json(saved["json"]))
    for a, b in zip(straight, resumed):
        assert a.best_round == b.best_round
        assert np.allclose(a.theta, b.theta, atol=1e-12)


def test_fit_logs_rounds_and_resumes_from_its_folder(spark, sf001):
    root = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"bagspark-test-{uuid.uuid4().hex}")
    first = EX.fit_mixture_of_experts(spark, sf001, rounds=4, run_root=root).collect()
    from bagspark.sources.run_store import RunStore
    store = RunStore(spark, root)
    lines = store.metric_table().collect()
    assert sorted({r["epoch"] for r in lines}) == [1, 2, 3, 4]
    assert {r["metric"] for r in lines} == set(EX.METRICS)
    # a second call on the same folder resumes after the last logged round and trains no further
    again = EX.fit_mixture_of_experts(spark, sf001, rounds=4, run_root=root).collect()
    assert sorted((r["bag_id"], round(r["p1"], 12)) for r in first) == \
        sorted((r["bag_id"], round(r["p1"], 12)) for r in again)
    test_bags = EX.mixture_table(spark, sf001).filter("cohort = 'testset'").count()
    assert len(first) == test_bags
    assert all(0.0 <= r["p1"] <= 1.0 and r["predicted"] == int(r["p1"] > 0.5) for r in first)


def test_training_goes_on_from_the_kept_model_with_its_saved_settings(spark, sf001, tmp_path):
    import pytest
    root = str(tmp_path / "stopped")
    rows = {r["epoch"]: r.asDict() for r in EX.resume_mixture_training(spark, sf001, 5, 3, lr=0.1, run_root=root).collect()}
    straight = EX.fit_mixture(spark, sf001, rounds=5, lr=0.1, run_root=str(tmp_path / "straight"))[1].metric_table().collect()
    assert sorted(rows) == [1, 2, 3, 4, 5] and [rows[e]["resumed"] for e in range(1, 6)] == [False] * 3 + [True] * 2
    for r in straight:
        got = rows[r["epoch"]][r["metric"]]
        assert r["epoch"] > 3 or abs(got - r["value"]) < 1e-9
    best = -1.0
    for e in range(1, 6):
        assert rows[e]["saved"] == (rows[e]["val_accuracy"] >= best)
        best = max(best, rows[e]["val_accuracy"])
        assert abs(rows[e]["train_accuracy"] - (rows[e]["train_tpr"] + rows[e]["train_tnr"]) / 2) < 1e-12
        assert rows[e]["learning_rate"] == 0.1
    with pytest.raises(ValueError, match="trained with"):
        EX.resume_mixture(spark, sf001, root, 6, strict=True, lr=0.2)
    with pytest.warns(UserWarning, match="own settings"):
        EX.resume_mixture(spark, sf001, root, 6, lr=0.2)


def test_quality_is_measured_on_bags_that_fitting_never_sees(spark, sf001):
    row = EX.fit_mixture_of_experts_quality(spark, sf001, rounds=3).first()
    n = EX.training_rows(spark, sf001).count()
    assert row.n_held_out == -(-n // 5) and row.n_train == n - row.n_held_out
    assert row.tp + row.fp + row.tn + row.fn == row.n_held_out
    assert abs(row.balanced_accuracy - (row.tp / (row.tp + row.fn) + row.tn / (row.tn + row.fp)) / 2) < 1e-12


def test_cross_validation_laws(spark, sf001):
    folds = EX.cross_validate_mixture(spark, sf001, rounds=3).collect()
    n_rows = EX.training_rows(spark, sf001).count()
    assert sorted(r["fold"] for r in folds) == list(range(5))
    assert all(r["n_train"] + r["n_val"] == n_rows for r in folds)
    sizes = [r["n_val"] for r in folds]
    assert max(sizes) - min(sizes) <= 1
    assert all(r["val_ba"] is None or 0.0 <= r["val_ba"] <= 1.0 for r in folds)
    assert all(0 <= r["best_round"] <= 3 for r in folds)


def test_score_mixture_mixes_expert_probabilities(spark, sf001):
    rows = EX.score_mixture(spark, sf001, rounds=3).collect()
    assert len(rows) == EX.mixture_table(spark, sf001).count()
    assert len({r["bag_id"] for r in rows}) == len(rows)

    def sig(v):
        return 1.0 / (1.0 + np.exp(-v))
    for r in rows:
        want = r["gate"] * sig(r["image_logit"]) + (1 - r["gate"]) * sig(r["attribute_logit"])
        assert abs(r["p1"] - want) < 1e-12 and abs(r["p0"] + r["p1"] - 1.0) < 1e-12
        assert 0.0 <= r["gate"] <= 1.0 and r["predicted"] == int(r["p1"] > 0.5)


def test_score_mixture_fits_on_the_bag_table_that_it_scores(spark, sf001, monkeypatch):
    fit, train, plans, partitions = EX._fit, EX._train, [], []

    def watched(spark, train, *settings):
        plans.append(train._jdf.queryExecution().executedPlan().toString())
        return fit(spark, train, *settings)
    def trained(spark, table, *settings):
        partitions.append(table.rdd.getNumPartitions())
        return train(spark, table, *settings)
    monkeypatch.setattr(EX, "_fit", watched)
    monkeypatch.setattr(EX, "_train", trained)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    scored = EX.score_mixture(spark, sf001, rounds=1)
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    assert partitions == [1]  # a small table stays in one partition, whatever the number of shuffle partitions
    assert "FileScan" not in scored._jdf.queryExecution().executedPlan().toString()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_score_mixture_of_odd_rows(spark, tmp_path):
    """Made-up bags: one without embeddings, one without a patient, repeated and contradicting patients, null ids and attributes."""
    patients = [(f"P{i}", i % 2, "F", "1/2/1950", 10.0 + i, "trainset") for i in range(20)]
    patients += [patients[0], ("P1", 0, "M", "1/2/1950", 3.0, "trainset"), ("P30", 1, "F", "1/2/1950", 5.0, "trainset"),
                 (None, 1, "F", "1/2/1950", 5.0, "trainset"), ("P40", -1, None, None, None, "testset")]
    vectors = [(f"P{i}", [float(i % 2), float(i), 1.0]) for i in (*range(20), 0, 40, 50)] + [("P30", None), (None, [1.0, 2.0, 3.0])]
    spark.createDataFrame(patients, "id string, label int, gender string, dob string, lymph_count double, cohort string").write.parquet(f"{tmp_path}/patients.parquet")
    spark.createDataFrame([(i, *v) for i, v in enumerate(vectors)], "image_id long, bag_id string, embedding array<double>").write.parquet(
        f"{tmp_path}/instance_embeddings.parquet")
    rows = {r["bag_id"]: r for r in EX.score_mixture(spark, str(tmp_path), rounds=1).collect()}
    assert sorted(rows) == sorted(f"P{i}" for i in (0, *range(2, 20), 40))
    assert rows["P40"]["label"] == -1 and all(0 <= r["p1"] <= 1 for r in rows.values())


def test_cross_validated_score_summarizes_the_folds(spark, sf001):
    folds = [r["val_ba"] for r in EX.cross_validate_mixture(spark, sf001, rounds=3).collect()]
    summary = EX.cross_validated_mixture_score(spark, sf001, rounds=3).collect()[0]
    scores = np.array([v for v in folds if v is not None])
    assert summary["n_folds"] == len(scores)
    assert summary["mean_val_ba"] > 0.5          # better than chance on held-out folds
    assert abs(summary["mean_val_ba"] - scores.mean()) < 1e-12
    assert abs(summary["std_val_ba"] - scores.std()) < 1e-12


def test_mix_modes(spark):
    rows = [(0.3, -1.2, 0.25), (-2.0, 3.0, 0.9), (0.0, 0.0, 0.5), (4.0, -4.0, 0.0)]
    df = spark.createDataFrame(rows, "image_logit double, attribute_logit double, gate double")

    def sig(v):
        return 1.0 / (1.0 + np.exp(-v))
    prob = X.mix_experts(df, "probability").collect()
    shared = X.mix_experts(df, "shared").collect()
    for (la, lb, g), p, s in zip(rows, prob, shared):
        assert abs(p["p1"] - (g * sig(la) + (1 - g) * sig(lb))) < 1e-12 and abs(p["p0"] + p["p1"] - 1) < 1e-12
        assert abs(s["p1"] - (g * sig(la) + (1 - g) * sig(lb))) < 1e-12
        assert abs(s["p0"] - (g * 0.5 + (1 - g) * sig(lb))) < 1e-12
        assert s["predicted"] == int(g > 0 and la > 0)      # only the image logit can decide the class
    import pytest
    with pytest.raises(ValueError):
        X.mix_experts(df, "other")
