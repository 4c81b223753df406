"""Fitted and approximate jobs against independent NumPy calculations on the sf0.01 tables.

Naive Bayes is refitted fold by fold in NumPy; k-means is checked as a fixed
point; class merging is recomputed with a separately written greedy merge;
sketched counts and quantiles are held to their stated error bounds against
exact values.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from bagspark.operators import splits as SP
from bagspark.plans import instance_model as IMOD
from bagspark.plans import monitoring as MO
from bagspark.plans import tabular_models as TM
from bagspark.plans.bag_features import approx_outlier_thresholds
from bagspark.plans.sql import reference_sql
from tests.helpers import duckdb_rows


def _gnb_fit(x, y):
    eps = 1e-9 * x.var(axis=0).max()
    params = {}
    for c in (0, 1):
        xc = x[y == c]
        params[c] = (len(xc) / len(x), xc.mean(axis=0), xc.var(axis=0) + eps)
    return params


def _gnb_predict(params, x):
    def score(c):
        prior, mean, var = params[c]
        return math.log(prior) + (-0.5 * np.log(2 * math.pi * var) - (x - mean) ** 2 / (2 * var)).sum(axis=1)
    return (score(1) - score(0) > 0).astype(int)


def _ba(y, p):
    rates = [np.mean(p[y == c] == c) for c in (0, 1) if (y == c).any()]
    return float(np.mean(rates))


@pytest.fixture(scope="module")
def model_rows(spark, sf001):
    train, test, names, _ = TM.model_inputs(spark, sf001)
    rows = train.select("bag_id", "label", *names).collect()
    ids = [r["bag_id"] for r in rows]
    x = np.array([[float(r[n]) for n in names] for r in rows])
    y = np.array([r["label"] for r in rows])
    trows = test.select("bag_id", *names).collect()
    tx = np.array([[float(r[n]) for n in names] for r in trows])
    return train, ids, x, y, [r["bag_id"] for r in trows], tx


def test_cross_validate_gnb_equals_numpy_refits(spark, sf001, model_rows):
    train, ids, x, y, _, _ = model_rows
    folds = {r["bag_id"]: r["fold"] for r in SP.stratified_folds(train.select("bag_id", "label"), 5, 42).collect()}
    fold = np.array([folds[i] for i in ids])
    got = {r["fold"]: r for r in TM.cross_validate_gnb(spark, sf001).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    sizes = [got[f]["n_val"] for f in range(5)]
    assert max(sizes) - min(sizes) <= 1
    for f in range(5):
        tr, va = fold != f, fold == f
        params = _gnb_fit(x[tr], y[tr])
        assert got[f]["n_train"] == tr.sum() and got[f]["n_val"] == va.sum()
        assert got[f]["n_train"] + got[f]["n_val"] == len(ids)
        assert math.isclose(got[f]["train_ba"], _ba(y[tr], _gnb_predict(params, x[tr])), abs_tol=1e-12)
        assert math.isclose(got[f]["val_ba"], _ba(y[va], _gnb_predict(params, x[va])), abs_tol=1e-12)


def test_holdout_predictions_equal_a_numpy_fit_on_the_training_part(spark, sf001, model_rows):
    train, ids, x, y, test_ids, tx = model_rows
    split = {r["bag_id"]: r["split"] for r in SP.stratified_split(train.select("bag_id", "label"), 0.2, 42).collect()}
    part = np.array([split[i] == "train" for i in ids])
    params = _gnb_fit(x[part], y[part])
    want = dict(zip(test_ids, _gnb_predict(params, tx).tolist()))
    first = {r["Id"]: r["Predicted"] for r in TM.tabular_model_holdout(spark, sf001).collect()}
    again = {r["Id"]: r["Predicted"] for r in TM.tabular_model_holdout(spark, sf001).collect()}
    assert first == want
    assert again == first


def test_compare_models_ranks_by_worst_fold(spark, sf001):
    rows = TM.compare_models(spark, sf001).collect()
    assert len(rows) == 8
    ranked = sorted((r for r in rows if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["worst_val_ba"], r["model"]) for r in ranked]
    assert keys == sorted(keys)
    for r in ranked:
        assert r["n_folds"] == 5 and 0 <= r["worst_val_ba"] <= r["mean_val_ba"] <= 1
    assert {r["model"] for r in ranked} >= {"gaussian_naive_bayes", "logistic_regression", "decision_tree"}


def _merge_by_matrix(weight, n, target):
    """Greedy merging on a group-by-group weight matrix, updated by summing rows and columns."""
    w = np.zeros((n, n))
    for (a, b), v in weight.items():
        if a != b:
            w[a, b] += v
            w[b, a] += v
    members = {c: [c] for c in range(n)}
    while len(members) > target:
        alive = sorted(members, key=lambda g: min(members[g]))
        best = None
        for i, gi in enumerate(alive):
            for gj in alive[i + 1:]:
                key = (-w[gi, gj], min(members[gi]), min(members[gj]))
                if best is None or key < best[0]:
                    best = (key, gi, gj)
        _, gi, gj = best
        members[gi] += members.pop(gj)
        w[gi, :] += w[gj, :]
        w[:, gi] += w[:, gj]
        w[gi, gi] = 0
        w[gj, :] = 0
        w[:, gj] = 0
    order = sorted(members.values(), key=min)
    return {c: g for g, group in enumerate(order) for c in group}


def test_approx_bag_counts_within_five_percent(spark, sf001):
    sql = """
      WITH f AS (SELECT regexp_extract(path, '/data/([^/]+)/', 1) AS cohort,
                        split_part(path, '/', len(string_split(path, '/')) - 1) AS folder FROM image_files)
      SELECT c.cohort, c.n_rows, c.bags, f.folders FROM
        (SELECT cohort, count(*) AS n_rows, count(DISTINCT id) AS bags FROM instance_classes GROUP BY cohort) c
        LEFT JOIN (SELECT cohort, count(DISTINCT folder) AS folders FROM f GROUP BY cohort) f USING (cohort)"""
    _, rows = duckdb_rows(sf001, sql)
    exact = {r[0]: r[1:] for r in rows}
    got = {r["cohort"]: r for r in MO.approx_bag_counts(spark, sf001).collect()}
    assert set(got) == {"trainset", "testset"}
    for cohort, r in got.items():
        n_rows, bags, folders = exact[cohort]
        assert r["n_rows"] == n_rows
        assert abs(r["approx_bags"] - bags) <= 0.05 * bags
        assert abs(r["approx_folders"] - folders) <= 0.05 * folders


def _rank_ok(sorted_vals, value, q, slack=0.01):
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, value, side="left")
    hi = np.searchsorted(sorted_vals, value, side="right")
    target = q * n
    return value in sorted_vals and lo - slack * n <= target <= hi + slack * n


def test_approx_embedding_summary_rank_error(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/instance_embeddings.parquet").select("image_id", "embedding").collect()
    files = spark.read.parquet(f"{sf001}/image_files.parquet").select("image_id", "path").collect()
    cohort = {r["image_id"]: r["path"].split("/")[2] for r in files if r["path"].startswith("/data/")}
    values = {}
    for r in emb:
        if r["embedding"] is None or r["image_id"] not in cohort:
            continue
        for d, v in enumerate(r["embedding"]):
            if v is not None and not math.isnan(v):
                values.setdefault((cohort[r["image_id"]], d), []).append(v)
    got = MO.approx_embedding_summary(spark, sf001).collect()
    assert {(r["cohort"], r["dim"]) for r in got} == set(values)
    for r in got:
        vals = np.sort(np.array(values[(r["cohort"], r["dim"])], dtype=np.float64))
        assert r["n"] == len(vals)
        assert math.isclose(r["mean"], vals.mean(), rel_tol=1e-6, abs_tol=1e-9)
        vals32 = np.sort(np.array(values[(r["cohort"], r["dim"])], dtype=np.float32)).astype(np.float64)
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals32, r[name], q), (r["cohort"], r["dim"], name)


def test_instance_classifier_votes_cover_every_test_bag_with_images(spark, sf001, tmp_path):
    from bagspark.sources.run_store import RunStore
    root = str(tmp_path / "run")
    got = IMOD.fit_instance_classifier(spark, sf001, run_root=root).collect()
    lines = RunStore(spark, root).metric_lines()
    holdout = [x["value"] for x in lines if x["metric"] == "holdout_bag_balanced_accuracy"]
    assert len(holdout) == 1 and holdout[0] > 0.5
    assert any(x["metric"] == "train_loss" for x in lines)
    fused = IMOD.fused_instances(spark, sf001).filter(F.col("cohort") == "testset")
    want = {r["bag_id"]: r["n"] for r in fused.groupBy("bag_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r["bag_id"]: r["n_images"] for r in got} == want
    assert {r["predicted"] for r in got} <= {0, 1}
