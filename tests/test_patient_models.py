"""Classifiers on bag features against direct NumPy calculations on the same tables."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bagspark.operators import boosting, expectation, neighbours, propagation
from bagspark.operators.expectation import rounds_of_expectation
from bagspark.operators.propagation import propagate
from bagspark.plans import bag_features, patient_models, tabular_models


@pytest.fixture(scope="module")
def bags(spark, sf001):
    """Scaled features of labelled training bags and of test bags, as lists of (id, label, vector)."""
    rows = [r for r in bag_features.minmax_scale_features(spark, sf001).collect() if all(v is not None for v in r.scaled)]
    part = lambda cohort, labels: [(r.bag_id, r.label, np.array(r.scaled)) for r in rows if r.cohort == cohort and r.label in labels]
    return part("trainset", (0, 1)), part("testset", (0, 1, -1))


def nearest(own, points, k):
    return sorted((float(np.linalg.norm(x - own[2])), i) for i, _, x in points if i != own[0])[:k]


def test_discriminant_analysis(spark, sf001, bags):
    train, test = bags
    x, y = np.array([b[2] for b in train]), np.array([b[1] for b in train])
    means = [x[y == c].mean(0) for c in (0, 1)]
    scatter = [(x[y == c] - means[c]).T @ (x[y == c] - means[c]) for c in (0, 1)]
    eye = 0.001 * np.eye(x.shape[1])
    models = {"linear": [(scatter[0] + scatter[1]) / (len(x) - 2) + eye] * 2, "quadratic": [scatter[c] / ((y == c).sum() - 1) + eye for c in (0, 1)]}
    score = lambda s, c, v: math.log((y == c).mean()) - np.linalg.slogdet(s[c])[1] / 2 - (v - means[c]) @ np.linalg.inv(s[c]) @ (v - means[c]) / 2
    got = {r.bag_id: r for r in patient_models.predict_discriminant_analysis(spark, sf001).collect()}
    assert got.keys() == {b[0] for b in test}
    for i, _, v in test:
        for name, s in models.items():
            want = score(s, 1, v) - score(s, 0, v)
            assert got[i][f"{name}_log_odds"] == pytest.approx(want, rel=1e-6, abs=1e-8) and got[i][f"{name}_predicted"] == (want > 0)


def test_nearest_patients(spark, sf001, bags):
    train, test = bags
    labels = {i: label for i, label, _ in train}
    got = {r.bag_id: r for r in patient_models.predict_nearest_patients(spark, sf001).collect()}
    assert got.keys() == {b[0] for b in test}
    for bag in test:
        want = nearest(bag, train, 5)
        assert got[bag[0]].nearest == [i for _, i in want] and got[bag[0]].distances == pytest.approx([d for d, _ in want])
        assert got[bag[0]].n_positive == sum(labels[i] for _, i in want) and got[bag[0]].predicted == (got[bag[0]].n_positive >= 3)


@pytest.mark.parametrize(("n", "k", "pivots"), [(300, 4, 20), (3, 5, 2), (40, 39, 64)])
def test_exact_join_misses_no_neighbour_among_ties_and_copies(spark, n, k, pivots):
    rng = np.random.default_rng(n)
    rows = [(f"b{i}", rng.integers(0, 4, 3).astype(float).tolist() if i % 3 else [1.0, 1.0, 1.0]) for i in range(n)]
    df = spark.createDataFrame(rows, "bag_id string, scaled array<double>")
    got = {}
    for r in sorted(neighbours.nearest(df, df, k, pivots=pivots).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.bag_id, []).append((round(r.distance, 9), r.neighbour))
    points = [(i, 0, np.array(x)) for i, x in rows]
    assert got == {p[0]: [(round(d, 9), i) for d, i in nearest(p, points, k)] for p in points}
    assert neighbours.nearest(df, df.limit(0), k).collect() == []


def test_neighbour_join_makes_no_row_per_compared_pair(spark):
    rows = np.random.default_rng(3).random((3000, 12))
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "bag_id long, scaled array<double>")
    found = neighbours.nearest(df, df, 5)
    plan = found._jdf.queryExecution().toString()
    assert "Join" not in plan and "CoGroup" in plan
    assert found.count() == 15_000


def test_long_paths_need_few_rounds(spark):
    graph = [(f"r{i}", f"r{i + 1}") for i in range(200)] + [("lost", "lost too"), ("lost too", "lost")]
    found = propagate(spark.createDataFrame(graph, "bag_id string, neighbour string"), spark.createDataFrame([("r200", 1)], "bag_id string, p1 int"), max_rounds=1)
    assert {r.bag_id: r.p1 for r in found.collect()} == {f"r{i}": 1.0 for i in range(200)} | {"lost": None, "lost too": None}


def test_blocks_pass_their_values_on(spark, monkeypatch):
    monkeypatch.setattr(propagation, "BLOCK_ROWS", 3)
    graph = [("a", "b"), ("b", "a"), ("b", "one"), ("c", "b"), ("c", "zero"), ("d", "e"), ("e", "d")]
    found = propagate(spark.createDataFrame(graph, "bag_id string, neighbour string"), spark.createDataFrame([("one", 1), ("zero", 0)], "bag_id string, p1 int"))
    assert {r.bag_id: r.p1 for r in found.collect()} == {"a": pytest.approx(1), "b": pytest.approx(1), "c": pytest.approx(0.5), "d": None, "e": None}


def test_label_propagation(spark, sf001, bags):
    train, test = bags
    everyone, open_ids = train + test, [b[0] for b in test]
    pointers = {b[0]: [i for _, i in nearest(b, everyone, 7)] for b in test}
    known = {i: label for i, label, _ in train}
    a, b = np.eye(len(test)), np.zeros(len(test))
    for row, i in enumerate(open_ids):
        for j in pointers[i]:
            if j in known:
                b[row] += known[j] / 7
            else:
                a[row, open_ids.index(j)] -= 1 / 7
    want = dict(zip(open_ids, np.linalg.solve(a, b), strict=True))
    got = {r.bag_id: r.p1 for r in patient_models.propagate_labels(spark, sf001).collect()}
    assert got == pytest.approx(want, abs=1e-6)


def test_rows_without_a_path_to_a_label_end_without_one(spark):
    graph = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "x"), ("d", "c"), ("d", "y"), ("x", "a")]
    found = propagate(spark.createDataFrame(graph, "bag_id string, neighbour string"), spark.createDataFrame([("x", 1), ("y", 0)], "bag_id string, p1 int"))
    assert {r.bag_id: r.p1 for r in found.collect()} == {"a": None, "b": None, "c": 1.0, "d": 0.5}


def test_every_stump_is_the_best_split_of_its_round(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=150), rng.integers(0, 5, 150), np.zeros(150)])
    y = ((x[:, 0] + rng.normal(size=150) > 0) ^ (x[:, 1] == 2)).astype(int)
    names = ["a", "b", "c"]
    rows = spark.createDataFrame([(int(label), *map(float, v)) for label, v in zip(y, x, strict=True)], "label int, a double, b double, c double")
    stumps = boosting.fit(rows, names, rounds=6)
    assert len(stumps) == 6
    w = np.full(len(y), 1 / len(y))

    def impurity(column, threshold):
        sides = [[w[side & (y == c)].sum() for c in (0, 1)] for side in (x[:, column] <= threshold, x[:, column] > threshold)]
        return sum(2 * a * b / (a + b) for a, b in sides if a + b), [int(b > a) for a, b in sides]

    for s in stumps:
        best = min(impurity(c, (lo + hi) / 2)[0] for c in range(3) for lo, hi in itertools.pairwise(np.unique(x[:, c])))
        found, sides = impurity(names.index(s.feature), s.threshold)
        assert found == pytest.approx(best, abs=1e-9) and sides == [s.below, s.above]
        wrong = np.where(x[:, names.index(s.feature)] <= s.threshold, s.below, s.above) != y
        assert s.error == pytest.approx(w[wrong].sum()) and s.weight == pytest.approx(math.log((1 - s.error) / s.error))
        w = np.where(wrong, w * (1 - s.error) / s.error, w)
        w /= w.sum()
    votes = [r[0] for r in rows.select(boosting.vote(stumps)).collect()]
    assert np.mean(np.array(votes) == y) > 0.7


def test_boosting_ends_when_a_stump_is_never_or_always_wrong(spark):
    schema = "label int, a double"
    [only] = boosting.fit(spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 4.0)], schema), ["a"])
    assert (only.threshold, only.below, only.above, only.error, only.weight) == (3.0, 0, 1, 0.0, None)
    assert boosting.fit(spark.createDataFrame([(0, 1.0), (1, 1.0)], schema), ["a"]) == []
    assert boosting.fit(spark.createDataFrame([], schema), ["a"]) == []


def test_bagged_predictions(spark, sf001, bags):
    train, test = bags
    first, again = ({r.bag_id: tuple(r) for r in patient_models.bagged_predictions(spark, sf001).collect()} for _ in range(2))
    assert first == again and first.keys() == {b[0] for b in train + test}
    votes = [first[b[0]][3] for b in train]
    assert 17 <= np.mean(votes) <= 20 and all(first[b[0]][3] == 50 for b in test)
    assert all(r[5] == int(2 * r[4] > r[3]) for r in first.values() if r[3])


def test_calibration_is_the_best_rising_fit(spark, sf001):
    rows = patient_models.calibrate_predictions(spark, sf001).collect()
    train = sorted((r.log_odds, r.label, r.probability) for r in rows if r.cohort == "trainset")
    blocks = []
    for score, label, _ in train:  # pool adjacent violators
        blocks.append([label, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n]
    want = [total / n for total, n in blocks for _ in range(n)]
    assert [p for *_, p in train] == pytest.approx(want)
    scores = [s for s, *_ in train]
    for r in rows:
        if r.cohort == "testset":
            assert r.fold is None and r.probability == pytest.approx(np.interp(r.log_odds, scores, want))
    expected = {r.bag_id: r.log_odds for r in tabular_models.predict_gaussian_nb(spark, sf001).collect()}
    assert {r.bag_id: r.log_odds for r in rows if r.cohort == "testset"} == pytest.approx(expected)


def test_expectation_never_lowers_the_likelihood(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        x, z = rng.normal(size=3), rng.normal(size=2)
        logit = 3 * x[0] if z[1] > 0 else 3 * z[0]
        rows.append((x.tolist(), [None if i % 50 == 0 else float(z[0]), float(z[1])], int(rng.random() < 1 / (1 + math.exp(-logit)))))
    table = spark.createDataFrame(rows, "x array<double>, z array<double>, y int")
    fitting = rounds_of_expectation(table)
    found = [next(fitting) for _ in range(6)]
    fitting.close()
    likelihoods = [v for _, v in found]
    assert all(b >= a - 1e-6 * abs(a) for a, b in itertools.pairwise(likelihoods)) and likelihoods[-1] > likelihoods[0] + 1
    x, z, y = (np.array([[np.nan if v is None else v for v in np.atleast_1d(r[k])] for r in rows], float) for k in range(3))
    _, _, gate, p = found[-1][0].predict_numpy(x, z)
    assert np.mean((p > 0.5) == (y[:, 0] == 1)) > 0.7
    with pytest.raises(ValueError, match="both labels"):
        next(rounds_of_expectation(table.where("y = 1")))


def test_no_task_of_a_mixture_round_reads_more_than_its_rows(spark, monkeypatch):
    monkeypatch.setattr(expectation, "ROWS_PER_TASK", 50)
    parts, fit = [], expectation._logistic
    monkeypatch.setattr(expectation, "_logistic", lambda rows, *rest: parts.append(max(rows.rdd.mapPartitions(lambda p: [sum(1 for _ in p)]).collect())) or fit(rows, *rest))
    table = spark.range(200).coalesce(1).select(F.array(F.rand(1), F.rand(2)).alias("x"), F.array(F.rand(3)).alias("z"), (F.col("id") % 2).cast("int").alias("y"))
    next(rounds_of_expectation(table))
    assert len(parts) == 3 and max(parts) <= 60


def test_neighbour_graph_finds_nine_tenths_of_the_true_neighbours(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16)) * 2
    vectors = np.concatenate([centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16)), np.ones((300, 16))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "image_id long, embedding array<float>")
    got = neighbours.neighbour_graph(rows, k=10, cell_size=200).collect()
    vectors = vectors.astype(np.float32).astype(float)
    d = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    limit = np.sort(d, axis=1)[:, 9]
    assert len(got) == 10 * len(vectors) == len({(r.image_id, r.neighbour) for r in got})
    assert all(r.distance == pytest.approx(d[r.image_id, r.neighbour], abs=1e-6) for r in got)
    assert np.mean([r.distance <= limit[r.image_id] + 1e-6 for r in got]) >= 0.9
