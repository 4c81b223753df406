"""A gated mixture of two experts for bag classification, trained on Spark.

* the image expert is a logistic model of the bag's pooled embedding x;
* the attribute expert is a logistic model of the bag attributes z;
* the gate g = sigmoid(w_g . [x, z] + b_g) weighs them:
  p1 = g * sigmoid(image logit) + (1 - g) * sigmoid(attribute logit).

Inputs are standardized with means and deviations of each model's training
rows; a missing element (null or NaN) is replaced by that mean, so it adds
nothing to any logit.  Training minimises the class-weighted mean log loss
with full-batch Adam.  One round is one pass over the bag table: every
partition computes partial gradients and validation counts with NumPy, and
Spark sums them position by position in a grouped aggregate, so only
model-sized rows reach the driver however many partitions there are.

Several models (one per cross-validation fold) train in the same pass: a row
whose ``fold`` is m validates model m and trains every other model; a row
with a fold outside 0..n_models-1 trains all of them.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-7
# Per-model statistics appended after the gradient in each partial-sum vector.
COUNTS = ("tp", "fp", "tn", "fn")
STATS = tuple(f"{part}_{name}" for part in ("train", "val") for name in ("n", "loss", "weight", *COUNTS))


@dataclass
class Layout:
    """Positions of the parameter blocks in one flat vector."""
    d: int
    a: int

    @property
    def size(self) -> int:
        return (self.d + 1) + (self.a + 1) + (self.d + self.a + 1)

    def split(self, theta: np.ndarray):
        d, a = self.d, self.a
        wa, ba = theta[:d], theta[d]
        o = d + 1
        wb, bb = theta[o:o + a], theta[o + a]
        o += a + 1
        wg, bg = theta[o:o + d + a], theta[o + d + a]
        return wa, ba, wb, bb, wg, bg

    def penalized(self) -> np.ndarray:
        """Mask of weights (not biases) that weight decay applies to."""
        m = np.ones(self.size)
        m[self.d] = 0
        m[self.d + 1 + self.a] = 0
        m[-1] = 0
        return m


def _sigmoid(v):
    return 1.0 / (1.0 + np.exp(-np.clip(v, -60, 60)))


def forward(layout: Layout, theta: np.ndarray, x: np.ndarray, z: np.ndarray):
    """Image logit, attribute logit, gate and mixed probability of class 1."""
    wa, ba, wb, bb, wg, bg = layout.split(theta)
    la = x @ wa + ba
    lb = z @ wb + bb
    g = _sigmoid(np.concatenate([x, z], axis=1) @ wg + bg)
    p = g * _sigmoid(la) + (1 - g) * _sigmoid(lb)
    return la, lb, g, p


def loss_and_gradient(layout: Layout, theta, x, z, y, w):
    """Weighted log-loss sum and its gradient."""
    la, lb, g, p = forward(layout, theta, x, z)
    sa, sb = _sigmoid(la), _sigmoid(lb)
    p = np.clip(p, EPS, 1 - EPS)
    loss = -np.sum(w * (y * np.log(p) + (1 - y) * np.log(1 - p)))
    dp = -w * (y / p - (1 - y) / (1 - p))
    dla = dp * g * sa * (1 - sa)
    dlb = dp * (1 - g) * sb * (1 - sb)
    dlg = dp * (sa - sb) * g * (1 - g)
    xz = np.concatenate([x, z], axis=1)
    grad = np.concatenate([x.T @ dla, [dla.sum()], z.T @ dlb, [dlb.sum()], xz.T @ dlg, [dlg.sum()]])
    return loss, grad


def row_stats(part: str, p, y, w) -> dict[str, float]:
    """Rows, weighted log-loss sum, weight and confusion counts of the ``part`` rows with probabilities ``p``."""
    pc = np.clip(p, EPS, 1 - EPS)
    pred = p > 0.5
    return {f"{part}_n": len(y), f"{part}_weight": w.sum(),
            f"{part}_loss": -np.sum(w * (y * np.log(pc) + (1 - y) * np.log(1 - pc))),
            f"{part}_tp": np.sum(pred & (y == 1)), f"{part}_fp": np.sum(pred & (y == 0)),
            f"{part}_tn": np.sum(~pred & (y == 0)), f"{part}_fn": np.sum(~pred & (y == 1))}


def as_matrix(series: pd.Series, width: int) -> np.ndarray:
    """Rows of a list column as a float matrix; null rows and elements become NaN."""
    values = series.to_numpy()
    if len(values) and all(v is not None and len(v) == width for v in values):
        return np.stack(values).astype(np.float64)
    out = np.full((len(values), width), np.nan)
    for i, v in enumerate(values):
        if v is not None:
            row = np.asarray(v, dtype=np.float64)[:width]
            out[i, :len(row)] = row
    return out


def _standardize(raw: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    return np.nan_to_num((raw - mean) / std, nan=0.0, posinf=0.0, neginf=0.0)


def _long_rows(per_model: dict[int, np.ndarray]) -> pd.DataFrame:
    models, positions, values = [], [], []
    for m, vec in per_model.items():
        models.append(np.full(len(vec), m, dtype=np.int32))
        positions.append(np.arange(len(vec), dtype=np.int32))
        values.append(vec)
    return pd.DataFrame({"model": np.concatenate(models), "pos": np.concatenate(positions),
                         "value": np.concatenate(values)})


LONG_SCHEMA = "model int, pos int, value double"


def partial_sums(pdfs, layout: Layout, thetas: np.ndarray, means, stds, ratio: float) -> pd.DataFrame:
    """One partition's gradient and statistics per model, in long form (model, pos, value)."""
    n_models = thetas.shape[0]
    acc = {m: np.zeros(layout.size + len(STATS)) for m in range(n_models)}
    for pdf in pdfs:
        if len(pdf) == 0:
            continue
        x_raw = as_matrix(pdf["x"], layout.d)
        z_raw = as_matrix(pdf["z"], layout.a)
        y = pdf["y"].to_numpy(dtype=np.float64)
        fold = pdf["fold"].to_numpy()
        w = np.where(y == 1, ratio, 1.0)
        for m in range(n_models):
            x = _standardize(x_raw, means[m][0], stds[m][0])
            z = _standardize(z_raw, means[m][1], stds[m][1])
            tr, va = fold != m, fold == m
            vec = acc[m]
            stats = dict.fromkeys(STATS, 0.0)
            if tr.any():
                _, grad = loss_and_gradient(layout, thetas[m], x[tr], z[tr], y[tr], w[tr])
                vec[:layout.size] += grad
            for part, rows in (("train", tr), ("val", va)):
                if rows.any():
                    stats.update(row_stats(part, forward(layout, thetas[m], x[rows], z[rows])[3], y[rows], w[rows]))
            vec[layout.size:] += np.array([stats[k] for k in STATS], dtype=np.float64)
    return _long_rows(acc)


def moment_sums(pdfs, n_models: int, width: int) -> pd.DataFrame:
    """One partition's per-element count, sum and squared sum of [x, z] over each model's training rows."""
    acc = {m: np.zeros(3 * width) for m in range(n_models)}
    for pdf in pdfs:
        if len(pdf) == 0:
            continue
        xz = as_matrix(pdf["xz"], width)
        fold = pdf["fold"].to_numpy()
        present = ~np.isnan(xz)
        values = np.where(present, xz, 0.0)
        for m in range(n_models):
            tr = fold != m
            acc[m] += np.concatenate([present[tr].sum(0), values[tr].sum(0), (values[tr] ** 2).sum(0)])
    return _long_rows(acc)


def _reduce(long_rows: DataFrame) -> dict[int, np.ndarray]:
    """Sum the long partial rows per (model, position) in Spark; returns one vector per model."""
    rows = long_rows.groupBy("model", "pos").agg(F.sum("value").alias("value")).collect()
    out: dict[int, dict[int, float]] = {}
    for r in rows:
        out.setdefault(r["model"], {})[r["pos"]] = r["value"]
    return {m: np.array([vals[i] for i in range(len(vals))]) for m, vals in out.items()}


def compute_moments(table: DataFrame, layout: Layout, n_models: int):
    """Training-row means and deviations of x and z for every model (one pass)."""
    width = layout.d + layout.a
    sums = _reduce(table.select(F.concat("x", "z").alias("xz"), "fold").mapInPandas(
        lambda it: iter([moment_sums(it, n_models, width)]), LONG_SCHEMA))
    out = []
    for m in range(n_models):
        vec = sums.get(m, np.zeros(3 * width))
        n, s, ss = vec[:width], vec[width:2 * width], vec[2 * width:]
        mean = np.divide(s, n, out=np.zeros(width), where=n > 0)
        var = np.divide(ss, n, out=np.zeros(width), where=n > 0) - mean ** 2
        std = np.sqrt(np.maximum(var, 0.0))
        std = np.where(std > 1e-9, std, 1.0)
        out.append(((mean[:layout.d], std[:layout.d]), (mean[layout.d:], std[layout.d:])))
    return out


def one_round(table: DataFrame, layout: Layout, thetas: np.ndarray, moments, ratio: float) -> list[dict]:
    """One distributed pass: per-model gradient and statistics at the current parameters."""
    means = [(m[0][0], m[1][0]) for m in moments]
    stds = [(m[0][1], m[1][1]) for m in moments]

    def run(it):
        yield partial_sums(it, layout, thetas, means, stds, ratio)
    sums = _reduce(table.select("x", "z", "y", "fold").mapInPandas(run, LONG_SCHEMA))
    totals = []
    for m in range(thetas.shape[0]):
        vec = sums.get(m, np.zeros(layout.size + len(STATS)))
        t = dict(zip(STATS, vec[layout.size:].tolist()))
        t["grad"] = vec[:layout.size]
        totals.append(t)
    return totals


def balanced_accuracy(tp, fp, tn, fn) -> float | None:
    """Mean of the class rates that are defined; None when neither is."""
    rates = [r for r in class_rates(tp, fp, tn, fn) if r is not None]
    return sum(rates) / len(rates) if rates else None


def class_rates(tp, fp, tn, fn) -> tuple[float | None, float | None]:
    """True positive and true negative rate; None for a label without rows."""
    return (tp / (tp + fn) if tp + fn else None), (tn / (tn + fp) if tn + fp else None)


def round_metrics(totals: dict, lr: float) -> dict[str, float | None]:
    """The logged metrics of one round; accuracy is the mean of the class rates."""
    out: dict[str, float | None] = {"learning_rate": lr}
    for part in ("train", "val"):
        counts = [totals[f"{part}_{c}"] for c in COUNTS]
        weight = totals[f"{part}_weight"]
        out[f"{part}_loss"] = totals[f"{part}_loss"] / weight if weight else None
        out[f"{part}_accuracy"] = balanced_accuracy(*counts)
        out[f"{part}_tpr"], out[f"{part}_tnr"] = class_rates(*counts)
    return out


@dataclass
class MixtureModel:
    """Fitted parameters with the standardization they were fitted under."""
    layout: Layout
    theta: list
    x_mean: list
    x_std: list
    z_mean: list
    z_std: list
    best_round: int = 0
    best_ba: float | None = None
    extra: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"d": self.layout.d, "a": self.layout.a, "theta": self.theta, "x_mean": self.x_mean,
                           "x_std": self.x_std, "z_mean": self.z_mean, "z_std": self.z_std,
                           "best_round": self.best_round, "best_ba": self.best_ba, "extra": self.extra})

    @classmethod
    def from_json(cls, text: str) -> "MixtureModel":
        d = json.loads(text)
        return cls(Layout(d["d"], d["a"]), d["theta"], d["x_mean"], d["x_std"], d["z_mean"], d["z_std"],
                   d["best_round"], d["best_ba"], d.get("extra", {}))

    def predict_numpy(self, x_raw: np.ndarray, z_raw: np.ndarray):
        """Image logit, attribute logit, gate and p1 of raw rows (NaN for missing)."""
        x = _standardize(x_raw, np.asarray(self.x_mean), np.asarray(self.x_std))
        z = _standardize(z_raw, np.asarray(self.z_mean), np.asarray(self.z_std))
        return forward(self.layout, np.asarray(self.theta), x, z)


def _centred_dot(vec: Column, means, weights) -> Column:
    """sum_i (v_i - mean_i) * weight_i over an array column; missing elements add 0."""
    ref = F.arrays_zip(F.array(*[F.lit(float(m)) for m in means]).alias("m"),
                       F.array(*[F.lit(float(w)) for w in weights]).alias("w"))
    term = F.zip_with(vec, ref, lambda v, r: F.coalesce(F.nanvl((v.cast("double") - r["m"]) * r["w"], F.lit(0.0)),
                                                        F.lit(0.0)))
    return F.aggregate(term, F.lit(0.0), lambda s, t: s + t)


def score_columns(model: MixtureModel, x: str = "x", z: str = "z") -> list[Column]:
    """Expert logits, gate and mixed probabilities as built-in column expressions."""
    lay = model.layout
    wa, ba, wb, bb, wg, bg = lay.split(np.asarray(model.theta))
    xm, xs = np.asarray(model.x_mean), np.asarray(model.x_std)
    zm, zs = np.asarray(model.z_mean), np.asarray(model.z_std)
    la = _centred_dot(F.col(x), xm, wa / xs) + F.lit(float(ba))
    lb = _centred_dot(F.col(z), zm, wb / zs) + F.lit(float(bb))
    lg = (_centred_dot(F.col(x), xm, wg[:lay.d] / xs) + _centred_dot(F.col(z), zm, wg[lay.d:] / zs)
          + F.lit(float(bg)))

    g = _sig(lg)
    p1 = g * _sig(la) + (1 - g) * _sig(lb)
    return [la.alias("image_logit"), lb.alias("attribute_logit"), g.alias("gate"), (1 - p1).alias("p0"),
            p1.alias("p1")]


def _sig(c: Column) -> Column:
    return 1 / (1 + F.exp(-c))


MIX_MODES = ("probability", "shared")


def mix_experts(scored: DataFrame, mode: str = "probability") -> DataFrame:
    """Class scores from the expert outputs ``image_logit``, ``attribute_logit`` and ``gate``.

    ``probability`` mixes two class distributions, the form the fit
    optimises: p1 = g * sigmoid(image logit) + (1 - g) * sigmoid(attribute
    logit) and p0 = 1 - p1.  ``shared`` is the original network's formula,
    with the image expert's class logits taken as (0, image logit): score_c =
    g * sigmoid(y_c) + (1 - g) * sigmoid(attribute logit).  There the
    attribute term adds the same amount to both classes, so only the image
    logit decides the class and the scores need not sum to 1.  Either way
    ``predicted`` is 1 when the class-1 score is strictly larger.
    """
    if mode not in MIX_MODES:
        raise ValueError(f"mode must be one of {MIX_MODES}, not {mode!r}")
    g, la, lb = F.col("gate"), F.col("image_logit"), F.col("attribute_logit")
    attribute = (1 - g) * _sig(lb)
    s1 = g * _sig(la) + attribute
    s0 = 1 - s1 if mode == "probability" else g * F.lit(0.5) + attribute
    return (scored.withColumn("p0", s0).withColumn("p1", s1)
            .withColumn("predicted", (F.col("p1") > F.col("p0")).cast("int")))


@dataclass
class AdamState:
    m: np.ndarray
    v: np.ndarray
    t: int = 0

    def step(self, theta, grad, lr, b1=0.9, b2=0.999, eps=1e-8):
        self.t += 1
        self.m = b1 * self.m + (1 - b1) * grad
        self.v = b2 * self.v + (1 - b2) * grad * grad
        mh = self.m / (1 - b1 ** self.t)
        vh = self.v / (1 - b2 ** self.t)
        return theta - lr * mh / (np.sqrt(vh) + eps)


def initial_theta(layout: Layout, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, 0.01, layout.size)


@dataclass
class TrainState:
    """Everything needed to continue training after round ``round``."""
    round: int
    thetas: np.ndarray
    adam: list
    best: list
    moments: list

    def to_json(self) -> str:
        return json.dumps({
            "round": self.round, "thetas": self.thetas.tolist(),
            "adam": [{"m": a.m.tolist(), "v": a.v.tolist(), "t": a.t} for a in self.adam],
            "best": [{"round": b["round"], "ba": b["ba"], "theta": list(b["theta"])} for b in self.best],
            "moments": [[[mm.tolist() for mm in part] for part in m] for m in self.moments]})

    @classmethod
    def from_json(cls, text: str) -> "TrainState":
        d = json.loads(text)
        return cls(d["round"], np.asarray(d["thetas"]),
                   [AdamState(np.asarray(a["m"]), np.asarray(a["v"]), a["t"]) for a in d["adam"]],
                   [{"round": b["round"], "ba": b["ba"], "theta": np.asarray(b["theta"])} for b in d["best"]],
                   [tuple(tuple(np.asarray(mm) for mm in part) for part in m) for m in d["moments"]])


def _step(state: TrainState, totals: list[dict], lr: float, decay: np.ndarray) -> None:
    """Move every model one optimizer step along its mean gradient."""
    for m, t in enumerate(totals):
        if t["train_weight"]:
            grad = t["grad"] / t["train_weight"] + decay * state.thetas[m]
            state.thetas[m] = state.adam[m].step(state.thetas[m], grad, lr)


def train_mixture(table: DataFrame, n_models: int, rounds: int = 60, lr: float = 0.05, ratio: float = 2.0,
                  seed: int = 42, weight_decay: float = 1e-3, resume: TrainState | None = None,
                  from_kept: bool = False,
                  on_round: Callable[[TrainState, list[dict]], None] | None = None) -> list[MixtureModel]:
    """Fit ``n_models`` mixtures on ``table`` (x, z, y, fold) in ``rounds`` Adam steps.

    Round r evaluates the parameters after r steps (round 0 is the start)
    and then takes step r + 1, so the state after round r holds exactly what
    round r + 1 needs, whether training continues now or resumes later.  Each model keeps the
    round with the highest validation balanced accuracy, the latest winning
    ties; the untrained start is never kept once a step was taken, and a model
    without validation rows keeps the last round.  After every
    round ``on_round`` receives the state and the per-model metrics, which
    lets a caller log them and later pass the state back as ``resume``.  With
    ``from_kept`` a resumed run goes on from each kept model with a fresh
    optimizer, instead of from where it stopped.
    """
    first = table.select(F.size("x").alias("d"), F.size("z").alias("a")).filter(F.col("d") > 0).first()
    if first is None:
        raise ValueError("no rows with an embedding to train on")
    layout = Layout(int(first["d"]), int(first["a"]))

    def fresh() -> list[AdamState]:
        return [AdamState(np.zeros(layout.size), np.zeros(layout.size)) for _ in range(n_models)]

    decay = layout.penalized() * weight_decay
    if resume is None:
        moments = compute_moments(table, layout, n_models)
        base = initial_theta(layout, seed)
        state = TrainState(-1, np.stack([base.copy() for _ in range(n_models)]), fresh(),
                           [{"round": -1, "ba": None, "theta": base.copy()} for _ in range(n_models)], moments)
    else:
        state = resume
        if from_kept and state.round < rounds:
            state.thetas, state.adam = np.stack([np.array(b["theta"]) for b in state.best]), fresh()
            _step(state, one_round(table, layout, state.thetas, state.moments, ratio), lr, decay)
    for r in range(state.round + 1, rounds + 1):
        totals = one_round(table, layout, state.thetas, state.moments, ratio)
        metrics = []
        for m, t in enumerate(totals):
            logged = round_metrics(t, lr)
            ba, best = logged["val_accuracy"], state.best[m]
            if best["round"] < 1 or t["val_n"] == 0 or (ba is not None and (best["ba"] is None or ba >= best["ba"])):
                state.best[m] = {"round": r, "ba": ba, "theta": state.thetas[m].copy()}
            metrics.append({"model": m, "round": r, "n_train": int(t["train_n"]), "n_val": int(t["val_n"]), **logged})
        _step(state, totals, lr, decay)
        state.round = r
        if on_round is not None:
            on_round(state, metrics)
    models = []
    for m in range(n_models):
        (xm, xs), (zm, zs) = state.moments[m]
        b = state.best[m]
        models.append(MixtureModel(layout, list(map(float, b["theta"])), xm.tolist(), xs.tolist(), zm.tolist(),
                                   zs.tolist(), int(b["round"]), b["ba"], {"trained_at": time.time()}))
    return models
