"""Jobs that fit and score the gated mixture of experts on pooled bag embeddings.

The bag table has one row per clean bag with a pooled embedding: the
element-wise mean of its non-null instance embeddings (one hash aggregate
with map-side partial sums, so a huge bag never lands in one task) joined to
its scaled attributes.  Training reads that table once per round; it is
checkpointed to the shared folder first, so a lost executor recomputes
nothing upstream of it.
"""

from __future__ import annotations

import hashlib
import json
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bagspark.functions.annotations import DEFAULT_AS_OF
from bagspark.operators import bags as B
from bagspark.operators import evaluation as E
from bagspark.operators import experts as X
from bagspark.operators import splits as SP
from bagspark.operators.expectation import rounds_of_expectation
from bagspark.session import checkpoint_root, work_path
from bagspark.sources import annotations as A
from bagspark.sources.run_store import RunStore, now_utc
from bagspark.sources.sinks import write_snapshot
from bagspark.sources.tables import persist_sized, read_table

ATTRIBUTES = ("gender_f", "count_scaled", "age_scaled")
DEFAULT_ROUNDS = 40
DEFAULT_LR = 0.05


def mixture_table(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """bag_id, cohort, label, x = pooled embedding, z = scaled attributes (nulls kept)."""
    emb = read_table(spark, base, "instance_embeddings").select("bag_id", "embedding")
    pooled = B.mean_pool(emb)
    bags = A.clean_bags(read_table(spark, base, "patients"), as_of)
    return bags.join(pooled, "bag_id").select(
        "bag_id", "cohort", "label", F.col("pooled").alias("x"),
        F.array(*[F.col(a).cast("double") for a in ATTRIBUTES]).alias("z"))


def _stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that training reads every round, and cache it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True).persist()


def _run_id(root: str, name: str) -> str:
    return f"{name}-{hashlib.md5(root.encode()).hexdigest()[:10]}"


METRICS = ("train_loss", "val_loss", "train_accuracy", "val_accuracy", "train_tpr", "train_tnr", "val_tpr", "val_tnr",
           "learning_rate")


def saved_settings(store: RunStore) -> dict | None:
    """The settings under which the run in ``store`` was trained, if it has begun."""
    saved = json.loads(store.last_state() or "null")
    return saved and saved["settings"]


def _train(spark: SparkSession, table: DataFrame, n_models: int, run_root: str, run_ids: list[str],
           rounds: int, lr: float, seed: int, ratio: float = 2.0,
           from_kept: bool = False) -> tuple[list[X.MixtureModel], RunStore]:
    """Train with per-round logging to ``run_root``; continue from its last round if it has one.

    The settings are saved with every round, and a run goes on only under its own.
    """
    store = RunStore(spark, run_root)
    saved = json.loads(store.last_state() or "null")
    settings = {"models": n_models, "lr": lr, "seed": seed, "ratio": ratio}
    if saved and saved["settings"] != settings:
        raise ValueError(f"{run_root} was trained with {saved['settings']}, not {settings}; resume it with its own settings")
    resume = X.TrainState.from_json(saved["state"]) if saved else None

    def log(state: X.TrainState, metrics: list[dict]) -> None:
        stamp = now_utc().isoformat()
        lines = [{"run_id": run_ids[m["model"]], "metric": name, "epoch": m["round"], "value": m[name],
                  "logged_at": stamp}
                 for m in metrics for name in METRICS if m["round"] > 0]
        store.save_round(state.round, json.dumps({"settings": settings, "state": state.to_json()}), lines)

    models = X.train_mixture(table, n_models, rounds=rounds, lr=lr, ratio=ratio, seed=seed, resume=resume,
                             from_kept=from_kept, on_round=log)
    started = now_utc()
    params = [("rounds", str(rounds)), ("lr", str(lr)), ("seed", str(seed)), ("class_weight_ratio", str(ratio))]
    runs = []
    for m, model in enumerate(models):
        store.save_model(run_ids[m], model.to_json())
        runs.append((run_ids[m], "mixture_of_experts", started, "finished",
                     _run_id(run_root, "mixture-cv") if n_models > 1 else None, m if n_models > 1 else None,
                     [{"name": k, "value": v} for k, v in params + [("best_round", str(model.best_round))]]))
    store.finish(runs, upto=rounds)
    return models, store


def training_rows(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Labelled training bags of the bag table."""
    return A.training_bags(mixture_table(spark, base, as_of))


def _fit(spark: SparkSession, train: DataFrame, rounds: int, lr: float, seed: int, run_root: str,
         ratio: float = 2.0, from_kept: bool = False) -> tuple[X.MixtureModel, RunStore]:
    """Fit on the labelled bags ``train`` outside a stratified fifth, which picks the best round."""
    split = SP.stratified_split(train.select("bag_id", "label"), 0.2, seed)
    return fit_on_split(spark, train.join(split.select("bag_id", "split"), "bag_id"), rounds, lr, seed, run_root, ratio, from_kept)


def fit_on_split(spark: SparkSession, parts: DataFrame, rounds: int, lr: float, seed: int, run_root: str,
                 ratio: float = 2.0, from_kept: bool = False) -> tuple[X.MixtureModel, RunStore]:
    """Fit on the bags whose ``split`` is not validation; those that are pick the best round."""
    table = _stable(parts.select(
        "x", "z", F.col("label").alias("y"),
        F.when(F.col("split") == "validation", 0).otherwise(-1).alias("fold")))
    try:
        models, store = _train(spark, table, 1, run_root, [_run_id(run_root, "mixture")], rounds, lr, seed, ratio, from_kept)
    finally:
        table.unpersist()
    return models[0], store


def fit_mixture(spark: SparkSession, base: str, rounds: int = DEFAULT_ROUNDS, lr: float = DEFAULT_LR,
                seed: int = 42, run_root: str | None = None) -> tuple[X.MixtureModel, RunStore]:
    """Fit on the training bags outside a stratified fifth, which picks the best round."""
    return _fit(spark, training_rows(spark, base), rounds, lr, seed, run_root or work_path(spark, "fit_mixture_of_experts"))


def resume_mixture(spark: SparkSession, base: str, run_root: str, rounds: int, strict: bool = False,
                   **settings: float) -> tuple[X.MixtureModel, RunStore]:
    """Train the stopped run in ``run_root`` up to ``rounds``, from the model it kept and with its saved settings.

    Other ``settings`` (lr, seed, ratio) given here raise ``ValueError`` if
    ``strict``, else they are ignored with a warning.
    """
    saved = saved_settings(RunStore(spark, run_root))
    if saved is None:
        raise ValueError(f"{run_root} holds no run to resume")
    other = {name: value for name, value in settings.items() if saved.get(name) != value}
    if other:
        message = f"{run_root} was trained with {saved}, not {other}"
        if strict:
            raise ValueError(message)
        warnings.warn(f"{message}; its own settings are used", stacklevel=2)
    return _fit(spark, training_rows(spark, base), rounds, saved["lr"], saved["seed"], run_root, saved["ratio"], from_kept=True)


def resume_mixture_training(spark: SparkSession, base: str, epochs: int = 12, stop_after: int = 6,
                            lr: float = DEFAULT_LR, seed: int = 42, run_root: str | None = None) -> DataFrame:
    """Train in two sittings and return the metrics of every epoch, with those after the stop marked.

    ``saved`` marks the epochs whose model replaced the kept one.
    """
    run_root = run_root or work_path(spark, "resume_mixture_training")
    fit_mixture(spark, base, stop_after, lr, seed, run_root)
    _, store = resume_mixture(spark, base, run_root, epochs)
    wide = store.metric_table().groupBy("run_id", "epoch").pivot("metric", list(METRICS)).agg(F.first("value"))
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max("val_accuracy").over(earlier)
    return wide.select("epoch", (F.col("epoch") > stop_after).alias("resumed"), *METRICS,
                       (best.isNull() | F.coalesce(F.col("val_accuracy") >= best, F.lit(False))).alias("saved"))


def fit_mixture_of_experts_quality(spark: SparkSession, base: str, rounds: int = DEFAULT_ROUNDS, lr: float = DEFAULT_LR,
                                   seed: int = 42, run_root: str | None = None) -> DataFrame:
    """Confusion counts and balanced accuracy on a stratified fifth of the labelled bags that fitting never sees."""
    bags = _stable(training_rows(spark, base))
    try:
        split = SP.stratified_split(bags.select("bag_id", "label"), 0.2, seed)
        parts = _stable(bags.join(split.select("bag_id", "split"), "bag_id"))
        model, _ = _fit(spark, parts.filter(F.col("split") == "train").drop("split"), rounds, lr, seed,
                        run_root or work_path(spark, "fit_mixture_of_experts_quality"))
        held_out = scored_bags(parts.filter(F.col("split") == "validation"), model)
        hit = {f"{'t' if right else 'f'}{'p' if positive else 'n'}":
               F.count_if((F.col("predicted") == int(positive)) & ((F.col("label") == F.col("predicted")) == right))
               for right, positive in ((True, True), (False, True), (True, False), (False, False))}
        counts = held_out.agg(F.count(F.lit(1)).alias("n_held_out"), *[c.alias(name) for name, c in hit.items()]).first()
        n_train = parts.count() - counts["n_held_out"]
        parts.unpersist()
    finally:
        bags.unpersist()
    found = [counts[c] for c in X.COUNTS]
    return spark.createDataFrame([(n_train, counts["n_held_out"], *found, X.balanced_accuracy(*found))],
                                 "n_train bigint, n_held_out bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
                                 "balanced_accuracy double")


def scored_bags(bags: DataFrame, model: X.MixtureModel) -> DataFrame:
    """Expert logits, gate, class probabilities and class of every bag of the bag table."""
    cols = X.score_columns(model)
    return bags.select("bag_id", "cohort", "label", *cols).withColumn(
        "predicted", (F.col("p1") > 0.5).cast("int"))


def fit_mixture_of_experts(spark: SparkSession, base: str, rounds: int = DEFAULT_ROUNDS, lr: float = DEFAULT_LR,
                           seed: int = 42, run_root: str | None = None) -> DataFrame:
    """Train with a held-out fifth, keep the best round and predict every test bag."""
    model, store = fit_mixture(spark, base, rounds, lr, seed, run_root)
    test = mixture_table(spark, base).filter(F.col("cohort") == "testset")
    predictions = scored_bags(test, model).select("bag_id", "p1", "predicted")
    write_snapshot(predictions, f"{store.root}/predictions")
    return predictions


def score_mixture(spark: SparkSession, base: str, model: X.MixtureModel | None = None,
                  rounds: int = DEFAULT_ROUNDS, lr: float = DEFAULT_LR, seed: int = 42,
                  mode: str = "probability") -> DataFrame:
    """Expert logits, gate and mixed class scores of every bag with a pooled embedding.

    Scores with ``model`` when given, else with one fitted as in
    ``fit_mixture_of_experts``.  ``mode`` chooses how the experts mix (see
    ``mix_experts``); ``p0`` and ``p1`` are the two class scores.
    """
    bags = mixture_table(spark, base)
    if model is None:
        # Fitting builds the same table from the same files, and Spark then reads it from this cache.
        cached = persist_sized(bags)
        try:
            model, _ = fit_mixture(spark, base, rounds, lr, seed)
            checkpoint_root(spark)
            bags = cached.checkpoint()
        finally:
            cached.unpersist()
    scored = scored_bags(bags, model)
    return scored if mode == "probability" else X.mix_experts(scored.drop("p0", "p1", "predicted"), mode)


def cross_validate_mixture(spark: SparkSession, base: str, k: int = 5, rounds: int = DEFAULT_ROUNDS,
                           lr: float = DEFAULT_LR, seed: int = 42, run_root: str | None = None) -> DataFrame:
    """Best-round validation balanced accuracy of each of k stratified folds.

    All folds train in the same passes over the table, each with its own
    parameters, optimizer state and standardization: a bag trains every fold
    model but the one of its own fold, which it validates.
    """
    run_root = run_root or work_path(spark, "cross_validate_mixture")
    train = training_rows(spark, base)
    folds = SP.stratified_folds(train.select("bag_id", "label"), k, seed)
    table = _stable(train.join(folds.select("bag_id", "fold"), "bag_id").select(
        "x", "z", F.col("label").alias("y"), "fold"))
    try:
        sizes = {r["fold"]: r["n"] for r in table.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        run_ids = [_run_id(run_root, f"mixture-fold{m}") for m in range(k)]
        models, store = _train(spark, table, k, run_root, run_ids, rounds, lr, seed)
    finally:
        table.unpersist()
    total = sum(sizes.values())
    rows = [(m, total - sizes.get(m, 0), sizes.get(m, 0), models[m].best_round, models[m].best_ba)
            for m in range(k)]
    result = spark.createDataFrame(rows, "fold int, n_train bigint, n_val bigint, best_round int, val_ba double")
    write_snapshot(result, f"{store.root}/folds")
    write_snapshot(mixture_cv_summary(result), f"{store.root}/summary")
    return result


def mixture_cv_summary(folds: DataFrame) -> DataFrame:
    """Mean and population deviation of the fold scores."""
    return folds.agg(F.count("val_ba").alias("n_folds"), F.avg("val_ba").alias("mean_val_ba"),
                     F.stddev_pop("val_ba").alias("std_val_ba"))


def cross_validated_mixture_score(spark: SparkSession, base: str, k: int = 5, rounds: int = DEFAULT_ROUNDS,
                                  lr: float = DEFAULT_LR, seed: int = 42) -> DataFrame:
    """The model-selection figure: mean and population deviation of the k fold scores."""
    return mixture_cv_summary(cross_validate_mixture(spark, base, k, rounds, lr, seed))



def fit_mixture_by_expectation(spark: SparkSession, base: str, rounds: int = 10, seed: int = 42) -> DataFrame:
    """Fit the mixture by expectation-maximisation and return one row per round.

    A stratified fifth of the labelled bags picks the round to keep, the latest
    on ties.  That model and its predictions of the test bags are saved.
    """
    out = work_path(spark, "fit_mixture_by_expectation")
    bags = mixture_table(spark, base)
    train = _stable(A.training_bags(bags))
    split = SP.stratified_split(train.select("bag_id", "label"), 0.2, seed)
    parts = _stable(train.join(split.select("bag_id", "split"), "bag_id"))
    history, kept = [], None
    fitting = rounds_of_expectation(parts.filter(F.col("split") == "train").select("x", "z", F.col("label").alias("y")))
    for n, (model, likelihood) in zip(range(1, rounds + 1), fitting):
        scored = parts.select("split", "label", *X.score_columns(model)).withColumn("predicted", (F.col("p1") > 0.5).cast("int"))
        found = {r["split"]: r["balanced_accuracy"] for r in E.balanced_accuracy_of(scored, ["split"]).collect()}
        history.append((n, likelihood, found.get("train"), found.get("validation")))
        if kept is None or (found.get("validation") or 0.0) >= kept[0]:
            kept = found.get("validation") or 0.0, n, model
    fitting.close()
    train.unpersist()
    parts.unpersist()
    write_snapshot(spark.createDataFrame([(kept[2].to_json(),)], "model string"), f"{out}/model")
    write_snapshot(scored_bags(bags.filter(F.col("cohort") == "testset"), kept[2]).select("bag_id", "p1", "predicted"), f"{out}/predictions")
    rows = [(*row, row[0] == kept[1]) for row in history]
    return spark.createDataFrame(rows, "round int, log_likelihood double, train_accuracy double, val_accuracy double, kept boolean")
