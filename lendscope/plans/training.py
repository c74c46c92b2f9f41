"""Training jobs: splits and transform, the two trainers, validation, search and registration."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators import metrics, splits
from lendscope.operators import training as operators
from lendscope.operators.boosting import BoostedTrees
from lendscope.operators.encoding import ApplicantEncoder, ApplicantEncoderModel
from lendscope.operators.scorecard import scorecard_outputs
from lendscope.operators.training import (
    SEARCH_SPACE, BoostedParams, fit_logistic, prepare, sample_trials, scored,
)
from lendscope.schema import DEFAULT_CUTOFF
from lendscope.session import output_dir, source_key, store_rows
from lendscope.sources.applications import labelled_valid, latest_rows, load_applications, training_rows, valid_rows
from lendscope.sources.sinks import path_exists, write_append, write_whole


@dataclass(frozen=True)
class TrainingSplits:
    """Encoded training and test rows read from storage, and the transform fitted on the former.

    Rows have ``application_id``, ``target`` and ``features`` (array<double>).
    """

    encoder: ApplicantEncoderModel
    train: DataFrame
    test: DataFrame

    def sizes(self) -> list[Column]:
        """Rows of the training and of the test split, as columns n_train and n_test."""
        return [F.lit(rows.count()).cast("bigint").alias(name)
                for name, rows in (("n_train", self.train), ("n_test", self.test))]


def split_applicants(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Valid labelled current applications with a seeded stratified 80/20 ``split``.

    The applications are materialised once in the shared checkpoint folder, since splitting and fitting read them
    several times.
    """
    rows = store_rows(labelled_valid(latest_rows(load_applications(spark, data_dir))))
    return splits.stratified_split(rows, seed=seed)


def write_splits(spark: SparkSession, data_dir: str, folder: str, seed: int = 42) -> None:
    """Split the applicants, fit the transform on training rows, apply it to both splits and write them.

    The rows go to ``splits`` (partitioned by split) and the fitted transform to ``transform`` in this folder.
    """
    data = split_applicants(spark, data_dir, seed)
    encoder = ApplicantEncoder().fit(data.where(F.col("split") == "train"))
    encoder.write().overwrite().save(f"{folder}/transform")
    encoded = data.select("application_id", "split", "target", encoder.feature_array().alias("features"))
    write_whole(encoded, f"{folder}/splits", ["split"])


def read_splits(spark: SparkSession, folder: str) -> TrainingSplits:
    """The splits and the transform that ``write_splits`` left in a folder."""
    rows = spark.read.parquet(f"{folder}/splits")
    train, test = (rows.where(F.col("split") == name).drop("split") for name in ("train", "test"))
    return TrainingSplits(ApplicantEncoderModel.load(f"{folder}/transform"), train, test)


def saved_splits_folder(spark: SparkSession, data_dir: str) -> str:
    """Where ``prepare_training_splits`` keeps the splits of a data folder."""
    return output_dir(spark, "training_splits", source_key(data_dir), "saved")


def training_splits(spark: SparkSession, data_dir: str, folder: str | None = None, seed: int = 42) -> TrainingSplits:
    """Stored splits to train on: those in ``folder``, or new ones of the data as it is now.

    Trainers that are given the same folder see the same rows and features.
    """
    if folder is None:
        folder = output_dir(spark, "training_splits", source_key(data_dir), f"run-{uuid.uuid4().hex}")
        write_splits(spark, data_dir, folder, seed)
    return read_splits(spark, folder)


def prepare_training_splits(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split 80/20, fit the transform on training rows, apply it to both and save them for the trainers.

    The splits are written partitioned by split, key and label beside the features. A rerun replaces them.
    """
    folder = saved_splits_folder(spark, data_dir)
    write_splits(spark, data_dir, folder, seed)
    return spark.read.parquet(f"{folder}/splits")


def riskiest_holdout_applicants(spark: SparkSession, data_dir: str, top: int = 20,
                                folder: str | None = None) -> DataFrame:
    """Train the balanced logistic scorecard on the training split; the riskiest test rows.

    Returns the ``top`` test applicants by predicted default probability (ties to the
    smaller application_id) with their scorecard outputs. ``folder`` names stored splits to use.
    """
    data = training_splits(spark, data_dir, folder)
    test = scored(operators.train_logistic(data.train), data.test)
    best = test.orderBy(F.col("probability").desc(), F.col("application_id")).limit(top)
    p = F.col("probability")
    out = best.select("application_id", "target", *scorecard_outputs(p, 0.5))
    return out.select("application_id", "target", "probability_bad", "risk_score", "risk_label")


def train_logistic(spark: SparkSession, data_dir: str, C: float = 0.1,
                   cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fit the balanced, L2-regularised logistic regression on the training rows.

    One row per feature in model order, the intercept at position 0.
    """
    model = fit_logistic(store_rows(training_rows(spark, data_dir, cutoff)), C)
    encoder, scorer = model.stages
    names = ["intercept", *encoder.feature_names()]
    rows = [(i, name, value) for i, (name, value) in enumerate(zip(names, scorer.getOrDefault("weights")))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def _quality(test_scores: DataFrame, name: str) -> DataFrame:
    preds = test_scores.withColumn("model_name", F.lit(name))
    return metrics.model_metrics(preds, ["model_name"], max_groups=1)


def train_boosted(spark: SparkSession, data_dir: str, params: BoostedParams | None = None,
                  folder: str | None = None) -> DataFrame:
    """Class-weighted boosted trees with the preset on the training split; test-split quality.

    The fitted transform and the trees are saved as one pipeline below the output folder. ``folder`` names
    stored splits to use.
    """
    data = training_splits(spark, data_dir, folder)
    trees = operators.train_boosted(data.train, params or BoostedParams())
    saved = PipelineModel(stages=[data.encoder, trees])
    saved.write().overwrite().save(output_dir(spark, "boosted_model", source_key(data_dir)))
    quality = _quality(scored(trees, data.test), "boosted_trees")
    return quality.select(F.lit(trees.getNumTrees).alias("n_trees"), *data.sizes(), "roc_auc", "log_loss", "f1")


def validation_curve(spark: SparkSession, data_dir: str, params: BoostedParams | None = None,
                     folder: str | None = None) -> DataFrame:
    """Held-out log loss after every boosting round (recorded only, no early stopping)."""
    data = training_splits(spark, data_dir, folder)
    return _round_losses(operators.train_boosted(data.train, params or BoostedParams()), data.test)


def _round_losses(trees: BoostedTrees, held_out: DataFrame) -> DataFrame:
    """Mean cross-entropy on ``held_out`` of the first 1, 2, ... trees."""
    losses = trees.round_losses(held_out)
    return held_out.sparkSession.createDataFrame(
        [(i + 1, loss) for i, loss in enumerate(losses)], "round int, log_loss double")


def _fold_aucs(folded: DataFrame, params: BoostedParams, k: int) -> DataFrame:
    """Exact ROC-AUC of each of k folds, scored by a model fitted on the others.

    The k models are fitted in the same passes over the rows.
    """
    parts = [scored(model, folded.where(F.col("fold") == fold)).withColumn("fold", F.lit(fold))
             for fold, model in enumerate(params.fit(folded, k))]
    return metrics.roc_auc(reduce(DataFrame.unionByName, parts), ["fold"], max_groups=k)


def cross_validate(spark: SparkSession, data_dir: str, params: BoostedParams | None = None,
                   k: int = 5, seed: int = 42, folder: str | None = None) -> DataFrame:
    """ROC-AUC of one boosted parameter set on each of k stratified folds of the training split."""
    train = training_splits(spark, data_dir, folder, seed).train
    folded = prepare(splits.stratified_folds(train, k=k, seed=seed))
    result = _fold_aucs(folded, params or BoostedParams(), k).select(
        F.col("fold").cast("int"), (F.col("positives") + F.col("negatives")).alias("n_validation"), "roc_auc",
        F.avg("roc_auc").over(Window.partitionBy()).alias("mean_auc"))
    rows = result.collect()  # one row for each fold
    folded.unpersist()
    return spark.createDataFrame(rows, result.schema)


def tune_boosted_trials(spark: SparkSession, data_dir: str, n_trials: int = 50, k: int = 5, seed: int = 42,
                        space: list[tuple] | None = None, folder: str | None = None) -> DataFrame:
    """Seeded random search over the boosted parameters: every trial with its mean ROC-AUC over k folds.

    All fits use one stored split and encoding. Each trial is added to a trials table as it ends, and a search
    that stopped goes on after the last one. Both lie in ``folder``, by default one for each data folder and
    seed; name a new one to search changed data. ``reg_alpha`` and ``reg_lambda`` are drawn and recorded, but
    the trainer's leaf penalty is fixed, so they have no effect.
    """
    folder = folder or output_dir(spark, "boosted_search", source_key(data_dir), f"seed-{seed}")
    table = f"{folder}/trials"
    if not path_exists(spark, f"{folder}/splits/_SUCCESS"):
        write_splits(spark, data_dir, folder, seed)
    done = {r["trial"] for r in spark.read.parquet(table).collect()} if path_exists(spark, table) else set()
    trials = sample_trials(n_trials, seed, space or SEARCH_SPACE)
    if len(done) < n_trials:
        folded = prepare(splits.stratified_folds(read_splits(spark, folder).train, k=k, seed=seed))
        for number, (params, values) in enumerate(trials):
            if number not in done:
                auc = _fold_aucs(folded, params, k).agg(F.avg("roc_auc").alias("cv_auc"))
                row = auc.select(F.lit(number).alias("trial"), *[F.lit(v).alias(c) for c, v in values.items()], "cv_auc")
                write_append(row, table)
        folded.unpersist()
    found = spark.read.parquet(table).where(F.col("trial") < n_trials)
    best = found.orderBy(F.desc("cv_auc"), "trial").first()["trial"]
    return found.withColumn("is_best", F.col("trial") == best)


def tune_and_refit_boosted(spark: SparkSession, data_dir: str, n_trials: int = 50, k: int = 5, seed: int = 42,
                           space: list[tuple] | None = None, folder: str | None = None) -> DataFrame:
    """Refit the best trial of the search on the whole training split, test it, save and register it."""
    folder = folder or output_dir(spark, "boosted_search", source_key(data_dir), f"seed-{seed}")
    best = tune_boosted_trials(spark, data_dir, n_trials, k, seed, space, folder).where("is_best").first()
    params, values = sample_trials(n_trials, seed, space or SEARCH_SPACE)[best["trial"]]
    data = read_splits(spark, folder)
    trees = operators.train_boosted(data.train, params)
    run_id = _new_run_id()
    row = _save_model(spark, run_id, "boosted_trees_tuned", "boosted", PipelineModel(stages=[data.encoder, trees]),
                      params.as_map())
    write_append(_registry_rows(spark, [row]), output_dir(spark, "model_runs", "registry"))
    shown = [F.lit(v).alias(c) for c, v in values.items() if not c.startswith("reg_")]
    return _quality(scored(trees, data.test), "boosted_trees_tuned").select(
        *shown, F.lit(best["cv_auc"]).alias("cv_auc"), F.lit(n_trials).alias("n_trials"),
        "roc_auc", "f1", "precision", "recall", "log_loss")


def _new_run_id() -> str:
    return "r" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")


def _save_model(spark: SparkSession, run_id: str, name: str, kind: str, model: PipelineModel, params: dict) -> tuple:
    """Save a model with its fitted transform; returns its row of the registry."""
    path = output_dir(spark, "model_runs", "models", run_id, name)
    model.write().overwrite().save(path)
    earlier = latest_saved_model(spark, name)
    version = earlier["version"] + 1 if earlier else 1
    return f"{name}:{run_id}", name, version, kind, run_id, "Staging", 0.5, path, params


def _registry_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "model_id string, model_name string, version int, kind string, run_id string, stage string, "
              "threshold double, path string, params map<string,string>"
    ).withColumn("registered_at", F.current_timestamp())


def train_and_register_models(spark: SparkSession, data_dir: str, boosted: BoostedParams | None = None,
                              folder: str | None = None) -> DataFrame:
    """Train both models on the same stored splits, evaluate, save, register, log, name the champion.

    Each model is saved as a Spark ML pipeline; registry rows and the run's params and
    metrics are appended to their tables, as are each model's ROC points and confusion
    counts and the boosted model's test log loss after every round; the champion has the
    higher test ROC-AUC, ties going to logistic regression.
    """
    boosted = boosted or BoostedParams()
    run_id = _new_run_id()
    data = training_splits(spark, data_dir, folder)
    models = {"logistic_regression": (operators.train_logistic(data.train), {"C": "0.1", "class_weight": "balanced"},
                                      "logistic"),
              "boosted_trees": (operators.train_boosted(data.train, boosted), boosted.as_map(), "boosted")}
    root = output_dir(spark, "model_runs")
    saved = [_save_model(spark, run_id, name, kind, PipelineModel(stages=[data.encoder, model]), params)
             for name, (model, params, kind) in models.items()]
    preds = reduce(DataFrame.unionByName, [scored(model, data.test).withColumn("model_name", F.lit(name))
                                           for name, (model, _, _) in models.items()])
    quality = metrics.model_metrics(preds, ["model_name"], max_groups=len(models))
    champ = metrics.select_champion(quality.withColumn("run_id", F.lit(run_id)))
    result = champ.select("run_id", "model_name", *data.sizes(), "roc_auc", "f1", "precision",
                          "recall", "log_loss", "is_champion")
    write_append(_registry_rows(spark, saved), f"{root}/registry")
    write_append(result, f"{root}/runs", ["run_id"])
    per_model = {"roc_points": metrics.roc_curve(preds, ["model_name"]),
                 "confusion": metrics.confusion_matrix(preds, ["model_name"]),
                 "round_losses": _round_losses(models["boosted_trees"][0], data.test)}
    for table, rows in per_model.items():
        write_append(rows.withColumn("run_id", F.lit(run_id)), f"{root}/{table}", ["run_id"])
    return spark.read.parquet(f"{root}/runs").where(F.col("run_id") == run_id).select(*result.columns)


def latest_saved_model(spark: SparkSession, name: str = "boosted_trees") -> Row | None:
    """The registry row of the model of this name that was saved last; None before the first."""
    path = output_dir(spark, "model_runs", "registry")
    if not path_exists(spark, path):
        return None
    saved = spark.read.parquet(path).where(F.col("model_name") == name)
    return saved.orderBy(F.desc("registered_at"), F.desc("version")).first()


def score_with_saved_model(spark: SparkSession, data_dir: str,
                           boosted: BoostedParams | None = None) -> DataFrame:
    """Score all valid current applications with the boosted model that was saved last.

    The fitted transform and the trees are loaded as one pipeline. Where no model is saved yet,
    one is trained and registered first, with the parameters ``boosted``. The scores are written
    below a folder of the model's version, and a rerun replaces them.
    """
    saved = latest_saved_model(spark)
    if saved is None:
        train_and_register_models(spark, data_dir, boosted)
        saved = latest_saved_model(spark)
    apps = valid_rows(latest_rows(load_applications(spark, data_dir)))
    scores = scored(PipelineModel.load(saved["path"]), apps).select(
        "application_id", F.lit(saved["model_name"]).alias("model_name"),
        F.lit(saved["version"]).alias("version"), *scorecard_outputs(F.col("probability"), 0.5))
    path = output_dir(spark, "saved_model_scores", source_key(data_dir), f"v{saved['version']}")
    write_whole(scores, path)
    return spark.read.parquet(path)
