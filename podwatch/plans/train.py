"""Training and evaluation: labelled runs to a saved model and held-out metrics.

Steps: keep rows with all model features finite, derive the truth label,
split 80/20 by class, fit the robust scaler and the forest on normal training
rows only, learn the score cutoff from the training scores, evaluate on the
held-out rows and save forest, scaler and feature list under one version.
The split is written to the shared folder once, which cuts its lineage for
the several passes that follow.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import is_finite
from ..operators import evaluation as ev
from ..operators import forest as fr
from ..operators import scaling as sc
from ..operators.features import MODEL_FEATURES, resolve_features, select_features
from ..operators.ordered import exact_quantiles
from ..operators.split import stratified_split
from ..sources.models import Model, reserve_version, save_model

log = logging.getLogger(__name__)

IDENTITY = ["source_file", "timestamp", "pod", "label"]


@dataclass(frozen=True)
class TrainParams:
    contamination: float = 0.148
    n_estimators: int = 100
    max_features: float = 1.0
    random_state: int = 42
    test_size: float = 0.2


def truth(df: DataFrame, label_col: str = "label") -> DataFrame:
    """y = 1 when the label is exactly 'anomaly', else 0 (NULL label gives 0)."""
    return df.withColumn("y", F.when(F.col(label_col) == "anomaly", 1).otherwise(0))


def finite_rows(runs: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Rows whose model features are all finite, with the identity columns and y."""
    feats = resolve_features(runs.columns, features)
    cond = F.lit(True)
    for f in feats:
        cond = cond & is_finite(f)
    keep = [c for c in IDENTITY if c in runs.columns]
    return truth(select_features(runs, keep, feats).filter(cond))


def split_rows(runs: DataFrame, params: TrainParams = TrainParams(), features=MODEL_FEATURES) -> DataFrame:
    rows = finite_rows(runs, features)
    return stratified_split(rows, "y", IDENTITY, params.test_size, params.random_state)


def fit_model(train_rows: DataFrame, params: TrainParams, features) -> tuple[Model, DataFrame]:
    """Scaler, forest and cutoff from normal training rows."""
    spark = train_rows.sparkSession
    fit = sc.robust_scaler_fit(train_rows, features)
    scaler = sc.fitted_params(fit)
    if not scaler:
        raise ValueError("no normal training rows")
    scaled = sc.robust_scaler_transform(train_rows, scaler)
    forest = fr.fit_forest(scaled, features, IDENTITY, params.n_estimators, params.max_features,
                           params.random_state)
    scores = scaled.select(fr.score_column(spark, forest).alias("score"))
    cutoff = exact_quantiles(scores, "score", [1.0 - params.contamination]).first()["q0"]
    model = Model(forest, scaler, float(cutoff), list(features),
                  {"contamination": params.contamination, "n_estimators": params.n_estimators,
                   "max_features": params.max_features, "random_state": params.random_state})
    return model, fit


def score_expression(spark: SparkSession, model: Model):
    """The scoring column of a model: scaled features into the broadcast forest.

    Built once per model and session, so repeated scoring (every stream batch,
    every job on the same model) reuses one broadcast of the node arrays.
    """
    cache = model.__dict__.setdefault("_score_columns", {})
    key = spark.sparkContext.applicationId
    if key not in cache:
        cols = [(F.col(f) - F.lit(m)) / F.lit(s) for f, m, s in model.scaler]
        cache[key] = fr.score_column(spark, model.forest, cols)
    return cache[key]


def score(df: DataFrame, model: Model, strict: bool = True) -> DataFrame:
    """Add ``score`` (NULL when a feature is not finite) using the model's own scaler."""
    resolve_features(df.columns, model.features, strict)
    return df.withColumn("score", score_expression(df.sparkSession, model))


def predict(scored: DataFrame, model: Model, out: str = "predicted") -> DataFrame:
    return scored.withColumn(out, F.when(F.col("score") > F.lit(model.cutoff), 1).otherwise(0))


def evaluate(scored: DataFrame) -> dict:
    """Held-out precision, recall, F1, ROC AUC and counts (``y`` against ``predicted``)."""
    d = scored.withColumnRenamed("y", "actual")
    m = ev.binary_metrics(d).first().asDict()
    a = ev.auc(d).first()
    m["roc_auc"] = a["auc"] if a is not None else None
    return m


def written_split(spark: SparkSession, runs: DataFrame, path: str, params: TrainParams = TrainParams(),
                  features=MODEL_FEATURES) -> DataFrame:
    """The split rows, written once to ``path`` and read back."""
    feats = resolve_features(runs.columns, features)
    split_rows(runs, params, feats).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def train_and_evaluate(spark: SparkSession, runs: DataFrame, store: str, params: TrainParams = TrainParams(),
                       features=MODEL_FEATURES) -> tuple[Model, dict, str]:
    """Train, evaluate and save a new version below ``store``; returns (model, metrics, version path).

    The split rows stay beside the model, in ``split``.
    """
    feats = resolve_features(runs.columns, features)
    version = reserve_version(spark, store)
    split = written_split(spark, runs, f"{store}/v{version}/split", params, feats)
    train = split.filter(~F.col("is_test") & (F.col("y") == 0))
    test = split.filter(F.col("is_test"))
    model, fit = fit_model(train, params, feats)
    m = evaluate(predict(score(test, model), model))
    counts = split.agg(F.count_if(~F.col("is_test") & (F.col("y") == 0)).alias("train")).first()
    m.update({"algorithm": "IsolationForest", "scaler": "RobustScaler",
              "contamination": params.contamination, "n_estimators": params.n_estimators,
              "max_features": params.max_features, "random_state": params.random_state,
              "feature_count": len(feats), "train_samples": int(counts["train"]),
              "train_on_normal_only": True, "model_version": version})
    path = save_model(spark, model, store, version, fit)
    log.info("model v%d saved at %s: %s", version, path, m)
    return model, m, path


def sweep(spark: SparkSession, runs: DataFrame, work: str, trees: Sequence[int], contaminations: Sequence[float],
          params: TrainParams = TrainParams()) -> list[dict]:
    """Held-out metrics of every pair of forest size and contamination, on one split.

    The contamination only moves the cutoff, so one forest of each size serves all.
    """
    feats = resolve_features(runs.columns)
    split = written_split(spark, runs, f"{work}/split", params, feats)
    normal, test = split.filter(~F.col("is_test") & (F.col("y") == 0)), split.filter(F.col("is_test"))
    results = []
    for size in trees:
        model, _ = fit_model(normal, replace(params, n_estimators=size), feats)
        score(normal, model).select("score").write.parquet(f"{work}/trained{size}")
        score(test, model).select(F.col("y").alias("actual"), "score").write.parquet(f"{work}/tested{size}")
        cutoffs = exact_quantiles(spark.read.parquet(f"{work}/trained{size}"), "score",
                                  [1 - c for c in contaminations]).first()
        tested = spark.read.parquet(f"{work}/tested{size}")
        area = ev.auc(tested).first()
        for i, contamination in enumerate(contaminations):
            flagged = tested.withColumn("predicted", F.when(F.col("score") > float(cutoffs[f"q{i}"]), 1).otherwise(0))
            results.append(ev.binary_metrics(flagged).first().asDict() | {
                "n_estimators": size, "contamination": contamination, "max_features": params.max_features,
                "roc_auc": area["auc"] if area else None})
    return results
