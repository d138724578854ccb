"""Isolation forest: planted outliers, scale invariance, partition independence, save and load."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from podwatch.plans import train

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
FEATS = ["a", "b", "c"]


def table(spark, n=600, outliers=20, scale=1.0, shift=0.0):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 3))
    x[:outliers] += 8.0
    rows = [(f"run{i % 4}", T0 + timedelta(seconds=15 * i), f"pod-{i % 5}", "anomaly" if i < outliers else "normal",
             float(r[0] * scale + shift), float(r[1]), float(r[2])) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "source_file string, timestamp timestamp, pod string, label string, "
                                       "a double, b double, c double")


def fit(spark, df, trees=30):
    params = train.TrainParams(n_estimators=trees, contamination=0.05)
    normal = df.filter(F.col("label") == "normal")
    return train.fit_model(normal, params, FEATS)


def test_planted_outliers_score_higher(spark):
    df = table(spark)
    model, _ = fit(spark, df)
    s = train.score(df, model).groupBy("label").agg(F.avg("score").alias("s"))
    avg = {r["label"]: r["s"] for r in s.collect()}
    assert avg["anomaly"] > avg["normal"] + 0.1
    scores = [r["score"] for r in train.score(df, model).collect()]
    assert all(0 < v <= 1 for v in scores)


def test_trees_respect_bounds(spark):
    model, _ = fit(spark, table(spark))
    nodes = model.forest.nodes
    assert nodes.groupby("tree")["node"].count().max() <= 2 * model.psi - 1
    leaves = nodes[nodes["feature"].isna()]
    assert (leaves.groupby("tree")["size"].sum() == model.psi).all()


def test_scale_and_shift_do_not_change_scores(spark):
    a = train.score(table(spark), fit(spark, table(spark))[0]).select("timestamp", "score")
    moved = table(spark, scale=1000.0, shift=-7.0)
    b = train.score(moved, fit(spark, moved)[0]).select("timestamp", "score")
    ja = dict((r[0], r[1]) for r in a.collect())
    jb = dict((r[0], r[1]) for r in b.collect())
    assert all(ja[k] == pytest.approx(jb[k], abs=1e-12) for k in ja)


def test_forest_ignores_partitioning(spark):
    df = table(spark)
    m1, _ = fit(spark, df)
    m2, _ = fit(spark, df.repartition(7))
    cols = ["tree", "node", "feature", "split", "size"]
    n1 = m1.forest.nodes.sort_values(["tree", "node"])[cols].reset_index(drop=True)
    n2 = m2.forest.nodes.sort_values(["tree", "node"])[cols].reset_index(drop=True)
    assert n1.equals(n2)


def test_flagged_share_close_to_contamination(spark):
    df = table(spark, outliers=0)
    model, _ = fit(spark, df)
    p = train.predict(train.score(df, model), model).agg(F.avg("predicted")).first()[0]
    assert abs(p - 0.05) <= 1.0 / 600 + 1e-9


def test_missing_saved_feature_fails_scoring(spark):
    df = table(spark)
    model, _ = fit(spark, df)
    with pytest.raises(ValueError):
        train.score(df.drop("b"), model)
