"""Fill, delta and rolling windows against pandas on generated inputs."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podwatch.operators import features

values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=30)
frames = st.lists(values, min_size=1, max_size=3)


def to_df(spark, groups, name="x"):
    rows = [(g, i, v) for g, vs in enumerate(groups) for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, f"g int, t int, {name} double")


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and a == pytest.approx(b, rel=1e-9, abs=1e-6)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frames)
def test_fill_matches_pandas(spark, groups):
    got = features.forward_fill(to_df(spark, groups), ["g"], "t", ["x"]).orderBy("g", "t").collect()
    want = [v for vs in groups for v in pd.Series(vs, dtype="float64").ffill(limit=2).tolist()]
    assert all(same(w, r["x"]) for w, r in zip(want, got))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frames)
def test_delta_matches_pandas(spark, groups):
    df = to_df(spark, groups, "pod_restarts_total")
    got = features.restart_delta(df, ["g"], "t").orderBy("g", "t").collect()
    want = [v for vs in groups for v in pd.Series(vs, dtype="float64").diff().fillna(0).clip(lower=0).tolist()]
    assert all(same(w, r["restart_delta"]) for w, r in zip(want, got))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frames)
def test_rolling_matches_direct_frames(spark, groups):
    """Each trailing frame recomputed directly (pandas' online rolling drifts on large values)."""
    got = features.rolling_stats(to_df(spark, groups), ["g"], "t", ["x"]).orderBy("g", "t").collect()
    means, stds = [], []
    for vs in groups:
        s = pd.Series(vs, dtype="float64")
        for i in range(len(s)):
            frame = s.iloc[max(0, i - 4):i + 1].dropna()
            means.append(frame.mean() if len(frame) else None)
            stds.append(None if len(frame) == 0 else (0.0 if len(frame) == 1 else frame.std(ddof=1)))
    for m, sd, r in zip(means, stds, got):
        assert same(m, r["x_rolling_mean"])
        assert same(sd, r["x_rolling_std"])


def test_profiles_match_pandas_on_runs(spark):
    from podwatch import jobs
    from .conftest import data_root
    tables = f"{data_root()}/sf0.01"
    pdf = jobs._runs(spark, tables).toPandas()
    num = pdf[jobs.DOUBLE_COLUMNS].replace([float("inf"), float("-inf")], float("nan"))
    want = num.corr()
    for r in jobs.correlation_matrix(spark, tables).collect():
        w = want.loc[r["feature_a"], r["feature_b"]]
        assert same(None if pd.isna(w) else float(w), r["corr"]) or (r["corr"] is None and pd.isna(w))
    desc = num.drop(columns=["pod_ready"]).assign(label=pdf["label"]).groupby("label").describe()
    for r in jobs.describe_by_label(spark, tables).collect():
        d = desc.loc[r["label"], r["feature"]]
        assert r["count"] == int(d["count"])
        for ours, theirs in [("mean", "mean"), ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")]:
            assert same(round(float(d[theirs]), 4), r[ours])
