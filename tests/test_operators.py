"""Edge cases of the operators on small hand-made tables."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from podwatch.functions.scalar import severity
from podwatch.operators import alerts, evaluation, features, profile, scaling, series
from podwatch.sources import responses
from podwatch.sources.tables import RESPONSES, SAMPLES

UTC = timezone.utc
T0 = datetime(2026, 1, 1, 0, 0, 0, tzinfo=UTC)


def samples(spark, rows, metric="m", labels=None):
    labels = labels or {"pod": "p"}
    return spark.createDataFrame([(metric, labels, T0 + timedelta(seconds=s), v) for s, v in rows], SAMPLES)


def test_resample_serves_ticks_within_lookback(spark):
    grid = series.TickGrid(T0, 15, 4)
    out = series.range_resample(samples(spark, [(10, 7.0)]), grid, lookback_s=30).orderBy("tick").collect()
    assert [(r["tick"].replace(tzinfo=UTC) - T0).seconds for r in out] == [15, 30]
    assert all(r["value"] == 7.0 for r in out)


@pytest.mark.parametrize("rows,expected", [
    ([(15, 100.0), (30, 115.0), (45, 130.0), (60, 145.0)], 1.0),
    ([(15, 100.0), (30, 115.0), (45, 5.0), (60, 20.0)], 0.777778),
    ([(15, 0.0), (30, 15.0), (45, 30.0), (60, 45.0)], 0.75),
    ([(45, 100.0), (60, 115.0)], 0.375),
])
def test_counter_rate_cases(spark, rows, expected):
    grid = series.TickGrid(T0 + timedelta(seconds=60), 15, 1)
    out = series.counter_rate(samples(spark, rows), grid, range_s=60).collect()
    assert len(out) == 1
    assert out[0]["rate"] == pytest.approx(expected, abs=1e-6)


def test_counter_rate_single_sample_gives_no_row(spark):
    grid = series.TickGrid(T0 + timedelta(seconds=60), 15, 1)
    assert series.counter_rate(samples(spark, [(60, 1.0)]), grid, range_s=60).count() == 0


def test_counter_rate_duplicates_and_nan_are_ignored(spark):
    grid = series.TickGrid(T0 + timedelta(seconds=60), 15, 1)
    rows = [(15, 100.0), (15, 100.0), (30, float("nan")), (30, 115.0), (45, 130.0), (60, 145.0), (60, 140.0)]
    out = series.counter_rate(samples(spark, rows), grid, range_s=60).collect()
    assert out[0]["rate"] == pytest.approx(1.0)


def test_infinite_sample_makes_rate_null(spark):
    grid = series.TickGrid(T0 + timedelta(seconds=60), 15, 1)
    out = series.counter_rate(samples(spark, [(30, 1.0), (45, float("inf")), (60, 3.0)]), grid, range_s=60).collect()
    assert out[0]["rate"] is None


def _column(spark, values, name="x"):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"t int, {name} double").withColumn("g", F.lit(1))


def test_forward_fill_fills_two_rows_per_gap(spark):
    df = _column(spark, [None, 1, None, None, None, 5, 2, 4, None, 9])
    out = features.forward_fill(df, ["g"], "t", ["x"]).orderBy("t").collect()
    assert [r["x"] for r in out] == [None, 1, 1, 1, None, 5, 2, 4, 4, 9]


def test_restart_delta_clips_resets_and_missing(spark):
    df = _column(spark, [None, 1, 1, 1, None, 5, 2, 4, 4, 9], "pod_restarts_total")
    out = features.restart_delta(df, ["g"], "t").orderBy("t").collect()
    assert [r["restart_delta"] for r in out] == [0, 0, 0, 0, 0, 0, 0, 2, 0, 5]


def test_rolling_mean_and_std(spark):
    df = _column(spark, [1, 2, 4, 8, 16, 32])
    out = features.rolling_stats(df, ["g"], "t", ["x"]).orderBy("t").collect()
    assert [round(r["x_rolling_mean"], 4) for r in out] == [1, 1.5, 2.3333, 3.75, 6.2, 12.4]
    assert [round(r["x_rolling_std"], 4) for r in out] == [0, 0.7071, 1.5275, 3.0957, 6.0992, 12.1984]


def test_rolling_with_infinities(spark):
    df = _column(spark, [1, float("inf"), 2])
    out = features.rolling_stats(df, ["g"], "t", ["x"]).orderBy("t").collect()
    assert out[1]["x_rolling_mean"] == float("inf") and out[1]["x_rolling_std"] is None
    df = _column(spark, [float("-inf"), float("inf")])
    out = features.rolling_stats(df, ["g"], "t", ["x"]).orderBy("t").collect()
    assert out[1]["x_rolling_mean"] is None


def test_align_keeps_every_key_and_largest_value(spark):
    pts = spark.createDataFrame([(1, T0, "a", "cpu_usage_rate", 1.0), (1, T0, "a", "cpu_usage_rate", 3.0),
                                 (1, T0, "b", "pod_ready", 1.0)],
                                "c long, timestamp timestamp, pod string, query_name string, value double")
    out = {r["pod"]: r for r in features.align_metrics(pts, ["c", "timestamp", "pod"]).collect()}
    assert out["a"]["cpu_usage_rate"] == 3.0 and out["a"]["pod_ready"] is None
    assert out["b"]["pod_ready"] == 1.0 and out["b"]["cpu_usage_rate"] is None


def _response(spark, body, status=200, kind="range"):
    row = (1, 1, "collector", "cpu_usage_rate", kind, "apps", T0, T0, 15, T0, status, body)
    return spark.createDataFrame([row], RESPONSES)


def test_decode_defaults_pod_and_nan(spark):
    # Made-up response bodies for the test.
    body = json.dumps({"status": "success", "data": {"resultType": "matrix", "result": [
        {"metric": {}, "values": [[1767225600.1234, "NaN"], [1767225615.0, "+Inf"]]}]}})
    out = responses.decode_range(_response(spark, body)).orderBy("timestamp").collect()
    assert [r["pod"] for r in out] == ["unknown", "unknown"]
    assert out[0]["value"] is None and out[1]["value"] == float("inf")
    assert out[0]["timestamp"].replace(tzinfo=UTC) == datetime(2026, 1, 1, 0, 0, 0, 123000, tzinfo=UTC)


def test_decode_empty_and_failed(spark):
    empty = json.dumps({"status": "success", "data": {"resultType": "matrix", "result": []}})
    out = responses.decode_range(_response(spark, empty))
    assert out.count() == 0 and out.columns == ["response_id", "collection_id", "query_name", "pod", "timestamp", "value"]
    bad = _response(spark, "upstream connect error", status=502)
    assert responses.decode_range(bad).count() == 0
    assert responses.rejects(bad).first()["reason"] == "http 502"
    with pytest.raises(ValueError):
        responses.decode_range(bad, strict=True)


def test_robust_scaler(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (4.0, 0.0), (8.0, 0.0)], "a double, z double")
    fit = {r["feature"]: r for r in scaling.robust_scaler_fit(df, ["a", "z"]).collect()}
    assert fit["a"]["median"] == 3 and fit["a"]["iqr"] == 3.25 and fit["z"]["scale"] == 1.0
    params = scaling.fitted_params(scaling.robust_scaler_fit(df, ["a", "z"]))
    t = scaling.robust_scaler_transform(spark.createDataFrame([(8.0, 3.0)], "a double, z double"), params).first()
    assert round(t["a"], 4) == 1.5385 and t["z"] == 3.0


def test_severity_bands(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (0.74,), (0.75,), (None,)], "s double")
    assert [r[0] for r in df.select(severity("s", 0.5)).collect()] == ["normal", "warning", "warning", "critical", None]
    df = spark.createDataFrame([(0.7589,)], "s double")
    assert df.select(severity("s", 0.58)).first()[0] == "warning"
    assert df.select(severity("s", 0.5)).first()[0] == "critical"


def _events(spark, hits, pod="p"):
    rows = [(i + 1, "c", T0 + timedelta(seconds=30 * i), pod, 0.9 if h else 0.3, bool(h)) for i, h in enumerate(hits)]
    return spark.createDataFrame(rows, "event_id long, cluster string, tick_time timestamp, pod string, "
                                       "anomaly_score double, is_anomaly boolean")


def test_consecutive_filter_streaks(spark):
    out = alerts.consecutive_filter(_events(spark, [1, 1, 0, 1, 1, 1, 1, 0])).orderBy("event_id").collect()
    assert [r["streak"] for r in out] == [1, 2, 0, 1, 2, 3, 4, 0]
    assert [r["is_anomaly"] for r in out] == [False, False, False, False, False, True, True, False]
    assert [r["severity"] for r in out][:2] == ["pending", "pending"]


def test_absent_pod_keeps_streak(spark):
    out = alerts.consecutive_filter(_events(spark, [1, 1, 1])).orderBy("event_id").collect()
    assert out[-1]["is_anomaly"]


def _judged(spark, pairs):
    return spark.createDataFrame(pairs, "actual int, predicted int, score double")


def test_binary_metrics_example(spark):
    pairs = [(1, 1, 0.9)] * 16 + [(0, 1, 0.8)] * 8 + [(1, 0, 0.2)] * 5 + [(0, 0, 0.1)] * 113
    m = evaluation.binary_metrics(_judged(spark, pairs)).first()
    assert round(m["precision"], 3) == 0.667 and round(m["recall"], 3) == 0.762 and round(m["f1_score"], 3) == 0.711
    none = evaluation.binary_metrics(_judged(spark, [(1, 0, 0.1), (0, 0, 0.2)])).first()
    assert none["precision"] == 0 and none["recall"] == 0 and none["f1_score"] == 0


def test_auc_ties_count_half(spark):
    df = _judged(spark, [(0, 0, 0.1), (0, 0, 0.4), (1, 0, 0.4), (1, 0, 0.8)])
    assert evaluation.auc(df).first()["auc"] == pytest.approx(0.875)
    roc = evaluation.roc_curve(df).collect()
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0)
    assert max((r["fpr"], r["tpr"]) for r in roc) == (1.0, 1.0)


def test_auc_matches_pairwise_count_on_many_buckets(spark):
    import random
    rnd = random.Random(7)
    pairs = [(rnd.random() < 0.3 and 1 or 0, 0, round(rnd.random(), 2)) for _ in range(400)]
    df = _judged(spark, pairs)
    pos = [s for a, _, s in pairs if a == 1]
    neg = [s for a, _, s in pairs if a == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    from podwatch.operators import ordered
    sc = evaluation.score_counts(df)
    cum = ordered.cumulative(sc, "score", ["neg"], rows_per_bucket=7)
    wins = cum.select((F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * 0.5)).alias("w")).agg(F.sum("w")).first()[0]
    assert wins / (len(pos) * len(neg)) == pytest.approx(brute)


def test_histogram_counts_sum_to_class_sizes(spark):
    df = _judged(spark, [(0, 0, 0.1), (0, 0, 0.5), (0, 0, 0.9), (1, 0, 0.7)])
    h = evaluation.score_histogram(df, 40).collect()
    assert len(h) == 80
    assert sum(r["n"] for r in h if r["actual"] == 0) == 3
    assert [r["n"] for r in h if r["actual"] == 0 and r["bin"] == 40] == [1]


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9)], "a double, c double, b double")
    out = {(r["feature_a"], r["feature_b"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "c", "b"]).collect()}
    assert len(out) == 9 and out[("a", "c")] is None and out[("c", "c")] is None
    assert out[("a", "b")] == pytest.approx(out[("b", "a")]) and out[("a", "a")] == pytest.approx(1.0)


@pytest.mark.parametrize("per_bucket", [1_000_000, 5])
def test_exact_quantiles_for_one_and_many_ranges(spark, per_bucket):
    from podwatch.operators.ordered import exact_quantiles
    import numpy as np
    vals = [float(v) for v in np.random.default_rng(1).integers(0, 50, 500)] + [0.0] * 300
    groups = (None, 1)  # a NULL group counts like any other
    df = spark.createDataFrame([(groups[i % 2], v) for i, v in enumerate(vals)], "g int, v double")
    q = {r["g"]: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.97], ["g"], rows_per_bucket=per_bucket).collect()}
    for k, g in enumerate(groups):
        ref = np.quantile([v for i, v in enumerate(vals) if i % 2 == k], [0.1, 0.5, 0.97])
        assert [q[g]["q0"], q[g]["q1"], q[g]["q2"]] == pytest.approx(list(ref))


def test_truth_counts_overlapping_injections_once(spark):
    ev = spark.createDataFrame(
        [(i, "c", T0 + timedelta(seconds=s), p) for i, (s, p) in enumerate(
            [(0, "a"), (299, "a"), (300, "a"), (900, "a"), (1000, "a"), (50, "b"), (700, "b")])],
        "event_id long, cluster string, tick_time timestamp, pod string")
    inj = spark.createDataFrame([
        (1, "ns", "a", T0, T0 + timedelta(seconds=600), 600, 1, 1),       # covers 0..600
        (2, "ns", "a", T0 + timedelta(seconds=250), None, 700, 1, 1),     # covers 250..950, no recorded end
        (3, "ns", "b", T0 + timedelta(seconds=60), T0 + timedelta(seconds=60), 0, 1, 1),  # empty
    ], "injection_id long, namespace string, pod string, started_at timestamp, ended_at timestamp, "
       "duration_s int, cpu_workers int, memory_mb int")
    out = {r["event_id"]: r["actual"] for r in evaluation.with_truth(ev, inj).collect()}
    assert out == {0: 1, 1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}


def test_decode_with_rejects_in_one_parse(spark):
    # Made-up response bodies for the test.
    ok = json.dumps({"status": "success", "data": {"resultType": "matrix", "result": [
        {"metric": {"pod": "a"}, "values": [[1767225600.0, "1"], [1767225615.0, "2"]]}]}})
    empty = json.dumps({"status": "success", "data": {"resultType": "matrix", "result": []}})
    err = json.dumps({"status": "error", "errorType": "timeout", "error": "query timed out"})
    rows = [(i, 1, "collector", "cpu_usage_rate", "range", "apps", T0, T0, 15, T0, st, b)
            for i, (st, b) in enumerate([(200, ok), (200, empty), (503, err), (502, "bad gateway")])]
    both = responses.decode_range_with_rejects(spark.createDataFrame(rows, RESPONSES)).collect()
    points = [r for r in both if r["reason"] is None]
    rejects = sorted((r["response_id"], r["reason"]) for r in both if r["reason"] is not None)
    assert [(r["pod"], r["value"]) for r in sorted(points, key=lambda r: r["timestamp"])] == [("a", 1.0), ("a", 2.0)]
    assert rejects == [(2, "http 503"), (3, "http 502")]


def test_streaks_run_on_across_slices(spark):
    flags = [1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 1, None, 1, 0, 0, 1, 1]
    want, streak = [], 0
    for f in flags:
        streak = streak + 1 if f else 0
        want.append(streak)
    events = _events(spark, flags)
    for seconds in (30, 60, 90, 150, 3600):
        out = alerts.consecutive_filter(events, slice_s=seconds).orderBy("event_id").collect()
        assert [r["streak"] for r in out] == want


def test_correlation_of_odd_columns(spark):
    """A constant, a linear and a partly missing column, spread over several tasks."""
    from podwatch.operators.profile import correlation_matrix
    nan, inf = float("nan"), float("inf")
    rows = [(float(i), 0.1, 1e9 - 2.0 * i, [None, nan, inf, float(i * i)][i % 4], None) for i in range(40)]
    df = spark.createDataFrame(rows, "x double, constant double, y double, some double, none double").repartition(5)
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df, df.columns).collect()}
    assert len(got) == 25
    assert abs(got["x", "y"] + 1) < 1e-12 and got["y", "x"] == got["x", "y"] and abs(got["x", "x"] - 1) < 1e-12
    assert all(got[p] is None for p in got if "constant" in p or "none" in p)
    i = [k for k in range(40) if k % 4 == 3]
    assert abs(got["x", "some"] - np.corrcoef(i, np.square(i))[0, 1]) < 1e-12


def test_more_samples_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(series, "SAMPLES_PER_TASK", 100)
    start = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
    samples = spark.range(4000).select(
        F.lit("made_up_metric").alias("metric"), F.create_map(F.lit("pod"), (F.col("id") % 400).cast("string")).alias("labels"),
        (F.lit(start) + F.make_dt_interval(secs=F.col("id"))).alias("ts"), F.lit(1.0).alias("value"))
    rows = series.clean_series(samples).withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    assert sum(r["count"] for r in rows) == 4000
    assert max(r["count"] for r in rows) < 400
