"""Run files: columns bound by header, missing columns NULL, repeats kept, no files is an error."""

from __future__ import annotations

import os

import pytest

from podwatch.sources import runs


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_files_are_bound_by_header(spark, scratch):
    write(f"{scratch}/a/metrics_normal_1.csv",
          "timestamp,pod,cpu_usage_rate,pod_ready,label\n2026-01-01 00:00:00,p1,0.5,1,normal\n"
          "2026-01-01 00:00:00,p1,0.5,1,normal\n")
    # Same columns in another order, and one metric missing.
    write(f"{scratch}/b/metrics_anomaly_2.csv",
          "pod,timestamp,label,cpu_usage_rate\np2,2026-01-01 00:00:15,anomaly,9.0\n")
    df = runs.read_run_files(spark, f"{scratch}/*/metrics_*.csv")
    out = runs.load_runs(df, ["source_file", "timestamp", "pod", "cpu_usage_rate", "pod_ready", "label"]).collect()
    assert [r["pod"] for r in out] == ["p1", "p1", "p2"]
    assert out[2]["cpu_usage_rate"] == 9.0 and out[2]["pod_ready"] is None and out[2]["label"] == "anomaly"
    assert out[0]["source_file"].endswith("metrics_normal_1.csv")


def test_no_files_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        runs.read_run_files(spark, f"{scratch}/none/*.csv")
