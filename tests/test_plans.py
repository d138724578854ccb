"""Plan shape: pushdown, no Python in the feature path, no single-partition windows, stable results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podwatch import jobs
from podwatch.operators import pod_metrics as pm
from podwatch.operators import series
from podwatch.plans import collect

from .compare import assert_same_rows
from .conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return f"{data_root()}/sf0.01"


def test_series_scan_pushes_metric_and_time(spark, tables):
    df = jobs.pod_cpu_rate(spark, tables)
    p = plan(df)
    assert "PushedFilters" in p and "seconds_total" in p and "GreaterThan" in p
    assert "ReadSchema: struct<metric:string,labels:map<string,string>,ts:timestamp,value:double>" in p


def test_rate_needs_one_exchange_per_series_pass(spark, tables):
    df = jobs.counter_rate(spark, tables)
    p = plan(df)
    assert p.count("Exchange hashpartitioning") == 1


def test_feature_path_has_no_python_and_no_single_partition(spark, tables):
    wide = pm.pod_metrics_wide(jobs._samples(spark, tables), jobs.GRID_15S)
    f = collect.features_from_samples(jobs._samples(spark, tables), jobs.GRID_15S)
    for df in (wide, f):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p
        assert "SinglePartition" not in p


def test_alert_windows_are_partitioned(spark, tables):
    for df in (jobs.consecutive_filter(spark, tables), jobs.rank_events(spark, tables),
               jobs.slo_breach_alert(spark, tables)):
        assert "SinglePartition" not in plan(df)


def test_results_ignore_partitioning(spark, tables):
    samples = jobs._samples(spark, tables)
    a = series.counter_rate(samples, jobs.GRID_15S).withColumn("labels", F.to_json("labels"))
    b = series.counter_rate(samples.repartition(13).sortWithinPartitions(F.rand(3)), jobs.GRID_15S) \
        .withColumn("labels", F.to_json("labels"))
    assert_same_rows(a.collect(), b.collect(), a.columns)
