"""The six per-pod series the detector learns from, and other per-tick panels.

Each per-pod series sums its member series per ``(cluster, pod, tick)``:
counters after taking their rate per series (a rate must be taken before the
sum), gauges after resampling them to the grid. The per-tick sums are plain
aggregations, so Spark combines map-side first and a hot pod with many series
(for example per-core CPU series) shrinks to one row per tick before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import label
from .series import TickGrid, clean_series, rate_clean, resample_clean, select_series


@dataclass(frozen=True)
class PodQuery:
    """One per-pod series: source metric, counter or gauge, and label tests."""

    metric: str
    counter: bool
    equal: dict = field(default_factory=dict)
    not_equal: dict = field(default_factory=dict)


def pod_queries(namespace: str = "apps") -> dict[str, PodQuery]:
    """The collector's six per-pod series for one namespace, in feature order."""
    ns = {"namespace": namespace}
    return {
        "cpu_usage_rate": PodQuery("container_cpu_usage_seconds_total", True, ns, {"container": ""}),
        "memory_working_set_bytes": PodQuery("container_memory_working_set_bytes", False, ns, {"container": ""}),
        "network_receive_bytes_rate": PodQuery("container_network_receive_bytes_total", True, ns),
        "network_transmit_bytes_rate": PodQuery("container_network_transmit_bytes_total", True, ns),
        "pod_restarts_total": PodQuery("kube_pod_container_status_restarts_total", False, ns),
        "pod_ready": PodQuery("kube_pod_status_ready", False, {**ns, "condition": "true"}),
    }


POD_SERIES = list(pod_queries().keys())


def _query_cond(q: PodQuery):
    cond = F.col("metric") == F.lit(q.metric)
    for k, v in q.equal.items():
        cond = cond & (label(k) == F.lit(v))
    for k, v in q.not_equal.items():
        cond = cond & (label(k) != F.lit(v))
    return cond


def wanted_samples(samples: DataFrame, queries: dict[str, PodQuery]) -> DataFrame:
    """The samples whose metric and labels match one of the queries, unchanged."""
    conds = [_query_cond(q) for q in queries.values()]
    wanted = conds[0]
    for c in conds[1:]:
        wanted = wanted | c
    return select_series(samples, sorted({q.metric for q in queries.values()})).filter(wanted)


def series_values(samples: DataFrame, queries: dict[str, PodQuery], grid: TickGrid,
                  window_s: int = 300) -> DataFrame:
    """Per-series values at every tick for several per-pod queries at once.

    One scan and one shuffle by series serve all queries: counters take the
    rate path and gauges the resample path over the same cleaned input.
    Returns ``name, cluster, pod, metric, labels, tick, value``.
    """
    # Label tests run before the shuffle, so only matching series are moved.
    base = clean_series(wanted_samples(samples, queries), grid.start - timedelta(seconds=window_s), grid.end)
    parts = []
    counters = sorted({q.metric for q in queries.values() if q.counter})
    gauges = sorted({q.metric for q in queries.values() if not q.counter})
    if counters:
        r = rate_clean(base.filter(F.col("metric").isin(counters)), grid, window_s)
        parts.append(r.withColumnRenamed("rate", "value"))
    if gauges:
        parts.append(resample_clean(base.filter(F.col("metric").isin(gauges)), grid, window_s))
    vals = parts[0]
    for p in parts[1:]:
        vals = vals.unionByName(p)
    tags = [F.when(_query_cond(q), F.lit(name)) for name, q in queries.items()]
    # One pass tags each series value with every query it belongs to.
    tagged = vals.withColumn("name", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    return tagged.select("name", label("cluster").alias("cluster"), label("pod").alias("pod"),
                         "metric", "labels", "tick", "value")


def pod_series(samples: DataFrame, name: str, grid: TickGrid, namespace: str = "apps",
               window_s: int = 300) -> DataFrame:
    """One per-pod series: ``cluster, pod, tick, <name>``."""
    q = {name: pod_queries(namespace)[name]}
    v = series_values(samples, q, grid, window_s)
    return (v.groupBy("cluster", "pod", "tick").agg(F.sum("value").alias(name)))


def pod_metrics_wide(samples: DataFrame, grid: TickGrid, namespace: str = "apps",
                     window_s: int = 300) -> DataFrame:
    """All six per-pod series aligned on ``(cluster, pod, tick)``.

    A key exists when any series has a value there; a series without a value at
    that key is NULL. One pivot with listed values replaces five outer joins.
    """
    return wide_from_values(series_values(samples, pod_queries(namespace), grid, window_s))


def wide_from_values(values: DataFrame) -> DataFrame:
    """Per-series values (``series_values``) summed and aligned per (cluster, pod, tick)."""
    # Conditional sums need a single aggregation (a pivot plans two).
    return (values.groupBy("cluster", "pod", "tick")
            .agg(*[F.sum(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in POD_SERIES]))


def gauge_sum(samples: DataFrame, metric: str, grid: TickGrid, group=("cluster",),
              equal=None, not_equal=None, lookback_s: int = 300, out: str = "value") -> DataFrame:
    """Sum of a gauge's resampled series per group and tick."""
    q = {out: PodQuery(metric, False, dict(equal or {}), dict(not_equal or {}))}
    v = series_values(samples, q, grid, lookback_s)
    return v.groupBy(*group, "tick").agg(F.sum("value").alias(out))


def series_count(samples: DataFrame, metric: str, grid: TickGrid, group=("cluster",),
                 equal=None, lookback_s: int = 300, out: str = "n") -> DataFrame:
    """Number of a metric's series with a resampled value per group and tick."""
    q = {out: PodQuery(metric, False, dict(equal or {}))}
    v = series_values(samples, q, grid, lookback_s)
    return v.groupBy(*group, "tick").agg(F.count("*").alias(out))
