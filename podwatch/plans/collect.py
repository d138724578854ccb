"""Collector: from raw samples or stored query answers to labelled feature runs.

The whole path is one lazy plan: select and clean series, take rates and
resample (one shuffle by series), sum per pod and align (one aggregation on
``(entity, tick)``), then fill, delta, drop and roll per pod (one shuffle by
pod). Writing appends a run to a table partitioned by label.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import pod_metrics as pm
from ..operators.series import TickGrid
from ..sources import responses as resp

log = logging.getLogger(__name__)

FEATURE_COLUMNS = feat.BASE_COLUMNS + feat.ROLLING_COLUMNS


def features_from_samples(samples: DataFrame, grid: TickGrid, namespace: str = "apps",
                          window_s: int = 300, restart_absent_null: bool = True,
                          values: DataFrame | None = None) -> DataFrame:
    """Per ``(cluster, pod, tick)`` feature rows built from raw samples.

    Returns ``cluster, timestamp, pod`` and the 18 feature columns. A metric
    with no value anywhere in a cluster is ignored there and stays NULL.
    ``values`` may pass per-series values already computed by
    ``pod_metrics.series_values`` (for example, materialised for the log).
    """
    if values is None:
        values = pm.series_values(samples, pm.pod_queries(namespace), grid, window_s)
    wide = pm.wide_from_values(values).withColumnRenamed("tick", "timestamp")
    f = feat.build_features(wide, "cluster", "timestamp", restart_absent_null=restart_absent_null)
    return f.select("cluster", "timestamp", "pod", *FEATURE_COLUMNS)


def aligned_from_responses(responses: DataFrame, caller: str | None = None) -> DataFrame:
    """align_metrics over the usable range answers, optionally of one caller."""
    r = responses if caller is None else responses.filter(F.col("caller") == caller)
    pts = resp.decode_range(r)
    wide = feat.align_metrics(pts, ["collection_id", "timestamp", "pod"])
    return wide.select("collection_id", "timestamp", "pod", *feat.ALIGNED_METRICS)


def features_from_responses(responses: DataFrame, caller: str | None = "collector",
                            restart_absent_null: bool = True) -> DataFrame:
    """Per ``(collection_id, pod, timestamp)`` feature rows, as the collector builds them."""
    wide = aligned_from_responses(responses, caller)
    f = feat.build_features(wide, "collection_id", "timestamp", restart_absent_null=restart_absent_null)
    return f.select("collection_id", "timestamp", "pod", *FEATURE_COLUMNS)


def features_from_points(points: DataFrame, restart_absent_null: bool = True) -> DataFrame:
    """Feature rows from decoded range points (``collection_id, query_name, pod, timestamp, value``)."""
    wide = feat.align_metrics(points, ["collection_id", "timestamp", "pod"])
    wide = wide.select("collection_id", "timestamp", "pod", *feat.ALIGNED_METRICS)
    f = feat.build_features(wide, "collection_id", "timestamp", restart_absent_null=restart_absent_null)
    return f.select("collection_id", "timestamp", "pod", *FEATURE_COLUMNS)


def label_rows(features: DataFrame, label: str | None = "normal", label_col: str | None = None,
               collected_at=None) -> DataFrame:
    """Stamp a run label (a constant, or an existing column) and a collection time."""
    lab = F.col(label_col) if label_col else F.lit(label)
    if collected_at is None:
        collected_at = datetime.now(timezone.utc)
    ts = collected_at if not isinstance(collected_at, datetime) else F.lit(collected_at)
    return features.withColumn("label", lab).withColumn("collected_at", ts)


def write_run(rows: DataFrame, path: str, fmt: str = "parquet", run_col: str | None = None) -> None:
    """Append labelled rows to a run table partitioned by label (and run, if given: one file each).

    CSV output carries a header so runs can be read back by column name.
    """
    parts = ["label"] + ([run_col] if run_col else [])
    if run_col:
        rows = rows.repartition(*parts)
    w = rows.write.mode("append").partitionBy(*parts)
    if fmt == "csv":
        # Microsecond timestamps with their offset, so a run reads back exactly.
        w.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    else:
        w.format(fmt).save(path)


def collection_log(samples: DataFrame, grid: TickGrid, namespace: str = "apps",
                   window_s: int = 300, values: DataFrame | None = None) -> DataFrame:
    """Series and point counts per per-pod metric, as the collector logs them."""
    v = values if values is not None else pm.series_values(samples, pm.pod_queries(namespace), grid, window_s)
    return (v.groupBy("name")
            .agg(F.countDistinct("metric", "labels").alias("series"), F.count("*").alias("points")))


def require_data(stats_rows) -> None:
    """Fail when no metric returned any point."""
    if not any((r["points"] or 0) > 0 for r in stats_rows):
        raise ValueError("no metric returned data")
