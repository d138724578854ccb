"""Feature building per pod: align, gap-fill, restart delta, complete rows, rolling stats.

All windows are partitioned by the entity (a pod within a collection or a
cluster) and ordered by time, and they share one exchange and one sort.
Fill and rolling frames count rows, not time, as the collector did.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import null_double, is_infinite, nan_to_null
from ..session import shared_dir

log = logging.getLogger(__name__)

# The six per-pod series, as aligned (cumulative restart count included).
ALIGNED_METRICS = [
    "cpu_usage_rate",
    "memory_working_set_bytes",
    "network_receive_bytes_rate",
    "network_transmit_bytes_rate",
    "pod_restarts_total",
    "pod_ready",
]

# The six base columns of a feature row (restart delta replaces the cumulative count).
BASE_COLUMNS = [
    "cpu_usage_rate",
    "memory_working_set_bytes",
    "network_receive_bytes_rate",
    "network_transmit_bytes_rate",
    "pod_ready",
    "restart_delta",
]

ROLLING_COLUMNS = [f"{c}_rolling_{s}" for c in BASE_COLUMNS for s in ("mean", "std")]

# The eleven model inputs, in the order the model expects them.
MODEL_FEATURES = [
    "cpu_usage_rate",
    "cpu_usage_rate_rolling_mean",
    "cpu_usage_rate_rolling_std",
    "memory_working_set_bytes",
    "memory_working_set_bytes_rolling_mean",
    "memory_working_set_bytes_rolling_std",
    "network_receive_bytes_rate",
    "network_receive_bytes_rate_rolling_mean",
    "network_receive_bytes_rate_rolling_std",
    "restart_delta",
    "restart_delta_rolling_mean",
]


def _window(entity: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*entity).orderBy(order)


def align_metrics(points: DataFrame, key: Sequence[str], names: Sequence[str] = ALIGNED_METRICS,
                  name_col: str = "query_name", value_col: str = "value") -> DataFrame:
    """Long ``(key..., name, value)`` points to one wide row per key.

    A full outer match on the key: every key present in any series gives a row,
    and a series without a point there is NULL. Several values at one key keep
    the largest non-NULL one.
    """
    return (points.filter(F.col(name_col).isin(list(names)))
            .groupBy(*key).agg(*[F.max(F.when(F.col(name_col) == n, F.col(value_col))).alias(n) for n in names]))


def forward_fill(df: DataFrame, entity: Sequence[str], order: str,
                 columns: Sequence[str] = ALIGNED_METRICS, limit: int = 2) -> DataFrame:
    """Fill the first ``limit`` NULLs of each gap with the last value (rows, not time)."""
    w = _window(entity, order).rowsBetween(-limit, 0)
    cols = set(columns)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def restart_delta(df: DataFrame, entity: Sequence[str], order: str,
                  source: str = "pod_restarts_total", out: str = "restart_delta",
                  present: Column | None = None) -> DataFrame:
    """Increase of a cumulative count since the previous row; missing or negative is 0.

    ``present`` (a boolean column) marks entities whose source series exists at
    all; where it is false the delta is NULL, since there is nothing to derive.
    """
    w = _window(entity, order)
    d = F.col(source) - F.lag(source).over(w)
    delta = F.when(d.isNull() | F.isnan(d) | (d < 0), F.lit(0.0)).otherwise(d)
    if present is not None:
        delta = F.when(present, delta).otherwise(null_double())
    return df.select(*[F.col(c) for c in df.columns if c != source], delta.alias(out))


def presence(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group, whether each column has any non-NULL value (``has_<c>``)."""
    return df.groupBy(*group).agg(*[F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str], has: dict[str, Column] | None = None) -> DataFrame:
    """Keep rows where no present metric column is NULL (infinities are kept).

    ``has`` maps a column to a boolean column telling whether it exists for the
    row's group; an absent column is ignored.
    """
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if has and c in has:
            ok = ok | ~has[c]
        cond = cond & ok
    return df.filter(cond)


def rolling_stats(df: DataFrame, entity: Sequence[str], order: str,
                  columns: Sequence[str] = BASE_COLUMNS, size: int = 5,
                  mean: bool = True, std: bool = True) -> DataFrame:
    """Trailing ``size``-row mean and sample std per entity, from the first row on.

    Mean and std skip NULLs and are NULL without values; std is 0 for a single
    value. A frame holding an infinity has an infinite mean (NULL with both
    signs) and a NULL std.
    """
    w = _window(entity, order).rowsBetween(-(size - 1), 0)
    extra = []
    for c in columns:
        n = F.count(c).over(w)
        if mean:
            extra.append(nan_to_null(F.avg(c).over(w)).alias(f"{c}_rolling_mean"))
        if std:
            has_inf = F.max(is_infinite(c)).over(w)
            sd = (F.when(n == 0, null_double()).when(has_inf, null_double())
                  .when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp(c).over(w)))
            extra.append(sd.alias(f"{c}_rolling_std"))
    return df.select("*", *extra)


def delta_rows(aligned: DataFrame, group, order: str = "timestamp", entity_extra: Sequence[str] = ("pod",),
               restart_absent_null: bool = True, stored: bool = False) -> DataFrame:
    """Aligned metrics gap-filled and with the restart delta, beside what each group has (``has_<metric>``).

    ``group`` is the scope within which a metric with no value at all counts as
    absent (a collection, or a cluster). With ``restart_absent_null`` a group
    without any restart count gets a NULL delta (the derived column is absent
    too); otherwise the delta is 0. ``stored`` tells that the aligned rows come from
    storage, so that reading them twice costs little.
    """
    groups = [group] if isinstance(group, str) else list(group)
    entity = [*groups, *entity_extra]
    # The aligned rows feed both the per-group presence flags and the per-pod
    # windows; checkpointing them once (to the shared checkpoint folder) avoids
    # computing the series twice and cuts the lineage.
    if not stored:
        shared_dir(aligned.sparkSession)
        aligned = aligned.checkpoint(eager=True)
    df = aligned.join(presence(aligned, groups, ALIGNED_METRICS), on=groups, how="left")
    df = forward_fill(df, entity, order, ALIGNED_METRICS)
    return restart_delta(df, entity, order, present=F.col("has_pod_restarts_total") if restart_absent_null else None)


def build_features(aligned: DataFrame, group, order: str = "timestamp",
                   entity_extra: Sequence[str] = ("pod",), with_rolling: bool = True,
                   restart_absent_null: bool = True, stored: bool = False) -> DataFrame:
    """Aligned per-pod metrics to feature rows, in the collector's order.

    Steps: :func:`delta_rows`, drop incomplete rows, then rolling mean and std
    over 5 rows. The delta sees rows that are later dropped; the rolling frames
    do not.
    """
    groups = [group] if isinstance(group, str) else list(group)
    df = delta_rows(aligned, groups, order, entity_extra, restart_absent_null, stored)
    has_map = {c: F.col(f"has_{c}") for c in ALIGNED_METRICS if c != "pod_restarts_total"}
    has_map["restart_delta"] = F.col("has_pod_restarts_total")
    df = drop_incomplete(df, BASE_COLUMNS, has_map).drop(*[f"has_{c}" for c in ALIGNED_METRICS])
    return rolling_stats(df, [*groups, *entity_extra], order) if with_rolling else df


def latest_per_entity(df: DataFrame, entity: Sequence[str], order: str,
                      since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Each entity's newest row, if it lies in (since, until]."""
    w = Window.partitionBy(*entity).orderBy(F.col(order).desc())
    top = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    if since is not None:
        top = top.filter(F.col(order) > since)
    if until is not None:
        top = top.filter(F.col(order) <= until)
    return top


def resolve_features(columns: Sequence[str], wanted: Sequence[str] = MODEL_FEATURES, strict: bool = False) -> list[str]:
    """The wanted features that a table has, in the wanted order.

    Absent ones are logged, or an error when ``strict``; so is having none at all.
    """
    absent = sorted(set(wanted).difference(columns), key=list(wanted).index)
    if absent and (strict or len(absent) == len(wanted)):
        raise ValueError(f"missing model features: {absent}")
    if absent:
        log.warning("model features not in the table, left out: %s", absent)
    return [name for name in wanted if name not in absent]


def select_features(df: DataFrame, keep: Sequence[str] = ("source_file", "timestamp", "pod"),
                    features: Sequence[str] = MODEL_FEATURES, strict: bool = False) -> DataFrame:
    """The ``keep`` columns that exist, then the features of ``resolve_features``."""
    return df.select(*filter(df.columns.__contains__, keep), *resolve_features(df.columns, features, strict))
