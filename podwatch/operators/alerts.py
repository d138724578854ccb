"""Confirmation, ranking and presentation of detector events.

The confirmation rule counts hits in a row per pod. A pod's events are cut into
slices of time, which are counted apart: inside a slice, a running count of misses
numbers the islands of consecutive hits, and a running count of hits in an island is
the streak. Each slice is then reduced to one row (did it have a miss, and how many
hits ended it), and a pass over those rows gives the streak that every slice starts
with. So a pod with most of the events is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import severity, short_name
from .ordered import join_groups


def consecutive_filter(events: DataFrame, entity: Sequence[str] = ("cluster", "pod"),
                       order: Sequence[str] = ("tick_time", "event_id"), hit: str = "is_anomaly",
                       score: str = "anomaly_score", required: int = 3, threshold: float = 0.58,
                       slice_s: int = 3600) -> DataFrame:
    """Add ``model_flag``, ``streak``, confirmed ``is_anomaly`` and ``severity``.

    A hit adds one to the pod's streak and a miss resets it; an absent tick
    leaves it alone. A hit is confirmed from the ``required``-th in a row on;
    earlier hits are 'pending'. Other rows keep the score's severity. ``order``
    starts with the time, which is cut into slices of ``slice_s`` seconds. The
    events are read twice, so costly ones should be written first.
    """
    entity = list(entity)
    piece = [*entity, "_slice"]
    df = (events.withColumn("model_flag", F.col(hit)).withColumn("_hit", F.coalesce(F.col(hit), F.lit(False)))
          .withColumn("_slice", F.floor(F.unix_micros(F.col(order[0])) / F.lit(slice_s * 1_000_000))))
    w = Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_island", F.sum(F.when(F.col("_hit"), 0).otherwise(1)).over(w))
    wi = Window.partitionBy(*piece, "_island").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_run", F.when(F.col("_hit"), F.sum(F.col("_hit").cast("int")).over(wi)).otherwise(F.lit(0)))

    # One row for each slice: a slice without a miss adds its hits to the streak before it, any other starts anew.
    ends = df.groupBy(*piece).agg(F.max("_island").alias("_misses"), F.max_by("_run", F.struct(*order)).alias("_last"))
    ws = Window.partitionBy(*entity).orderBy("_slice")
    ends = ends.withColumn("_start", F.sum(F.when(F.col("_misses") > 0, 1).otherwise(0)).over(ws))
    total = F.sum("_last").over(Window.partitionBy(*entity, "_start").orderBy("_slice"))
    carried = ends.withColumn("_total", total).select(*piece, F.coalesce(F.lag("_total").over(ws), F.lit(0)).alias("_carried"))

    df = join_groups(df, carried, piece)
    df = df.withColumn("streak", F.when(F.col("_hit") & (F.col("_island") == 0), F.col("_run") + F.col("_carried"))
                       .otherwise(F.col("_run")).cast("int"))
    confirmed = F.col("_hit") & (F.col("streak") >= required)
    sev = F.when(F.col("_hit") & (F.col("streak") < required), F.lit("pending")).otherwise(severity(score, threshold))
    cols = [c for c in events.columns if c != hit]
    return df.select(*cols, "model_flag", "streak", confirmed.alias("is_anomaly"), sev.alias("severity"))


def rank_events(events: DataFrame, tick: Sequence[str] = ("cluster", "tick_time"), score: str = "anomaly_score",
                tie: Sequence[str] = ("pod", "event_id")) -> DataFrame:
    """rank = 1, 2, ... per tick by score descending (NULL last), ties by pod then id."""
    w = Window.partitionBy(*tick).orderBy(F.col(score).desc_nulls_last(), *[F.col(c).asc() for c in tie])
    return events.withColumn("rank", F.row_number().over(w))


def with_severity(events: DataFrame, score: str = "anomaly_score", threshold: float = 0.58) -> DataFrame:
    return events.withColumn("severity", severity(score, threshold))


def score_timeline(events: DataFrame, line: float = 0.5) -> DataFrame:
    """Score and model flag per pod over time with the short pod name and a reference line."""
    return (events.select("event_id", "cluster", "pod", short_name("pod").alias("short_name"), "tick_time",
                          "anomaly_score", F.when(F.col("is_anomaly"), 1).otherwise(0).alias("predicted"),
                          F.lit(float(line)).alias("threshold"))
            .orderBy("pod", "tick_time"))
