"""Batch detection: latest features per poll, scoring, confirmation and ranking.

The model (forest, scaler, cutoff, feature list) is loaded once; its node
table is broadcast and scoring is a vectorised pandas UDF with no shuffle.
Scores are written once before confirmation reads them; ranking is a window per poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import is_finite, severity
from ..operators import alerts
from ..session import run_dir, written
from ..sources.models import Model
from . import train


def detection_events(rows: DataFrame, model: Model, threshold: float = 0.58, keep=("collection_id", "poll_time", "pod"),
                     keep_unscored: bool = False) -> DataFrame:
    """Score rows; ``anomaly_score`` rounded to 4 decimals, flag and severity from the raw score.

    Rows whose features are not all finite have no score; they are dropped
    unless ``keep_unscored`` (then they count as misses).
    """
    if not keep_unscored:  # before scoring, so that the filter does not score the rows a second time
        for name in model.features:
            rows = rows.filter(is_finite(name))
    s = train.score(rows, model, strict=True)
    flag = F.coalesce(F.col("score") > F.lit(model.cutoff), F.lit(False))
    return s.select(*keep, F.bround("score", 4).alias("anomaly_score"), flag.alias("is_anomaly"),
                    severity("score", threshold).alias("severity"), F.col("score").alias("raw_score"))


def detect_and_confirm(rows: DataFrame, model: Model, threshold: float = 0.58, required: int = 3) -> DataFrame:
    """Per pod in poll order: streak, confirmation and pending severity; rank per poll."""
    ev = written(detection_events(rows, model, threshold, keep_unscored=True), run_dir(rows.sparkSession, "scored"))
    c = alerts.consecutive_filter(ev.withColumnRenamed("severity", "score_severity"), entity=("pod",),
                                  order=("poll_time", "collection_id"), score="raw_score", required=required,
                                  threshold=threshold)
    r = alerts.rank_events(c, tick=("collection_id",), score="anomaly_score", tie=("pod",))
    return r.select("collection_id", "poll_time", "pod", "anomaly_score", "model_flag", "streak", "is_anomaly",
                    "severity", F.col("rank").cast("int"))
