"""Robust scaling: centre by the median, divide by the interquartile range.

Fitted on normal training rows only. Quartiles interpolate linearly between
order statistics; a zero IQR is replaced by 1 so a constant feature is only
centred. Approximate sketches are used on request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .radix import radix_quantiles


def robust_scaler_fit(df: DataFrame, features: Sequence[str], approx: bool = False,
                      accuracy: int = 10000) -> DataFrame:
    """``feature, position, q1, median, q3, iqr, scale``; no rows for empty input.

    Exact quartiles of all features come from the same few passes of
    :func:`radix_quantiles`; ``approx`` merges fixed-size sketches.
    """
    probs = [0.25, 0.5, 0.75]
    feats = list(features)
    if approx:
        aggs = [F.percentile_approx(c, probs, accuracy).alias(f"q{i}") for i, c in enumerate(feats)]
        row = df.agg(F.count(F.lit(1)).alias("_n"), *aggs)
        entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                                     F.col(f"q{i}")[0].alias("a"), F.col(f"q{i}")[1].alias("b"),
                                     F.col(f"q{i}")[2].alias("c")) for i, c in enumerate(feats)])
        fit = row.filter(F.col("_n") > 0).select(F.explode(entries).alias("e")).select("e.*")
    else:
        q = radix_quantiles(df, feats, probs)
        pos = F.lit(None).cast("int")
        for i, c in enumerate(feats):
            pos = F.when(F.col("feature") == c, F.lit(i + 1)).otherwise(pos)
        fit = q.select("feature", pos.alias("position"), F.col("q0").alias("a"), F.col("q1").alias("b"),
                       F.col("q2").alias("c"))
    q1, med, q3 = (F.col(x).cast("double") for x in ("a", "b", "c"))
    iqr = q3 - q1
    return fit.select("feature", "position", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      iqr.alias("iqr"), F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def fitted_params(fit: DataFrame) -> list[tuple[str, float, float]]:
    """The fit as ``(feature, median, scale)`` in position order (at most a few dozen rows)."""
    rows = fit.orderBy("position").collect()
    return [(r["feature"], float(r["median"]), float(r["scale"])) for r in rows]


def robust_scaler_transform(df: DataFrame, params: Sequence[tuple[str, float, float]],
                            prefix: str = "", keep: Sequence[str] | None = None) -> DataFrame:
    """``(f - median) / scale`` for each fitted feature; NULL and infinities pass through."""
    scaled = [((F.col(f) - F.lit(m)) / F.lit(s)).alias(f"{prefix}{f}") for f, m, s in params]
    names = {f for f, _, _ in params}
    others = [c for c in (keep if keep is not None else df.columns) if prefix or c not in names]
    return df.select(*others, *scaled)
