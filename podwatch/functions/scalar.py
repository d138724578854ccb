"""Scalar column helpers: missing values, clamps, severities and colour bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

def null_double() -> Column:
    return F.lit(None).cast("double")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL is the only missing-value marker downstream."""
    c = col(c)
    return F.when(F.isnan(c), null_double()).otherwise(c)


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_infinite(c: str | Column) -> Column:
    c = col(c)
    return F.abs(c) == F.lit(float("inf"))


def clamp01(c: str | Column) -> Column:
    """min(max(x, 0), 1) that keeps NULL as NULL (greatest/least skip NULLs)."""
    c = col(c)
    return F.when(c.isNull(), null_double()).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def severity(score: str | Column, threshold: float = 0.58) -> Column:
    """'normal' below t, 'warning' below 1.5 t, else 'critical'; NULL stays NULL.

    The upper bound is computed in double, so 0.58 * 1.5 is 0.8699999999999999.
    """
    s = col(score)
    t = float(threshold)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s < F.lit(t), "normal")
            .when(s < F.lit(t * 1.5), "warning")
            .otherwise("critical"))


def band(value: str | Column, base: str, steps: Sequence[tuple[float, str]]) -> Column:
    """Colour of the highest step whose lower bound (inclusive) the value reaches."""
    v = col(value)
    out = F.lit(base)
    for bound, colour in sorted(steps):
        out = F.when(v >= F.lit(float(bound)), F.lit(colour)).otherwise(out)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(out)


def short_name(pod: str | Column) -> Column:
    """Text of a pod name before its first '-', or the whole name."""
    return F.substring_index(col(pod), "-", 1)


def safe_ratio(num: str | Column, den: str | Column, zero: float | None = 0.0) -> Column:
    """num / den, or ``zero`` when the denominator is 0 or NULL."""
    q = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(float(zero)))


# Dashboard stat panels and their colour steps: base colour, then (lower bound, colour).
PANEL_BANDS = {
    "ready_pods": ("red", [(3.0, "yellow"), (5.0, "green")]),
    "firing_alerts": ("green", [(1.0, "yellow"), (3.0, "red")]),
    "availability": ("red", [(0.95, "yellow"), (0.99, "green")]),
    "budget_remaining": ("red", [(0.2, "yellow"), (0.5, "green")]),
    "cpu_pressure": ("green", [(0.3, "yellow"), (0.7, "red")]),
    "budget_used": ("green", [(0.5, "yellow"), (0.8, "red")]),
    "pod_ready": ("red", [(1.0, "green")]),
}
