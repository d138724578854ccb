"""Label-map access and series selectors.

A series is a metric name plus its whole label map. An absent label compares
equal to the empty string, as in the metrics store's selector language.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(name: str, labels: str = "labels") -> Column:
    """Value of label ``name``, '' when absent."""
    return F.coalesce(F.try_element_at(F.col(labels), F.lit(name)), F.lit(""))


def raw_label(name: str, labels: str = "labels") -> Column:
    """Value of label ``name``, NULL when absent."""
    return F.try_element_at(F.col(labels), F.lit(name))


def series_key(labels: str = "labels") -> Column:
    """Orderable, exact identity of a label map: its entries sorted by key."""
    return F.sort_array(F.map_entries(F.col(labels)))


def selector(metric: str | None = None, equal: Mapping[str, str] | None = None,
             not_equal: Mapping[str, str] | None = None, metric_col: str = "metric",
             labels: str = "labels") -> Column:
    """Predicate for ``metric{k="v", k2!="w"}``. Comparisons are exact."""
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col(metric_col) == F.lit(metric))
    for k, v in (equal or {}).items():
        cond = cond & (label(k, labels) == F.lit(v))
    for k, v in (not_equal or {}).items():
        cond = cond & (label(k, labels) != F.lit(v))
    return cond
