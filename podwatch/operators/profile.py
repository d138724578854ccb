"""Profiles of labelled runs: label counts, per-label statistics, correlations, spans.

All statistics are single-pass aggregates with map-side partial aggregation, but
for the exact quartiles, which take a fixed number of passes (the ``approx``
variants merge fixed-size sketches in one).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..functions.scalar import is_finite
from .radix import radix_quantiles

ship_by_value(__name__)


def label_distribution(runs: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per label (NULL is its own group), total rows and each label's share."""
    counts = runs.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(label_col, "rows", total.alias("total"),
                         (F.col("rows") / total).alias("share"))


def unpivot_features(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Long ``(keys..., feature, value)`` rows, one per feature of each input row."""
    return df.unpivot(list(keys), list(features), "feature", "value")


def describe_by_label(runs: DataFrame, features: Sequence[str], label_col: str = "label",
                      approx: bool = False, accuracy: int = 10000, digits: int = 4) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per (label, feature).

    Only finite values count. Quartiles interpolate linearly between order
    statistics (``approx`` uses a mergeable sketch instead). All doubles are
    rounded half-even to ``digits`` decimals.
    """
    long = unpivot_features(runs.select(label_col, *features), [label_col], features)
    v = F.when(is_finite("value"), F.col("value"))
    probs = [0.25, 0.5, 0.75]
    stats = long.groupBy(label_col, "feature").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        *([F.percentile_approx(v, probs, accuracy).alias("q")] if approx else []))
    if approx:
        stats = stats.select("*", *[F.col("q")[i].alias(f"q{i}") for i in range(3)]).drop("q")
    else:
        finite = runs.select(label_col, *[F.when(is_finite(c), F.col(c)).alias(c) for c in features])
        q = radix_quantiles(finite, features, probs, label_col).drop("n") \
            .withColumnsRenamed({label_col: "_label", "feature": "_feature"})
        same = F.col(label_col).eqNullSafe(F.col("_label")) & (F.col("feature") == F.col("_feature"))
        stats = stats.join(q, same, "left").drop("_label", "_feature")
    r = lambda c: F.bround(c, digits)
    return stats.select(label_col, "feature", "count", r(F.col("mean")).alias("mean"),
                        r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
                        r(F.col("q0")).alias("q25"), r(F.col("q1")).alias("q50"),
                        r(F.col("q2")).alias("q75"), r(F.col("max")).alias("max"))


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete finite rows.

    Every task multiplies its Arrow batches as matrices and passes on one row for
    each pair: the number of rows, both means and the co-moments around them. Those
    rows add up exactly around the means of the whole table. The correlation is
    NULL for fewer than two rows or a zero variance.
    """
    names, n = list(features), len(features)
    left, right = np.triu_indices(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, sums = np.full(n, np.nan), np.zeros((4, n, n))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], 1)
            valid = np.isfinite(x)
            first = x[valid.argmax(0), np.arange(n)] if len(x) else shift
            shift = np.where(np.isnan(shift) & np.isfinite(first), first, shift)  # near the data, so that little cancels
            x, valid = np.where(valid, x - shift, 0.0), valid.astype(float)
            sums += np.stack([valid.T @ valid, x.T @ valid, (x * x).T @ valid, x.T @ x])
        count, total, square, product = sums
        held = count[left, right] > 0
        i, j = left[held], right[held]
        k, a, b = count[i, j], total[i, j], total[j, i]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (i, j, k, shift[i] + a / k, shift[j] + b / k, product[i, j] - a * b / k,
                                   square[i, j] - a * a / k, square[j, i] - b * b / k)], names=columns)

    columns = ["i", "j", "n", "mean_a", "mean_b", "both", "var_a", "var_b"]
    parts = df.select(*[F.col(c).cast("double") for c in names]).mapInArrow(
        run, "i long, j long, n double, mean_a double, mean_b double, both double, var_a double, var_b double")
    pair = Window.partitionBy("i", "j")
    for side in "ab":  # measured from one of the parts, so that equal means give exactly zero
        base = F.min(f"mean_{side}").over(pair)
        away = F.col(f"mean_{side}") - base
        parts = parts.withColumn(f"off_{side}", away - F.sum(F.col("n") * away).over(pair) / F.sum("n").over(pair))
    a, b, k = F.col("off_a"), F.col("off_b"), F.col("n")
    stats = parts.groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum(F.col("both") + k * a * b).alias("c"),
                                        F.sum(F.col("var_a") + k * a * a).alias("va"), F.sum(F.col("var_b") + k * b * b).alias("vb"))
    pairs = df.sparkSession.createDataFrame([(int(x), int(y), names[x], names[y]) for x, y in zip(left, right)],
                                            "i long, j long, feature_a string, feature_b string")
    corr = F.when((F.col("n") > 1) & (F.col("va") > 0) & (F.col("vb") > 0), F.col("c") / (F.sqrt("va") * F.sqrt("vb")))
    both = pairs.join(stats, ["i", "j"], "left").withColumn("corr", corr)
    return both.select(F.explode(F.when(F.col("i") == F.col("j"), F.array(F.struct("feature_a", "feature_b")))
                                 .otherwise(F.array(F.struct("feature_a", "feature_b"), F.struct(
                                     F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"))))).alias("f"),
                       "corr").select("f.*", "corr")


def anomaly_span(runs: DataFrame, label_col: str = "label", ts_col: str = "timestamp") -> DataFrame:
    """First and last time of anomaly-labelled rows as one span; no row when none."""
    return (runs.filter(F.col(label_col) == "anomaly")
            .agg(F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 0))


def pod_timeline(runs: DataFrame, shift_hours: int = -5) -> DataFrame:
    """CPU and memory (MB) per pod in local time, ordered by pod then time."""
    local = F.col("timestamp") + F.make_dt_interval(hours=F.lit(shift_hours))
    return (runs.select("pod", "source_file", "label", local.alias("local_time"), "cpu_usage_rate",
                        (F.col("memory_working_set_bytes") / F.lit(1e6)).alias("memory_mb"))
            .orderBy("pod", "local_time"))
