"""Distributed prefix sums over a sort key, without a single-partition window.

Keys are cut into ranges at approximate quantiles; each range is summed (a
small table), the ranges' running offsets are computed per group, and the
rows of each range are then summed in order within their own window
partition. No task ever holds more than one range of one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def with_range_bucket(df: DataFrame, key: str, buckets: int, out: str = "_bucket",
                      accuracy: int = 10000) -> DataFrame:
    """Add ``out``: the index of the approximate-quantile range holding ``key``.

    Range bounds come from one sketch pass; each row finds its range by binary
    search (``Bucketizer``), so the cost per row grows with log(buckets).
    Equal keys always share a range and ranges are ordered like the keys.
    """
    if buckets <= 1:
        return df.withColumn(out, F.lit(0).cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, accuracy).alias("b")).first()["b"] or []
    bounds = sorted({float(b) for b in bounds if b is not None and b == b})
    if not bounds:
        return df.withColumn(out, F.lit(0).cast("double"))
    from pyspark.ml.feature import Bucketizer
    splits = [float("-inf"), *bounds, float("inf")]
    tmp = df.withColumn("_key_d", F.col(key).cast("double"))
    b = Bucketizer(splits=splits, inputCol="_key_d", outputCol=out, handleInvalid="keep")
    return b.transform(tmp).drop("_key_d")


def join_groups(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols``; a NULL key is a group like any other."""
    other = right.withColumnsRenamed({c: f"_other_{c}" for c in cols})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in cols])
    return left.join(other, same).drop(*[f"_other_{c}" for c in cols])


def cumulative(df: DataFrame, key: str, cols: Sequence[str], group: Sequence[str] = (),
               descending: bool = False, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the group whose key is <= (or >=) this one.

    ``df`` must hold one row per (group, key). The number of ranges grows with
    the number of rows so that each range stays around ``rows_per_bucket``.
    """
    group = list(group)
    n = df.count()
    if n == 0:
        return df.select(*df.columns, *[F.lit(0).cast("long").alias(f"cum_{c}") for c in cols])
    buckets = -(-n // rows_per_bucket)
    b = with_range_bucket(df, key, buckets, accuracy=max(10000, 4 * buckets))
    if descending:
        b = b.withColumn("_bucket", -F.col("_bucket"))
    sums = b.groupBy(*group, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    wb = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, "_bucket",
                          *[F.coalesce(F.sum(f"_tot_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in cols])
    joined = join_groups(b, offsets, [*group, "_bucket"])
    order = F.col(key).desc() if descending else F.col(key).asc()
    wr = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(*df.columns, *[(F.sum(c).over(wr) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols])
    return out


def numbered(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... over the whole table in the given order.

    Rows are dealt to tasks by ranges of the order and written once; each range is
    numbered on its own, behind the sizes of the ranges before it.
    """
    shared_dir(df.sparkSession)
    placed = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return placed.join(offsets, "_range").select(*df.columns, place.cast("int").alias(out))


def exact_quantiles(long: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = (),
                    prefix: str = "q", rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Equal values are first collapsed with their multiplicity (map-side
    partial aggregation keeps heavy ties cheap) and written once for the
    passes that follow. Running counts over the
    distinct values come from :func:`cumulative`, and the order statistics
    at the needed ranks are picked in one aggregation per group. No task holds
    more than one key range of one group, unlike a buffering percentile.
    Returns ``group..., n, <prefix>0, <prefix>1, ...``; NULL values are skipped.
    """
    group = list(group)
    whole = not group
    shared_dir(long.sparkSession)
    if whole:
        long, group = long.withColumn("_g", F.lit(0)), ["_g"]
    vc = (long.filter(F.col(value).isNotNull()).groupBy(*group, value)
          .agg(F.count(F.lit(1)).alias("_m")).checkpoint())
    keep = [] if whole else group
    cum = cumulative(vc, value, ["_m"], group=group, rows_per_bucket=rows_per_bucket)
    sizes = vc.groupBy(*group).agg(F.sum("_m").alias("_n"))
    j = join_groups(cum, sizes, group)
    picks = []
    for k, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [F.min(F.when(F.col("cum__m") > lo, F.col(value))).alias(f"_lo{k}"),
                  F.min(F.when(F.col("cum__m") > hi, F.col(value))).alias(f"_hi{k}")]
    agg = j.groupBy(*group, "_n").agg(*picks)
    outs = []
    for k, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo, v_hi = F.col(f"_lo{k}"), F.col(f"_hi{k}")
        q = F.when(hi == lo, v_lo).otherwise((hi - pos) * v_lo + (pos - lo) * v_hi)
        outs.append(q.alias(f"{prefix}{k}"))
    return agg.select(*keep, F.col("_n").alias("n"), *outs)
