"""Series operators over raw samples: clean-up, grid resampling, counter rates.

Input rows are ``(metric, labels, ts, value)``. A series is the metric plus its
whole label map; because maps are not orderable, a series is keyed by its label
entries sorted by key (``skey``). All per-series work runs after one shuffle by
series: deduplication, the ``lead``/``lag`` windows and the per-tick aggregates
reuse that partitioning, so no second exchange is planned for them.

A sample at time ``s`` can serve at most ``lookback / step`` ticks, so each
sample is exploded to the tick indices it covers instead of joining samples to
the grid with a range condition.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import series_key, selector

SERIES = ["sid", "metric", "skey"]
MICROS = 1_000_000
SAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class TickGrid:
    """Evaluation ticks ``start + step * k`` for ``k = 0 .. count - 1``."""

    start: datetime
    step_s: int
    count: int

    @staticmethod
    def between(start: datetime, end: datetime, step_s: int) -> "TickGrid":
        """Ticks anchored at ``start`` up to and including ``end``."""
        n = int((end - start).total_seconds() // step_s) + 1
        return TickGrid(start, step_s, n)

    @property
    def start_us(self) -> int:
        st = self.start if self.start.tzinfo else self.start.replace(tzinfo=timezone.utc)
        return int(st.timestamp()) * MICROS + st.microsecond

    @property
    def step_us(self) -> int:
        return self.step_s * MICROS

    @property
    def end(self) -> datetime:
        return self.start + timedelta(seconds=self.step_s * (self.count - 1))

    def tick_at(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("long") * F.lit(self.step_us))

    def first_tick_at_or_after(self, us: Column) -> Column:
        """Index of the first tick >= the time ``us`` (microseconds)."""
        return F.ceil((us - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")

    def ticks(self, spark) -> DataFrame:
        return spark.range(self.count).select(self.tick_at(F.col("id")).alias("tick"))


def ts_us(c: str = "ts") -> Column:
    return F.unix_micros(F.col(c))


def clean_series(samples: DataFrame, start: datetime | None = None,
                 end: datetime | None = None) -> DataFrame:
    """One value per (series, ts): NaN and NULL dropped, repeats collapsed, largest kept.

    The optional time bounds select ``start < ts <= end`` and reach the Parquet
    scan as pushed filters. The output is hash-partitioned by series, and every
    later per-series window or aggregate reuses that partitioning. The samples are
    counted first: with more of them there are more tasks, not larger ones.
    """
    s = samples
    if start is not None:
        s = s.filter(F.col("ts") > F.lit(start))
    if end is not None:
        s = s.filter(F.col("ts") <= F.lit(end))
    s = s.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    tasks = max(s.sparkSession.sparkContext.defaultParallelism, -(-s.count() // SAMPLES_PER_TASK))
    # ``sid`` is a fast 64-bit hash of the series used to partition and to
    # short-circuit sort comparisons; ``metric, skey`` keep series exact.
    s = (s.withColumn("skey", series_key())
         .withColumn("sid", F.xxhash64("metric", "skey"))
         .repartition(tasks, "sid")
         .groupBy(*SERIES, "ts")
         .agg(F.max("value").alias("value")))
    return s


def with_labels(df: DataFrame) -> DataFrame:
    """Restore the label map from the sorted entries."""
    return df.withColumn("labels", F.map_from_entries("skey"))


def select_series(samples: DataFrame, metrics, equal=None, not_equal=None) -> DataFrame:
    """Rows of the listed metrics whose labels pass the tests (metric filter is pushed down)."""
    metrics = [metrics] if isinstance(metrics, str) else list(metrics)
    df = samples.filter(F.col("metric").isin(metrics))
    if equal or not_equal:
        df = df.filter(selector(None, equal, not_equal))
    return df


def range_resample(samples: DataFrame, grid: TickGrid, lookback_s: int = 300,
                   keep_key: bool = False) -> DataFrame:
    """Value of each series at every grid tick: its latest sample in (t - lookback, t].

    A sample at ``s`` followed by one at ``n`` serves the ticks in
    ``[s, min(n, s + lookback))``; each sample is exploded to those tick indices.
    Returns ``metric, labels, tick, value`` (plus ``skey`` when ``keep_key``).
    """
    s = clean_series(samples, grid.start - timedelta(seconds=lookback_s), grid.end)
    return resample_clean(s, grid, lookback_s, keep_key)


def resample_clean(s: DataFrame, grid: TickGrid, lookback_s: int = 300,
                   keep_key: bool = False) -> DataFrame:
    """``range_resample`` over the output of :func:`clean_series`."""
    lb_us = lookback_s * MICROS
    w = Window.partitionBy(*SERIES).orderBy("ts")
    us = ts_us()
    nxt = F.lead(us).over(w)
    stop = F.least(F.coalesce(nxt, us + F.lit(lb_us)), us + F.lit(lb_us))
    k_lo = F.greatest(grid.first_tick_at_or_after(us), F.lit(0))
    k_hi = F.least(grid.first_tick_at_or_after(stop) - 1, F.lit(grid.count - 1))
    # Labels are rebuilt once per sample, before the fan-out to ticks.
    s = (s.select(*SERIES, "value", k_lo.alias("k_lo"), k_hi.alias("k_hi"))
         .filter(F.col("k_lo") <= F.col("k_hi"))
         .transform(with_labels)
         .select(*SERIES, "labels", "value", F.explode(F.sequence("k_lo", "k_hi")).alias("k"))
         .select(*SERIES, "labels", grid.tick_at(F.col("k")).alias("tick"), "value"))
    cols = ["metric", "labels", "tick", "value"] + (["skey"] if keep_key else [])
    return s.select(*cols)


def counter_rate(samples: DataFrame, grid: TickGrid, range_s: int = 300,
                 keep_key: bool = False) -> DataFrame:
    """Per-second increase of each counter over (t - range, t] at every tick.

    Counter resets add the value before the drop when both neighbours fall in
    the window; the result is extrapolated towards the window edges unless a
    sample is too far from them (1.1 average gaps), and the start-side
    extrapolation never goes below a zero counter. Fewer than two samples give
    no row; an infinite sample gives NULL. Returns ``metric, labels, tick, rate``.
    """
    s = clean_series(samples, grid.start - timedelta(seconds=range_s), grid.end)
    return rate_clean(s, grid, range_s, keep_key)


def rate_clean(s: DataFrame, grid: TickGrid, range_s: int = 300,
               keep_key: bool = False) -> DataFrame:
    """``counter_rate`` over the output of :func:`clean_series`."""
    r_us = range_s * MICROS
    w = Window.partitionBy(*SERIES).orderBy("ts")
    us = ts_us()
    s = s.select(*SERIES, "value", us.alias("us"),
                 F.lag("value").over(w).alias("prev_v"), F.lag(us).over(w).alias("prev_us"))
    k_lo = F.greatest(grid.first_tick_at_or_after(F.col("us")), F.lit(0))
    k_hi = F.least(grid.first_tick_at_or_after(F.col("us") + F.lit(r_us)) - 1, F.lit(grid.count - 1))
    s = (s.withColumn("k_lo", k_lo).withColumn("k_hi", k_hi)
         .filter(F.col("k_lo") <= F.col("k_hi"))
         .withColumn("k", F.explode(F.sequence("k_lo", "k_hi")))
         .withColumn("t_us", F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)))
    drop = F.when(F.col("prev_v").isNotNull() & (F.col("value") < F.col("prev_v"))
                  & (F.col("prev_us") > F.col("t_us") - F.lit(r_us)), F.col("prev_v")).otherwise(F.lit(0.0))
    agg = (s.groupBy(*SERIES, "k", "t_us")
           .agg(F.count("*").alias("n"),
                F.min("us").alias("t_first"), F.max("us").alias("t_last"),
                F.min_by("value", "us").alias("first"), F.max_by("value", "us").alias("last"),
                F.sum(drop).alias("resets"),
                F.max(F.abs("value") == F.lit(float("inf"))).alias("has_inf"))
           .filter(F.col("n") >= 2))
    inc = F.col("last") - F.col("first") + F.col("resets")
    span = (F.col("t_last") - F.col("t_first")) / F.lit(float(MICROS))
    gap = span / (F.col("n") - 1)
    head0 = (F.col("t_first") - (F.col("t_us") - F.lit(r_us))) / F.lit(float(MICROS))
    tail0 = (F.col("t_us") - F.col("t_last")) / F.lit(float(MICROS))
    head1 = F.when(head0 >= gap * 1.1, gap / 2).otherwise(head0)
    tail = F.when(tail0 >= gap * 1.1, gap / 2).otherwise(tail0)
    head = F.when((inc > 0) & (F.col("first") >= 0),
                  F.least(head1, span * F.col("first") / inc)).otherwise(head1)
    rate = inc * (span + head + tail) / span / F.lit(float(range_s))
    out = agg.select(*SERIES, grid.tick_at(F.col("k")).alias("tick"),
                     F.when(F.col("has_inf"), F.lit(None).cast("double")).otherwise(rate).alias("rate"))
    out = with_labels(out)
    cols = ["metric", "labels", "tick", "rate"] + (["skey"] if keep_key else [])
    return out.select(*cols)


def latest_in_range(samples: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Latest non-NaN sample of every series with ts in (start, end]."""
    s = clean_series(samples, start, end)
    out = (s.groupBy(*SERIES)
           .agg(F.max_by(F.struct("ts", "value"), "ts").alias("last")))
    return with_labels(out).select("metric", "labels", F.col("last.ts").alias("ts"),
                                   F.col("last.value").alias("value"))


def instant_snapshot(samples: DataFrame, at: datetime, lookback_s: int = 300) -> DataFrame:
    """Latest value of every series as of ``at`` within the lookback."""
    return latest_in_range(samples, at - timedelta(seconds=lookback_s), at)


def last_not_null(samples: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Each series reduced to its last non-missing value in (start, end]."""
    return latest_in_range(samples, start, end)


def match_labels(samples: DataFrame, metric: str, equal=None, not_equal=None) -> DataFrame:
    """Every sample row of the matching series, unchanged (repeats and NaN kept)."""
    return samples.filter(selector(metric, equal, not_equal))
