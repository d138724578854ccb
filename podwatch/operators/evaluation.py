"""Detector evaluation: ground truth from stress injections, confusion counts,
precision/recall/F1, per-class report, ROC curve, AUC and score histograms.

Ground truth is an existence test (an injection on the same pod running at the
event time): merged injection intervals are bucketed by time, and events are
semi- and anti-joined on (pod, bucket), so overlapping injections count once,
no event is duplicated and a hot pod does not land in one task. Curves and AUC use distributed prefix sums
over distinct scores; ties count half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import null_double, safe_ratio
from .ordered import cumulative


def unique_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Replayed copies (same event id) counted once."""
    return events.dropDuplicates([key])


def injection_spans(injections: DataFrame, bucket_s: int = 300) -> DataFrame:
    """Merged injection intervals per pod, one row per time bucket they touch.

    Overlapping injections on a pod are merged (gaps and islands over the
    pod's own injections), so an event matches at most one interval, and each
    interval is listed under every ``bucket_s`` bucket it covers.
    """
    end = F.coalesce(F.col("ended_at"), F.col("started_at") + F.make_dt_interval(secs=F.col("duration_s")))
    inj = (injections.select("pod", F.unix_micros("started_at").alias("s"), F.unix_micros(end).alias("e"))
           .filter(F.col("e") > F.col("s")))
    w = Window.partitionBy("pod").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    inj = inj.withColumn("_new", F.when(reach.isNull() | (F.col("s") > reach), 1).otherwise(0))
    inj = inj.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = inj.groupBy("pod", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    b = F.lit(bucket_s * 1_000_000)
    return merged.select("pod", "s", "e", F.explode(F.sequence(F.floor(F.col("s") / b).cast("long"),
                                                             F.floor((F.col("e") - 1) / b).cast("long"))).alias("_b"))


def with_truth(events: DataFrame, injections: DataFrame, time_col: str = "tick_time",
               out: str = "actual", bucket_s: int = 300) -> DataFrame:
    """Add ``actual`` = 1 when an injection on the same pod runs at the event time.

    An injection runs in [started_at, end), where end is ``ended_at`` or, when
    that was not recorded, ``started_at + duration_s``. The match is an
    equi-join on (pod, time bucket) with the interval test as a residual
    condition, so a pod with a large share of the events is spread over its
    buckets, and adaptive execution can split what remains skewed. Overlapping
    injections count once; no event is duplicated.
    """
    spans = injection_spans(injections, bucket_s)
    t = F.unix_micros(F.col(time_col))
    e = events.withColumn("_b", F.floor(t / F.lit(bucket_s * 1_000_000)).cast("long")).withColumn("_t", t)
    cond = ((e["pod"] == spans["pod"]) & (e["_b"] == spans["_b"]) & (spans["s"] <= e["_t"]) & (e["_t"] < spans["e"]))
    # Merged intervals are disjoint, so an event meets at most one of them.
    return e.join(spans, cond, "left").select(*[e[c] for c in events.columns],
                                              F.when(spans["s"].isNotNull(), 1).otherwise(0).alias(out))


def with_prediction(events: DataFrame, flag: str = "is_anomaly", out: str = "predicted") -> DataFrame:
    return events.withColumn(out, F.when(F.col(flag), 1).otherwise(0))


def confusion_counts(df: DataFrame, group: Sequence[str] = (), actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """tp, fp, fn, tn (bigint) per group; empty cells are 0."""
    a, p = F.col(actual) == 1, F.col(predicted) == 1
    return df.groupBy(*group).agg(
        F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Four rows ``(actual, predicted, n)``, always, 0 when a cell is empty."""
    c = confusion_counts(df, (), actual, predicted)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    arr = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("n"))
                    for a, p, n in cells])
    return c.select(F.explode(arr).alias("c")).select("c.*")


def prf(tp, fp, fn):
    """Precision, recall and F1 columns, each 0 on a zero denominator."""
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(2 * precision * recall, precision + recall)
    return precision, recall, f1


def binary_metrics(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, precision, recall, F1 and event counts per group."""
    c = confusion_counts(df, group)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision, recall, f1 = prf(tp, fp, fn)
    return c.select(*group, "tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"),
                    f1.alias("f1_score"), (tp + fp + fn + tn).alias("test_samples"),
                    (tp + fp).alias("anomaly_samples_detected"), (tp + fn).alias("anomaly_samples_actual"))


def classification_report(df: DataFrame) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg'."""
    c = confusion_counts(df)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    acc = safe_ratio(tp + tn, n)
    w = lambda a, b: safe_ratio(a * s0 + b * s1, n)
    row = lambda name, p, r, f, s: F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                                            f.alias("f1_score"), s.cast("long").alias("support"))
    arr = F.array(row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
                  row("accuracy", null_double(), null_double(), acc, n),
                  row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
                  row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n))
    return c.select(F.explode(arr).alias("r")).select("r.*")


def score_counts(df: DataFrame, group: Sequence[str] = (), score: str = "score",
                 actual: str = "actual") -> DataFrame:
    """Positives and negatives per distinct (group, score); NULL scores left out."""
    return (df.filter(F.col(score).isNotNull())
            .groupBy(*group, F.col(score).alias("score"))
            .agg(F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) != 1).alias("neg")))


def roc_curve(df: DataFrame, score: str = "score", actual: str = "actual") -> DataFrame:
    """(threshold, fpr, tpr): a (NULL, 0, 0) start, then one row per distinct score, descending."""
    sc = score_counts(df, (), score, actual)
    tot = sc.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(tot["P"] or 0), int(tot["N"] or 0)
    spark = df.sparkSession
    empty = "threshold double, fpr double, tpr double"
    if P == 0 or N == 0:
        return spark.createDataFrame([], empty)
    cum = cumulative(sc, "score", ["pos", "neg"], descending=True)
    pts = cum.select(F.col("score").alias("threshold"), (F.col("cum_neg") / F.lit(float(N))).alias("fpr"),
                     (F.col("cum_pos") / F.lit(float(P))).alias("tpr"))
    start = spark.createDataFrame([(None, 0.0, 0.0)], empty)
    return start.unionByName(pts).orderBy(F.desc_nulls_first("threshold"))


def auc(df: DataFrame, group: Sequence[str] = (), score: str = "score", actual: str = "actual") -> DataFrame:
    """positives, negatives and AUC per group: P(pos > neg) + half P(pos = neg); NULL without both classes."""
    group = list(group)
    sc = score_counts(df, group, score, actual)
    cum = cumulative(sc, "score", ["neg"], group=group)
    part = cum.select(*group, "pos", "neg",
                      (F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * 0.5)).alias("wins"))
    agg = part.groupBy(*group).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                   F.sum("wins").alias("wins"))
    value = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*group, "positives", "negatives", value.alias("auc"))


def score_histogram(df: DataFrame, bins: int = 40, score: str = "score", actual: str = "actual") -> DataFrame:
    """``bins`` equal-width bins per class over the class's own range (last bin closed).

    A flat range is widened by 0.5 on each side. Every bin is listed, 0 when empty.
    """
    s = df.filter(F.col(score).isNotNull()).select(F.col(actual).alias("actual"), F.col(score).alias("score"))
    lo_hi = s.groupBy("actual").agg(F.min("score").alias("lo0"), F.max("score").alias("hi0"))
    flat = F.col("lo0") == F.col("hi0")
    bounds = lo_hi.select("actual",
                          F.when(flat, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                          F.when(flat, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # At most two rows (one per class), so the broadcast size is bounded.
    binned = s.join(F.broadcast(bounds), "actual").select(
        "actual", F.least(F.floor((F.col("score") - F.col("lo")) / F.col("width")).cast("int") + 1,
                          F.lit(bins)).alias("bin"))
    counts = binned.groupBy("actual", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("actual", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["actual", "bin"], "left").select(
        "actual", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))
    return out


def rank_runs(runs: DataFrame, group: str = "experiment") -> DataFrame:
    """Finished runs ranked per experiment by F1, then precision (NULL last), then run id."""
    done = runs.filter((F.col("status") == "FINISHED") & F.col("f1_score").isNotNull())
    w = Window.partitionBy(group).orderBy(F.col("f1_score").desc(), F.col("precision").desc_nulls_last(),
                                          F.col("run_id").asc())
    return done.withColumn("rank", F.row_number().over(w)).withColumn("is_best", F.col("rank") == 1)


def contamination_cutoff(events: DataFrame, versions: DataFrame, score: str = "anomaly_score",
                         key: str = "model_version", grid: int = 2000, accuracy: int = 20000) -> DataFrame:
    """Approximate score cutoff (1 - contamination quantile) per model version.

    A fixed grid of quantiles is sketched per version in one aggregate (the
    quantile level differs per version, and sketch levels must be constants);
    the level nearest to 1 - contamination is then picked. With ``grid``
    steps the rank error stays within n / (2 grid) + n / accuracy.
    """
    probs = [i / grid for i in range(grid + 1)]
    sk = events.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx(score, probs, accuracy).alias("_q"),
                                 F.avg(F.col("is_anomaly").cast("double")).alias("observed_share"))
    sk = sk.join(versions, key, "inner")
    idx = F.round((F.lit(1.0) - F.col("contamination")) * grid).cast("int")
    cut = sk.select(key, "contamination", "n", F.element_at("_q", idx + 1).alias("cutoff"), "observed_share")
    flagged = (events.join(cut.select(key, "cutoff"), key, "inner")
               .groupBy(key).agg(F.count_if(F.col(score) > F.col("cutoff")).alias("flagged")))
    out = cut.join(flagged, key, "left")
    return out.select(key, "contamination", "n", "cutoff", F.coalesce("flagged", F.lit(0)).alias("flagged"),
                      (F.coalesce("flagged", F.lit(0)) / F.col("n")).alias("flagged_share"), "observed_share")
