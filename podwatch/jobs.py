"""Table-level jobs: each reads the monitoring tables below a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet
dataset per table (``metric_samples.parquet``, ``range_responses.parquet``, ...).
The evaluation span, namespace and thresholds are the monitored deployment's
settings and are gathered in :data:`SPAN` and the constants below.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import features as feat
from .operators import pod_metrics as pm
from .operators import series as ser
from .sources import responses as resp
from .operators import alerts
from .operators import evaluation as evl
from .operators import forest
from .operators import profile as prof
from .operators import reports
from .operators import scaling
from .operators import slo
from .functions.labels import label
from .plans import collect
from .plans import detect
from .plans import train
from .sources import models
from .sources import runs as runs_src
from .sources import samples as samples_src
from .session import run_dir, shared_dir
from .sources.tables import read_table

log = logging.getLogger(__name__)

UTC = timezone.utc

# The monitored span: 15 s evaluation ticks from 08:00 for three hours, SLI records every 5 min.
SPAN_START = datetime(2026, 3, 2, 8, 0, 0, tzinfo=UTC)
GRID_15S = ser.TickGrid(SPAN_START, 15, 721)
GRID_5M = ser.TickGrid(SPAN_START, 300, 37)
INSTANT_AT = datetime(2026, 3, 2, 11, 0, 0, tzinfo=UTC)
LAST_HOUR = (datetime(2026, 3, 2, 10, 0, 0, tzinfo=UTC), INSTANT_AT)
NAMESPACE = "apps"
LOOKBACK_S = 300
RATE_RANGE_S = 300


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


# ---------------------------------------------------------------- series
def match_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the CPU counter in the namespace, named containers only."""
    return ser.match_labels(_samples(spark, tables_dir), "container_cpu_usage_seconds_total",
                            {"namespace": NAMESPACE}, {"container": ""})


def range_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series on the 15 s grid with a 5 minute lookback."""
    return ser.range_resample(_samples(spark, tables_dir), GRID_15S, LOOKBACK_S)


def instant_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every series at the end of the span."""
    return ser.instant_snapshot(_samples(spark, tables_dir), INSTANT_AT, LOOKBACK_S)


def last_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last non-missing value of every series within the last hour."""
    return ser.last_not_null(_samples(spark, tables_dir), *LAST_HOUR)


COUNTERS = ["container_cpu_usage_seconds_total", "container_network_receive_bytes_total",
            "container_network_transmit_bytes_total"]


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second rate of every network and CPU counter series over 5 minutes."""
    s = ser.select_series(_samples(spark, tables_dir), COUNTERS)
    return ser.counter_rate(s, GRID_15S, RATE_RANGE_S)


def _pod_series(spark, tables_dir, name):
    return pm.pod_series(_samples(spark, tables_dir), name, GRID_15S, NAMESPACE, LOOKBACK_S) \
        .select("cluster", "pod", "tick", name)


def pod_cpu_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU cores used per pod at each tick."""
    return _pod_series(spark, tables_dir, "cpu_usage_rate")


def pod_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-set bytes per pod at each tick."""
    return _pod_series(spark, tables_dir, "memory_working_set_bytes")


def pod_network_rx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received bytes per second per pod at each tick."""
    return _pod_series(spark, tables_dir, "network_receive_bytes_rate")


def pod_network_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transmitted bytes per second per pod at each tick."""
    return _pod_series(spark, tables_dir, "network_transmit_bytes_rate")


def pod_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative restarts per pod at each tick."""
    return _pod_series(spark, tables_dir, "pod_restarts_total")


def pod_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness per pod at each tick."""
    return _pod_series(spark, tables_dir, "pod_ready")


# ---------------------------------------------------------------- responses
def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "range_responses")


def _write_rejects(spark, responses, kind):
    out = run_dir(spark, "decode")
    resp.rejects(responses.filter(F.col("query_kind") == kind)).write.parquet(f"{out}/rejects")
    return out


def decode_range_response(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Points of every usable stored range answer; unusable answers go to a reject table.

    With ``strict`` the job fails on the first unusable answer instead.
    Bodies are parsed once: points and rejects are written together, and the
    two parts are read back separately.
    """
    out = run_dir(spark, "decode")
    both = resp.decode_range_with_rejects(_responses(spark, tables_dir))
    both.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(out)
    schema = both.schema.add("rejected", "boolean")  # given, as nothing may have been written
    decoded = spark.read.schema(schema).parquet(out)
    if strict:
        resp.fail_on_reject(decoded.filter("rejected"))
    return (decoded.filter(~F.col("rejected"))
            .select("response_id", "collection_id", "query_name", "pod", "timestamp", "value"))


def decode_instant_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series values of every usable stored instant answer; unusable answers go to a reject table."""
    r = _responses(spark, tables_dir)
    _write_rejects(spark, r, "instant")
    return resp.decode_instant(r)


def collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usability, series and point counts per stored answer."""
    return resp.collection_stats(_responses(spark, tables_dir))


def align_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six per-pod answers of each collection as one wide row per timestamp and pod."""
    pts = resp.decode_range(_responses(spark, tables_dir))
    wide = feat.align_metrics(pts, ["collection_id", "timestamp", "pod"])
    return wide.select("collection_id", "timestamp", "pod", *feat.ALIGNED_METRICS)


# ---------------------------------------------------------------- features
def _aligned(spark, tables_dir, caller=None):
    return collect.aligned_from_responses(_responses(spark, tables_dir), caller)


ENTITY = ["collection_id", "pod"]


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned answers with the first two missing values of each gap filled."""
    return feat.forward_fill(_aligned(spark, tables_dir), ENTITY, "timestamp")


DELTA_COLUMNS = ["collection_id", "timestamp", "pod", *feat.BASE_COLUMNS]


def restart_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled rows with the restart count turned into a non-negative delta, NULL in collections without a count."""
    return feat.delta_rows(_aligned(spark, tables_dir), "collection_id").select(*DELTA_COLUMNS)


def _complete_rows(spark, tables_dir):
    return feat.build_features(_aligned(spark, tables_dir), "collection_id", with_rolling=False)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left complete after filling (absent metrics of a collection ignored)."""
    return _complete_rows(spark, tables_dir).select(*DELTA_COLUMNS)


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing five-row mean per pod of each base metric."""
    r = feat.rolling_stats(_complete_rows(spark, tables_dir), ENTITY, "timestamp", std=False)
    return r.select("collection_id", "timestamp", "pod", *[f"{c}_rolling_mean" for c in feat.BASE_COLUMNS])


def rolling_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing five-row sample standard deviation per pod of each base metric."""
    r = feat.rolling_stats(_complete_rows(spark, tables_dir), ENTITY, "timestamp", mean=False)
    return r.select("collection_id", "timestamp", "pod", *[f"{c}_rolling_std" for c in feat.BASE_COLUMNS])


def _collected_at(responses):
    return responses.groupBy("collection_id").agg(F.max("requested_at").alias("collected_at"))


def collect_features_from_responses(spark: SparkSession, tables_dir: str, run_label: str = "normal") -> DataFrame:
    """Feature rows of every collector run, stamped with ``run_label``, from its stored answers.

    Unusable answers are written to a reject table and the rows are appended as
    one run per collection to a run table partitioned by label; the result is
    read back from that table. A collection in which no metric has a value gives
    no run and is recorded as failed; the job fails only when all of them do.
    """
    r = _responses(spark, tables_dir)
    out = run_dir(spark, "collector")
    collector = r.filter(F.col("caller") == "collector")
    # Bodies are parsed once: points and rejects are written together and read back.
    both = resp.decode_range_with_rejects(collector)
    both.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(f"{out}/decoded")
    decoded = spark.read.schema(both.schema.add("rejected", "boolean")).parquet(f"{out}/decoded")
    decoded.filter(F.col("rejected")).select("response_id", "collection_id", "query_name", "reason") \
        .write.parquet(f"{out}/rejects")
    points = decoded.filter(~F.col("rejected")).drop("rejected", "reason")
    with_values = points.filter(F.col("value").isNotNull()).select("collection_id").distinct()
    empty = collector.select("collection_id").distinct().join(with_values, "collection_id", "left_anti")
    empty.write.parquet(f"{out}/failed_collections")
    failed = spark.read.schema(empty.schema).parquet(f"{out}/failed_collections").count()
    if failed:
        log.warning("%d collections have no value in any metric; see %s/failed_collections", failed, out)
        if with_values.isEmpty():
            raise ValueError("no collection has a value in any metric")
    f = collect.features_from_points(points)
    rows = f.join(_collected_at(r), "collection_id", "left").withColumn("label", F.lit(run_label))
    collect.write_run(rows, f"{out}/runs", run_col="collection_id")
    back = spark.read.schema(rows.schema).parquet(f"{out}/runs")
    return back.select("collection_id", "timestamp", "pod", *collect.FEATURE_COLUMNS, "label", "collected_at")


def latest_per_pod(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pod's newest feature row per detector poll, if within the last five minutes."""
    r = _responses(spark, tables_dir)
    return _latest_rows(r)


def _latest_rows(r):
    f = collect.features_from_responses(r, "detector")
    polls = r.filter(F.col("caller") == "detector").groupBy("collection_id").agg(F.max("eval_end").alias("poll_time"))
    f = f.join(polls, "collection_id", "inner")
    top = feat.latest_per_entity(f, ENTITY, "timestamp",
                                 since=F.col("poll_time") - F.expr(f"INTERVAL {LOOKBACK_S} SECONDS"),
                                 until=F.col("poll_time"))
    return top.select("collection_id", "timestamp", "pod", *collect.FEATURE_COLUMNS, "poll_time")


def collect_features(spark: SparkSession, tables_dir: str, run_label: str = "normal") -> DataFrame:
    """Labelled per-pod feature rows on the 15 s grid, built from raw samples.

    Logs series and point counts per metric, fails when no metric has data,
    appends the run (one label and collection time) to a run table
    partitioned by label and returns the rows read back from it.
    """
    samples = _samples(spark, tables_dir)
    # The per-series values feed both the log and the features: compute them once.
    shared_dir(spark)
    values = pm.series_values(samples, pm.pod_queries(NAMESPACE), GRID_15S, LOOKBACK_S).checkpoint(eager=True)
    stats = collect.collection_log(samples, GRID_15S, NAMESPACE, LOOKBACK_S, values=values).collect()
    for s in stats:
        log.info("metric %s: %d series, %d points", s["name"], s["series"], s["points"])
    collect.require_data(stats)
    f = collect.features_from_samples(samples, GRID_15S, NAMESPACE, LOOKBACK_S, values=values)
    rows = collect.label_rows(f, run_label)
    out = run_dir(spark, "collector")
    collect.write_run(rows, f"{out}/runs")
    back = spark.read.parquet(f"{out}/runs")
    aligned_rows = pm.wide_from_values(values).count()
    log.info("rows: %d aligned, %d dropped as incomplete", aligned_rows, aligned_rows - back.count())
    return back.select("cluster", "timestamp", "pod", *collect.FEATURE_COLUMNS, "label")


# ---------------------------------------------------------------- labelled runs
def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "labelled_runs")


RUN_COLUMNS = ["source_file", "timestamp", "pod", *feat.BASE_COLUMNS, "label", "collected_at"]
DOUBLE_COLUMNS = [*feat.BASE_COLUMNS, *feat.ROLLING_COLUMNS]


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled run row, columns by name, in time order; no rows is an error."""
    r = runs_src.require_rows(_runs(spark, tables_dir))
    return runs_src.load_runs(r, RUN_COLUMNS)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven model features of every run row, in model order."""
    return feat.select_features(_runs(spark, tables_dir))


def label_and_keep_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rows with their 0/1 truth, normal rows only."""
    r = train.truth(_runs(spark, tables_dir))
    r = r.filter(F.col("y") == 0)
    return r.select("source_file", "timestamp", "pod", "label", F.col("y").cast("int").alias("y"),
                    *feat.MODEL_FEATURES)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per run label, total and share."""
    return prof.label_distribution(_runs(spark, tables_dir))


DESCRIBE_FEATURES = [c for c in DOUBLE_COLUMNS if c != "pod_ready"]


def describe_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics per label of every numeric run column except readiness."""
    return prof.describe_by_label(_runs(spark, tables_dir), DESCRIBE_FEATURES)


def approx_describe_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_by_label, with sketch-based quartiles for very large inputs."""
    return prof.describe_by_label(_runs(spark, tables_dir), DESCRIBE_FEATURES, approx=True)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the numeric run columns."""
    return prof.correlation_matrix(_runs(spark, tables_dir), DOUBLE_COLUMNS)


def anomaly_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last time of anomaly-labelled rows."""
    return prof.anomaly_span(_runs(spark, tables_dir))


def pod_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU and memory (MB) per pod in local time (UTC - 5 h)."""
    return prof.pod_timeline(_runs(spark, tables_dir), -5)


# ---------------------------------------------------------------- model
def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, class-exact 80/20 split of finite run rows."""
    s = train.split_rows(_runs(spark, tables_dir))
    return s.select("source_file", "timestamp", "pod", F.col("y").cast("int").alias("y"), "is_test")


def _normal_finite(spark, tables_dir):
    rows = train.finite_rows(_runs(spark, tables_dir))
    return rows.filter(F.col("label") == "normal")


def robust_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and IQR of each model feature over normal rows."""
    return scaling.robust_scaler_fit(_normal_finite(spark, tables_dir), feat.MODEL_FEATURES)


def approx_robust_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As robust_scaler_fit, with sketch-based quartiles."""
    return scaling.robust_scaler_fit(_normal_finite(spark, tables_dir), feat.MODEL_FEATURES, approx=True)


def robust_scaler_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run row's model features centred by the median and divided by the IQR."""
    fit = scaling.robust_scaler_fit(_normal_finite(spark, tables_dir), feat.MODEL_FEATURES)
    params = scaling.fitted_params(fit)
    return scaling.robust_scaler_transform(_runs(spark, tables_dir), params, prefix="scaled_",
                                           keep=["source_file", "timestamp", "pod", "label"])


def model_store(spark: SparkSession, tables_dir: str) -> str:
    """Folder of all model versions that were trained on these very run rows."""
    rows = _runs(spark, tables_dir).select(F.xxhash64("*").cast("decimal(38,0)").alias("row"))
    n, total = rows.agg(F.count("*"), F.sum("row")).first()
    return f"{shared_dir(spark)}/podwatch/models/{n}-{total or 0}"


def trained_model(spark: SparkSession, tables_dir: str) -> tuple[models.Model, dict, str]:
    """Train a new version with default parameters; returns (model, metrics, path)."""
    return train.train_and_evaluate(spark, _runs(spark, tables_dir), model_store(spark, tables_dir))


def current_model(spark: SparkSession, tables_dir: str) -> tuple[models.Model, str]:
    """The newest complete version for these run rows, loaded with its own scaler; trained first if there is none."""
    store = model_store(spark, tables_dir)
    version = models.latest_version(spark, store)
    if version is None:
        version = int(train.train_and_evaluate(spark, _runs(spark, tables_dir), store)[2].rsplit("/v", 1)[1])
    return models.load_model(spark, store, version), f"{store}/v{version}"


RUN_RESULT = ("run_id string, n_estimators bigint, contamination double, max_features double, train_samples bigint, "
              "test_samples bigint, precision double, recall double, f1_score double, roc_auc double, "
              "anomaly_samples_detected bigint, anomaly_samples_actual bigint")


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled runs, save the model, and report held-out metrics (one row)."""
    _, m, path = trained_model(spark, tables_dir)
    m = m | {"run_id": "-".join(path.split("/")[-2:])}
    return spark.createDataFrame([tuple(m[c.split()[0]] for c in RUN_RESULT.split(", "))], RUN_RESULT)


def isolation_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained forest as a node table."""
    model, _ = current_model(spark, tables_dir)
    return forest.node_table(spark, model.forest)


def _scored_runs(spark, tables_dir, model):
    rows = train.finite_rows(_runs(spark, tables_dir))
    return train.score(rows, model)


def anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation score of every run row with finite features."""
    model, _ = current_model(spark, tables_dir)
    s = _scored_runs(spark, tables_dir, model)
    return s.select("source_file", "timestamp", "pod", "label", F.col("score").alias("anomaly_score"))


def contamination_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the learned cutoff and the resulting 0/1 prediction."""
    model, _ = current_model(spark, tables_dir)
    s = train.predict(_scored_runs(spark, tables_dir, model), model)
    return s.select("source_file", "timestamp", "pod", F.col("score").alias("anomaly_score"),
                    F.lit(model.cutoff).alias("cutoff"), F.col("predicted").cast("int").alias("predicted"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the trained model beside those of the same version loaded back."""
    model, _, path = trained_model(spark, tables_dir)
    root, version = path.rsplit("/v", 1)
    loaded = models.load_model(spark, root, int(version))
    rows = train.finite_rows(_runs(spark, tables_dir))
    a = train.score(rows, model).withColumnRenamed("score", "score_trained")
    b = train.score(a, loaded).withColumnRenamed("score", "score_loaded")
    return b.select("source_file", "timestamp", "pod", "score_trained", "score_loaded")


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the saved model over every finite run row, training rows included."""
    model, _ = current_model(spark, tables_dir)
    s = train.predict(train.score(train.finite_rows(_runs(spark, tables_dir)), model), model)
    d = s.withColumnRenamed("y", "actual")
    c = evl.binary_metrics(d).first()
    a = evl.auc(d).first()
    row = (int(c["test_samples"]), int(c["anomaly_samples_actual"]), int(c["tp"]), int(c["fp"]), int(c["fn"]),
           int(c["tn"]), float(c["precision"]), float(c["recall"]), float(c["f1_score"]),
           None if a is None or a["auc"] is None else float(a["auc"]))
    return spark.createDataFrame([row], "rows bigint, anomalies bigint, tp bigint, fp bigint, fn bigint, "
                                        "tn bigint, precision double, recall double, f1_score double, "
                                        "roc_auc double")


# Forest sizes and contaminations compared by the sweep.
SWEEP_TREES, SWEEP_CONTAMINATIONS = (100, 150, 250, 300), (0.08, 0.1, 0.148)
SWEEP_RESULT = ("n_estimators bigint, contamination double, max_features double, precision double, recall double, "
                "f1_score double, roc_auc double, test_samples bigint, anomaly_samples_actual bigint")


def sweep_forest_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out metrics of every configuration; the best has the highest F1, then precision, then fewest trees."""
    found = train.sweep(spark, _runs(spark, tables_dir), run_dir(spark, "sweep"), SWEEP_TREES, SWEEP_CONTAMINATIONS)
    best = max(found, key=lambda m: (m["f1_score"], m["precision"], -m["n_estimators"]))
    names = [c.split()[0] for c in SWEEP_RESULT.split(", ")]
    return spark.createDataFrame([(*[m[c] for c in names], m is best) for m in found], SWEEP_RESULT + ", is_best boolean")


def label_runs_by_injections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rows labelled by whether a stress injection ran on the pod at that time."""
    runs = _runs(spark, tables_dir).unionByName(read_table(spark, tables_dir, "stress_runs"))
    rows = feat.select_features(runs, ["source_file", "timestamp", "pod", "label"])
    judged = evl.with_truth(rows, read_table(spark, tables_dir, "stress_injections"), "timestamp", "y")
    return judged.select("source_file", "timestamp", "pod", "label", "y", *feat.MODEL_FEATURES)


# ---------------------------------------------------------------- detector events
def _events(spark, tables_dir):
    return evl.unique_events(read_table(spark, tables_dir, "score_events"))


def _judged(spark, tables_dir):
    e = _events(spark, tables_dir)
    inj = read_table(spark, tables_dir, "stress_injections")
    return evl.with_prediction(evl.with_truth(e, inj))


THRESHOLD = 0.58
REQUIRED_HITS = 3


def severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every stored detector score against the 0.58 threshold."""
    e = alerts.with_severity(_events(spark, tables_dir), threshold=THRESHOLD)
    return e.select("event_id", "pod", "tick_time", "anomaly_score", "severity")


def consecutive_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector events with per-pod hit streaks; confirmed from the third hit in a row."""
    c = alerts.consecutive_filter(_events(spark, tables_dir), required=REQUIRED_HITS, threshold=THRESHOLD)
    return c.select("event_id", "cluster", "pod", "tick_time", "anomaly_score", "model_flag", "streak",
                    "is_anomaly", "severity")


def rank_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of each detector tick ranked by score, highest first."""
    r = alerts.rank_events(_events(spark, tables_dir))
    return r.select("event_id", "cluster", "tick_time", "pod", "anomaly_score", F.col("rank").cast("int"))


def score_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and flag per pod over time with the short pod name and the 0.5 line."""
    return alerts.score_timeline(_events(spark, tables_dir), 0.5)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector events counted by actual (injection running) and predicted class."""
    return evl.confusion_matrix(_judged(spark, tables_dir))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the detector flag against injections."""
    return evl.binary_metrics(_judged(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of the detector flag."""
    return evl.classification_report(_judged(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the detector score at every distinct threshold."""
    return evl.roc_curve(_judged(spark, tables_dir), score="anomaly_score")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the detector score's ROC curve, ties counting half."""
    return evl.auc(_judged(spark, tables_dir), score="anomaly_score")


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty-bin histogram of detector scores per actual class."""
    return evl.score_histogram(_judged(spark, tables_dir), 40, score="anomaly_score")


def detector_injection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: confusion counts, precision, recall, F1 and ROC AUC of the live detector."""
    j = _judged(spark, tables_dir)
    m = evl.binary_metrics(j, ["cluster"]).select("cluster", "tp", "fp", "fn", "tn", "precision", "recall",
                                                   "f1_score")
    a = evl.auc(j, ["cluster"], score="anomaly_score").select("cluster", "auc")
    return m.join(a, "cluster", "left")


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished training runs ranked per experiment by F1, then precision."""
    r = evl.rank_runs(read_table(spark, tables_dir, "experiment_runs"))
    return r.select("run_id", "experiment", "n_estimators", "contamination", "max_features", "precision",
                    "recall", "f1_score", "roc_auc", F.col("rank").cast("int"), "is_best")


def approx_contamination_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployed model version, the live-score cutoff its contamination implies."""
    e = _events(spark, tables_dir).filter(F.col("anomaly_score").isNotNull())
    runs = (read_table(spark, tables_dir, "experiment_runs").filter(F.col("model_version").isNotNull())
            .groupBy("model_version").agg(F.first("contamination").alias("contamination")))
    return evl.contamination_cutoff(e, runs)


# ---------------------------------------------------------------- SLO and dashboard
def availability_sli(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available over desired replicas per cluster every 5 minutes."""
    return slo.availability_sli(_samples(spark, tables_dir), GRID_5M, NAMESPACE, LOOKBACK_S)


def budget_consumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error budget consumed per cluster and SLI tick."""
    s = availability_sli(spark, tables_dir)
    return s.select("cluster", "tick", "sli", slo.consumed().alias("consumed"))


def budget_remaining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error budget remaining per cluster and SLI tick (99.5% target)."""
    s = availability_sli(spark, tables_dir)
    return s.select("cluster", "tick", "sli", slo.remaining(slo.consumed(), slo.TARGET).alias("remaining"))


def budget_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the error budget used, as the budget gauge shows it."""
    s = availability_sli(spark, tables_dir)
    return s.select("cluster", "tick", "sli", slo.used(slo.remaining(slo.consumed(), slo.TARGET)).alias("used"))


def slo_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SLI beside its constant 99.5% target."""
    return slo.compliance(availability_sli(spark, tables_dir))


def threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SLI value with the availability panel's colour band."""
    s = availability_sli(spark, tables_dir)
    return slo.with_band(s.select("cluster", "tick", "sli"), "sli", "availability")


HOLD_S = 120


def slo_breach_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach alert state per cluster at every 15 s evaluation tick."""
    return slo.breach_alert(availability_sli(spark, tables_dir), GRID_5M, GRID_15S, slo.TARGET, HOLD_S,
                            LOOKBACK_S)


def slo_availability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLI, budgets, target and alert state per cluster every 5 minutes.

    Writes the SLI and budget series and the alert transitions as tables below
    the shared folder.
    """
    out = run_dir(spark, "slo")
    sli = availability_sli(spark, tables_dir)
    sli.write.parquet(f"{out}/sli")
    sli = spark.read.parquet(f"{out}/sli")
    alert = slo.breach_alert(sli, GRID_5M, GRID_15S, slo.TARGET, HOLD_S, LOOKBACK_S)
    transitions = slo.transitions(alert)
    transitions.write.parquet(f"{out}/alert_transitions")
    rep = slo.with_budgets(sli).join(alert.select("cluster", "tick", F.col("state").alias("alert_state")),
                                     ["cluster", "tick"], "left")
    rep = rep.select("cluster", "tick", "available", "desired", "sli", "consumed", "remaining", "used",
                     F.lit(slo.TARGET).alias("target"),
                     F.coalesce("alert_state", F.lit("inactive")).alias("alert_state"))
    rep.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def ready_pod_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready pods of the namespace per cluster and 15 s tick."""
    return pm.gauge_sum(_samples(spark, tables_dir), "kube_pod_status_ready", GRID_15S,
                        equal={"namespace": NAMESPACE, "condition": "true"}, out="ready_pods")


def firing_alert_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing alerts of the namespace per cluster and 15 s tick, 0 when none."""
    s = _samples(spark, tables_dir)
    counts = pm.gauge_sum(s, "ALERTS", GRID_15S, equal={"alertstate": "firing", "namespace": NAMESPACE},
                          out="firing_alerts")
    clusters = s.select(label("cluster").alias("cluster")).distinct()
    grid = clusters.select("cluster", F.explode(F.sequence(F.lit(0), F.lit(GRID_15S.count - 1))).alias("k"))
    grid = grid.select("cluster", GRID_15S.tick_at(F.col("k")).alias("tick"))
    return grid.join(counts, ["cluster", "tick"], "left").select(
        "cluster", "tick", F.coalesce("firing_alerts", F.lit(0.0)).alias("firing_alerts"))


def cpu_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total pod CPU rate over the number of pod-info series per cluster and tick."""
    s = _samples(spark, tables_dir)
    cpu = (pm.pod_series(s, "cpu_usage_rate", GRID_15S, NAMESPACE, LOOKBACK_S)
           .groupBy("cluster", "tick").agg(F.sum("cpu_usage_rate").alias("cpu_rate_sum")))
    pods = pm.series_count(s, "kube_pod_info", GRID_15S, equal={"namespace": NAMESPACE}, out="pod_count")
    return cpu.join(pods, ["cluster", "tick"], "inner").select(
        "cluster", "tick", "cpu_rate_sum", "pod_count",
        (F.col("cpu_rate_sum") / F.col("pod_count")).alias("cpu_pressure"))


def pod_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readiness of each pod of the namespace: Pod, Namespace and Ready."""
    s = ser.select_series(_samples(spark, tables_dir), "kube_pod_status_ready",
                          {"namespace": NAMESPACE, "condition": "true"})
    snap = ser.instant_snapshot(s, INSTANT_AT, LOOKBACK_S)
    return (snap.select(label("cluster").alias("cluster"), label("pod").alias("Pod"),
                        label("namespace").alias("Namespace"), F.col("value").alias("Ready"))
            .orderBy("Pod", "cluster"))


def dashboard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value and colour band of each health stat per cluster."""
    # The SLI rows (one per cluster and 5 minute tick) feed three panels: compute them once.
    shared_dir(spark)
    sli = availability_sli(spark, tables_dir).checkpoint(eager=True)
    b = slo.with_budgets(sli)
    panels = [
        ready_pod_count(spark, tables_dir).select("cluster", "tick", F.lit("ready_pods").alias("panel"),
                                                  F.col("ready_pods").alias("value")),
        firing_alert_count(spark, tables_dir).select("cluster", "tick", F.lit("firing_alerts").alias("panel"),
                                                     F.col("firing_alerts").alias("value")),
        b.select("cluster", "tick", F.lit("availability").alias("panel"), F.col("sli").alias("value")),
        b.select("cluster", "tick", F.lit("budget_remaining").alias("panel"), F.col("remaining").alias("value")),
        cpu_pressure(spark, tables_dir).select("cluster", "tick", F.lit("cpu_pressure").alias("panel"),
                                               F.col("cpu_pressure").alias("value")),
        b.select("cluster", "tick", F.lit("budget_used").alias("panel"), F.col("used").alias("value")),
    ]
    allp = panels[0]
    for p in panels[1:]:
        allp = allp.unionByName(p)
    last = slo.latest_values(allp, *LAST_HOUR)
    return last.select("cluster", "panel", "tick", "value", slo.panel_band("value", "panel").alias("band"))


# ---------------------------------------------------------------- detection
def detection_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored event per pod and detector poll, with flag and severity."""
    model, _ = current_model(spark, tables_dir)
    rows = _latest_rows(_responses(spark, tables_dir))
    e = detect.detection_events(rows, model, THRESHOLD)
    return e.drop("raw_score")


def detect_and_confirm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector polls scored, confirmed after three hits in a row and ranked.

    The newest model trained on the labelled runs is loaded once, with its own
    scaler and feature list; confirmed and pending events are
    appended to an event table below the shared folder.
    """
    model, _ = current_model(spark, tables_dir)
    rows = _latest_rows(_responses(spark, tables_dir))
    out = detect.detect_and_confirm(rows, model, THRESHOLD, REQUIRED_HITS)
    target = run_dir(spark, "detector")
    out.write.parquet(f"{target}/events")
    back = spark.read.parquet(f"{target}/events")
    back.filter(F.col("is_anomaly") | (F.col("severity") == "pending")).write.mode("append").parquet(
        f"{target}/alerts")
    return back


# ---------------------------------------------------------------- overview
def cpu_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods furthest from their own recent CPU level, newest feature row per pod.

    Builds the per-pod feature rows from raw samples and ranks each pod's
    latest row by how far its CPU rate is from its trailing five-row mean.
    """
    f = collect.features_from_samples(_samples(spark, tables_dir), GRID_15S, NAMESPACE, LOOKBACK_S)
    last = feat.latest_per_entity(f, ["cluster", "pod"], "timestamp")
    gap = F.col("cpu_usage_rate") - F.col("cpu_usage_rate_rolling_mean")
    return (last.select("cluster", "pod", "timestamp", "cpu_usage_rate", "cpu_usage_rate_rolling_mean",
                        gap.alias("cpu_gap"), F.abs(gap).alias("abs_gap"))
            .orderBy(F.col("abs_gap").desc_nulls_last(), "cluster", "pod"))


# ---------------------------------------------------------------- reports
def memory_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods ranked by the upward trend of their working-set memory, to find leaks."""
    return reports.memory_trend(pod_memory(spark, tables_dir), "memory_working_set_bytes", SPAN_START)


def injection_detection_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the live detector took to flag and to confirm each stress injection, if it did."""
    return reports.detection_delay(read_table(spark, tables_dir, "stress_injections"), consecutive_filter(spark, tables_dir))


def _service_samples(spark, tables_dir):
    return read_table(spark, tables_dir, "service_samples")


def anomaly_budget_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly episodes of pods with the error budget their cluster had left meanwhile."""
    samples = _samples(spark, tables_dir).unionByName(_service_samples(spark, tables_dir))
    sli = slo.availability_sli(samples, GRID_5M, NAMESPACE, LOOKBACK_S)
    return reports.episode_impact(consecutive_filter(spark, tables_dir), sli, REQUIRED_HITS)


def http_slo_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP availability and 95th percentile latency per cluster every 5 minutes, against their objectives."""
    s = ser.select_series(_service_samples(spark, tables_dir), ["http_requests_total", "http_request_duration_seconds_bucket"],
                          {"namespace": NAMESPACE})
    return reports.http_objectives(ser.counter_rate(s, GRID_5M, RATE_RANGE_S))


INJECTION_RESULT = ("truth string, test_samples bigint, positives bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
                    "precision double, recall double, f1_score double, roc_auc double")


def evaluate_against_injections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained model on its held-out rows, judged by the runs' labels and by the injections that ran."""
    model, path = current_model(spark, tables_dir)
    test = spark.read.parquet(f"{path}/split").filter("is_test")
    judged = evl.with_truth(test, read_table(spark, tables_dir, "stress_injections"), "timestamp", "injection")
    out = run_dir(spark, "judged")
    train.predict(train.score(judged, model), model).select("y", "injection", "score", "predicted").write.parquet(out)
    found = []
    for name, column in (("run", "y"), ("injection", "injection")):
        rows = spark.read.parquet(out).withColumn("actual", F.col(column))
        m, area = evl.binary_metrics(rows).first(), evl.auc(rows).first()
        found.append((name, m["test_samples"], m["anomaly_samples_actual"], m["tp"], m["fp"], m["fn"], m["tn"],
                      m["precision"], m["recall"], m["f1_score"], area["auc"] if area else None))
    return spark.createDataFrame(found, INJECTION_RESULT)


# ---------------------------------------------------------------- ingestion
def ingest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and deduplicate raw samples into a table partitioned by metric and date.

    Rejected rows go to a reject table beside it; the result is read back from
    the written table.
    """
    raw = _samples(spark, tables_dir)
    out = run_dir(spark, "ingest")
    samples_src.rejects(raw).write.parquet(f"{out}/rejects")
    samples_src.write_table(samples_src.deduplicate(raw), f"{out}/samples")
    return samples_src.read_ingested(spark, f"{out}/samples")


def write_run(spark: SparkSession, tables_dir: str, run_label: str = "normal") -> DataFrame:
    """Write each collector run as a labelled CSV file with a header, then read the runs back.

    The rows of every collector collection get the run label and the
    collection's time, are written as CSV (one folder per label and
    collection), and are read back by header, binding columns by name.
    """
    r = _responses(spark, tables_dir)
    f = collect.features_from_responses(r, "collector")
    rows = f.join(_collected_at(r), "collection_id", "left").withColumn("label", F.lit(run_label))
    out = run_dir(spark, "runs-csv")
    collect.write_run(rows.drop("collection_id").withColumn("run", F.col("collected_at").cast("string")),
                      out, fmt="csv", run_col="run")
    back = runs_src.read_run_files(spark, f"{out}/label=*/run=*/*.csv")
    return back.select("timestamp", "pod", *collect.FEATURE_COLUMNS, "collected_at",
                       F.regexp_extract("source_file", "label=([^/]+)", 1).alias("label"))
