"""Explicit schemas of the monitoring tables and a loader for a folder of them.

Each table is one Parquet dataset named ``<name>.parquet`` below a root folder.
Reading with an explicit schema keeps column types stable whatever the files
say, and selecting only the needed columns lets the scan prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import prepare_session

SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("collection_id", T.LongType()),
    T.StructField("caller", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("query_kind", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("eval_start", T.TimestampType()),
    T.StructField("eval_end", T.TimestampType()),
    T.StructField("step_seconds", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

BASE_METRICS = [
    "cpu_usage_rate",
    "memory_working_set_bytes",
    "network_receive_bytes_rate",
    "network_transmit_bytes_rate",
    "pod_ready",
    "restart_delta",
]

ROLLING_COLUMNS = [f"{m}_{s}" for m in BASE_METRICS for s in ("rolling_mean", "rolling_std")]

RUNS = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("timestamp", T.TimestampType()),
     T.StructField("pod", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in BASE_METRICS + ROLLING_COLUMNS]
    + [T.StructField("label", T.StringType()),
       T.StructField("collected_at", T.TimestampType())]
)

SCORE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("tick_time", T.TimestampType()),
    T.StructField("pod", T.StringType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("model_version", T.LongType()),
])

INJECTIONS = T.StructType([
    T.StructField("injection_id", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("pod", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("duration_s", T.IntegerType()),
    T.StructField("cpu_workers", T.IntegerType()),
    T.StructField("memory_mb", T.IntegerType()),
])

EXPERIMENT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("scaler", T.StringType()),
    T.StructField("contamination", T.DoubleType()),
    T.StructField("n_estimators", T.LongType()),
    T.StructField("max_features", T.DoubleType()),
    T.StructField("random_state", T.LongType()),
    T.StructField("feature_count", T.LongType()),
    T.StructField("train_samples", T.LongType()),
    T.StructField("test_samples", T.LongType()),
    T.StructField("train_on_normal_only", T.BooleanType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("anomaly_samples_detected", T.LongType()),
    T.StructField("anomaly_samples_actual", T.LongType()),
    T.StructField("model_version", T.LongType()),
])

SCHEMAS = {
    "metric_samples": SAMPLES,
    "service_samples": SAMPLES,
    "range_responses": RESPONSES,
    "labelled_runs": RUNS,
    "stress_runs": RUNS,
    "score_events": SCORE_EVENTS,
    "stress_injections": INJECTIONS,
    "experiment_runs": EXPERIMENT_RUNS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema, in a session that keeps time in UTC."""
    reader = prepare_session(spark).read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
