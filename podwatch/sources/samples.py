"""Ingestion of raw samples into a deduplicated, query-ready samples table.

Rows missing metric, labels or time are rejected. One row is kept per
(metric, labels, ts): repeats collapse, the largest non-NaN value wins (NULL
when every value was NaN) and infinities stay. The identifying labels are
copied into columns, so later scans filter on them with Parquet pushdown
rather than map lookups, and the table is partitioned by metric and date for
partition pruning.

The same rules run as a stream: a watermark on the sample time bounds the
deduplication state, and the exactly-once file sink plus the checkpoint make a
restart resume without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import raw_label, series_key
from .tables import SAMPLES

KEY_LABELS = ["cluster", "namespace", "pod", "container"]
COLUMNS = ["metric", "labels", *KEY_LABELS, "ts", "value"]


def invalid(df: DataFrame):
    return F.col("metric").isNull() | F.col("labels").isNull() | F.col("ts").isNull()


def rejects(samples: DataFrame) -> DataFrame:
    """Rows that cannot be keyed, with the reason."""
    reason = (F.when(F.col("metric").isNull(), "missing metric").when(F.col("labels").isNull(), "missing labels")
              .otherwise("missing ts"))
    return samples.filter(invalid(samples)).withColumn("reason", reason)


def deduplicate(samples: DataFrame) -> DataFrame:
    """One row per (metric, labels, ts) with the largest non-NaN value and the key labels as columns."""
    good = samples.filter(~invalid(samples)).withColumn("skey", series_key())
    v = F.when(~F.isnan("value"), F.col("value"))
    d = good.groupBy("metric", "skey", "ts").agg(F.max(v).alias("value"))
    return with_key_labels(d.withColumn("labels", F.map_from_entries("skey")))


def with_key_labels(df: DataFrame) -> DataFrame:
    return df.select("metric", "labels", *[raw_label(k).alias(k) for k in KEY_LABELS], "ts", "value")


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write samples partitioned by metric and UTC date."""
    (df.withColumn("date", F.to_date("ts")).write.mode(mode).partitionBy("metric", "date").parquet(path))


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*COLUMNS)


def ingest_stream(spark: SparkSession, source_dir: str, table: str, rejects_dir: str, checkpoint: str,
                  lateness: str = "1 hour", files_per_trigger: int = 1, available_now: bool = True):
    """Start the two streams: deduplicated samples into ``table``, rejects into ``rejects_dir``."""
    src = spark.readStream.schema(SAMPLES).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    good = (src.filter(~invalid(src)).withWatermark("ts", lateness).withColumn("skey", series_key())
            .groupBy("metric", "skey", "ts").agg(F.max(F.when(~F.isnan("value"), F.col("value"))).alias("value")))
    good = with_key_labels(good.withColumn("labels", F.map_from_entries("skey"))).withColumn("date", F.to_date("ts"))
    w1 = (good.writeStream.format("parquet").option("path", table).option("checkpointLocation", f"{checkpoint}/table")
          .partitionBy("metric", "date").outputMode("append"))
    w2 = (rejects(src).writeStream.format("parquet").option("path", rejects_dir)
          .option("checkpointLocation", f"{checkpoint}/rejects").outputMode("append"))
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return w1.start(), w2.start()
