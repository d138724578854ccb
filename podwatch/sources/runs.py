"""Labelled run files: read every run, binding columns by name; write new runs.

Run files written by the collector are CSV with a header, one file per run. A
metric that was empty in a run is missing from that file's header, so files
are grouped by header and each group is read with its own column list before
a union by name. Reading all files with one schema would bind by position and
silently swap columns.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import RUNS

RUN_TYPES = {f.name: f.dataType for f in RUNS.fields}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_run_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob such as ``<root>/*/metrics_*.csv`` (any Hadoop file system)."""
    fs, p = _fs(spark, pattern)
    stats = fs.globStatus(p) or []
    return sorted(str(s.getPath().toString()) for s in stats if s.isFile())


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """First line of a CSV file, split into column names."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(c.strip().strip('"') for c in line.split(","))


def read_run_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every run file matching ``pattern``, columns bound by name, with ``source_file``.

    Fails when no file matches. Rows repeated within or across files stay.
    """
    files = list_run_files(spark, pattern)
    if not files:
        raise FileNotFoundError(f"no run files match {pattern}")
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f in files:
        groups[read_header(spark, f)].append(f)
    parts = []
    for header, paths in sorted(groups.items()):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = spark.read.option("header", True).schema(schema).csv(paths)
        df = df.select(*[F.col(c).try_cast(RUN_TYPES.get(c, T.StringType())).alias(c) for c in header],
                       F.col("_metadata.file_path").alias("source_file"))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def load_runs(runs: DataFrame, columns) -> DataFrame:
    """Run rows in time order with the listed columns (NULL where a run lacks one)."""
    for c in columns:
        if c not in runs.columns:
            runs = runs.withColumn(c, F.lit(None).cast(RUN_TYPES.get(c, T.DoubleType())))
    return runs.select(*columns).orderBy("timestamp")


def require_rows(df: DataFrame, what: str = "run rows") -> DataFrame:
    """Fail when ``df`` has no row (one short job reading at most one row)."""
    if not df.limit(1).collect():
        raise ValueError(f"no {what} found")
    return df
