"""Streaming confirmation equals the batch rule for any batch cut and across a restart."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from podwatch.sources.tables import SAMPLES, SCORE_EVENTS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def events(n=240, pods=4, seed=5):
    """Detector events with late arrivals (some hours late) and replayed copies, in arrival order."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pod = f"pod-{i % pods}"
        hit = rnd.random() < 0.45
        score = round(rnd.uniform(0.6, 0.95) if hit else rnd.uniform(0.3, 0.6), 4)
        rows.append((i + 1, "c1", T0 + timedelta(seconds=30 * (i // pods)), pod, score, hit, 1))
    arrival = list(rows)
    for _ in range(12):
        j = rnd.randrange(len(arrival))
        late = arrival.pop(j)
        arrival.insert(min(len(arrival), j + rnd.randrange(5, 200)), late)
    for _ in range(6):
        arrival.insert(rnd.randrange(len(arrival)), arrival[rnd.randrange(len(arrival))])
    return rows, arrival


def write_files(spark, rows, folder, chunks, start=0):
    size = -(-len(rows) // chunks)
    for k in range(chunks):
        part = rows[k * size:(k + 1) * size]
        if part:
            spark.createDataFrame(part, SCORE_EVENTS).coalesce(1).write.mode("append").parquet(
                os.path.join(folder, f"f{start + k:03d}"))


def test_ingest_stream_resumes_without_duplicates(spark, scratch):
    from podwatch.sources import samples as ingest
    from podwatch.sources.tables import SAMPLES
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        labels = {"cluster": "c1", "pod": f"p{i % 3}", "namespace": "apps"}
        ts = T0 + timedelta(seconds=15 * (i // 3))
        rows.append(("m", labels, ts, float(rnd.randrange(100))))
    rows += [rows[10], ("m", rows[20][1], rows[20][2], float("nan")), ("m", rows[30][1], rows[30][2], 1e9)]
    rows += [(None, {"pod": "x"}, T0, 1.0), ("m", None, T0, 1.0)]
    # The last row moves the watermark past every other row so the finite input is flushed.
    marker = ("m", {"cluster": "~end"}, T0 + timedelta(days=1), 0.0)
    folder = os.path.join(scratch, "ingest")
    half = len(rows) // 2

    def put(part, name):
        spark.createDataFrame(part, SAMPLES).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))

    def run():
        for q in ingest.ingest_stream(spark, folder + "/*", folder + "-table", folder + "-rejects", folder + "-ck",
                                      lateness="2 hours"):
            q.awaitTermination()

    put(rows[:half], "a")
    run()
    put(rows[half:], "b")
    put([marker], "c")
    run()
    got = ingest.read_ingested(spark, folder + "-table").filter(F.col("cluster") != "~end")
    want = ingest.deduplicate(spark.createDataFrame(rows, SAMPLES))
    key = lambda df: sorted((r["pod"], r["ts"], r["value"]) for r in df.collect())
    assert key(got) == key(want)
    assert spark.read.parquet(folder + "-rejects").count() == 2


def pod_samples(minutes: int) -> list[tuple]:
    """Samples of two pods, made up for the test: all six series, every 15 s."""
    from podwatch.operators.pod_metrics import pod_queries
    rows = []
    for pod in ("a", "b"):
        for q in pod_queries().values():
            labels = {**q.equal, **dict.fromkeys(q.not_equal, "main"), "cluster": "c", "pod": pod}
            rows += [(q.metric, labels, T0 + timedelta(seconds=15 * i), float(i * i % 97 + (i * i if q.counter else 0)))
                     for i in range(4 * minutes)]
    return rows
