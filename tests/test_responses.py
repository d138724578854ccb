"""Stored answers with odd bodies, and collections that lack metrics."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from podwatch import jobs
from podwatch.sources.tables import RESPONSES

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def answer(collection, name, values, body=None, status=200, number=0):
    """A stored answer, made up for the test, with one value for every 15 s of pod p."""
    points = [[T0.timestamp() + 15 * i, str(v)] for i, v in enumerate(values) if v is not None]
    series = [{"metric": {"pod": "p"}, "values": points}] if points else []
    body = body or json.dumps({"status": "success", "data": {"resultType": "matrix", "result": series}})
    return (collection * 100 + number, collection, "collector", name, "range", "apps", T0, T0 + timedelta(minutes=5), 15, T0,
            status, body)


NAMES = ["cpu_usage_rate", "memory_working_set_bytes", "network_receive_bytes_rate", "network_transmit_bytes_rate", "pod_ready"]


def write(spark, scratch, rows):
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{scratch}/range_responses.parquet")
    return scratch


def collection(number, restarts):
    return [answer(number, n, [1, 2, 3, 4], number=i) for i, n in enumerate(NAMES)] + [
        answer(number, "pod_restarts_total", restarts, number=9)]


def test_collection_without_restart_counts_has_no_delta(spark, scratch):
    folder = write(spark, scratch, collection(1, []) + collection(2, [1, 1, 3, 2]))
    for job in (jobs.restart_delta, jobs.drop_incomplete):
        rows = job(spark, folder).orderBy("collection_id", "timestamp").collect()
        assert [r["restart_delta"] for r in rows] == [None] * 4 + [0.0, 0.0, 2.0, 0.0]
    for job, column in ((jobs.rolling_mean, "restart_delta_rolling_mean"), (jobs.rolling_std, "restart_delta_rolling_std")):
        rows = job(spark, folder).filter("collection_id = 1").collect()
        assert len(rows) == 4 and all(r[column] is None for r in rows)


def test_text_behind_the_object_makes_an_answer_unusable(spark, scratch):
    good = json.dumps({"status": "success", "data": {"result": [{"metric": {"pod": "p"}, "values": [[1, "2"]]}]}})
    bodies = [good, good + " trailing", good + "," + good, "[" + good + "]", "", "not json", " " + good + "\n"]
    folder = write(spark, scratch, [answer(1, "cpu_usage_rate", [], body=b, number=i) for i, b in enumerate(bodies)])
    usable = jobs.collection_stats(spark, folder).orderBy("response_id").select("ok").collect()
    # An empty body stands for "no series" in ``answer``, so it counts as usable here.
    assert [r["ok"] for r in usable] == [True, False, False, False, True, False, True]
    assert jobs.decode_range_response(spark, folder).count() == 2
    with pytest.raises(ValueError, match="unusable response 101"):
        jobs.decode_range_response(spark, folder, strict=True)


def test_collections_without_values_fail_alone(spark, scratch):
    empty = [answer(3, n, [], number=i) for i, n in enumerate(NAMES)]
    folder = write(spark, f"{scratch}/some", collection(2, [0, 0, 0, 0]) + empty)
    rows = jobs.collect_features_from_responses(spark, folder, run_label="anomaly")
    assert {(r["collection_id"], r["label"]) for r in rows.collect()} == {(2, "anomaly")}
    assert rows.filter(F.col("restart_delta") == 0).count() == 4
    folder = write(spark, f"{scratch}/none", empty)
    with pytest.raises(ValueError, match="no collection has a value"):
        jobs.collect_features_from_responses(spark, folder)
