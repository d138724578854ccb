"""Operational reports on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from podwatch.operators.ordered import numbered

START = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_numbers_run_over_all_ranges_and_ties(spark):
    rows = spark.range(5000, numPartitions=7).select((F.col("id") % 3).alias("a"), "id")
    found = numbered(rows, [F.col("a").desc(), F.col("id").asc()], "n").orderBy("n").collect()
    assert [r["n"] for r in found] == list(range(1, 5001))
    assert [(r["a"], r["id"]) for r in found] == sorted(((i % 3, i) for i in range(5000)), key=lambda x: (-x[0], x[1]))
