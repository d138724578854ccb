"""Exact quantiles by histograms against numpy, with values made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from podwatch.operators.profile import describe_by_label
from podwatch.operators.radix import decoded, ordered_codes, radix_quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_codes_sort_like_doubles():
    values = np.array([-math.inf, -1e300, -1.5, -5e-324, 0.0, 5e-324, 1.0, 1.0000000000000002, 1e300, math.inf, math.nan])
    codes = ordered_codes(values)
    assert (np.diff(codes.astype(object)) > 0).all() and ordered_codes(np.array([-0.0]))[0] == codes[4]
    assert [decoded(c) for c in codes[:-1]] == values[:-1].tolist() and math.isnan(decoded(codes[-1]))


def test_quantiles_equal_numpy(spark):
    rng = random.Random(1)
    draw = [lambda: rng.gauss(0, 1), lambda: rng.choice([1.0, 2.0]), lambda: rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300)]
    rows = [(rng.choice(["a", "b", None]), *[None if rng.random() < 0.1 else d() for d in draw], None) for _ in range(3000)]
    rows.append(("single", 7.0, None, -0.5, None))
    table = spark.createDataFrame(rows, "label string, x double, y double, z double, none double").repartition(5)
    got = {(r["label"], r["feature"]): r for r in radix_quantiles(table, ["x", "y", "z", "none"], PROBS, "label").collect()}
    seen = 0
    for label in ("a", "b", None, "single"):
        for i, feature in enumerate("xyz", 1):
            values = [r[i] for r in rows if r[0] == label and r[i] is not None]
            if values:
                row, seen = got[label, feature], seen + 1
                assert row["n"] == len(values)
                assert [row[f"q{k}"] for k in range(5)] == pytest.approx(np.quantile(values, PROBS).tolist(), rel=1e-12)
    assert seen == len(got) == 11
    assert radix_quantiles(table.limit(0), ["x"], PROBS).count() == 0


def test_rows_without_a_label_have_quartiles(spark):
    rows = [(None, 1.0), (None, 3.0), ("a", 5.0), ("a", math.nan)]
    got = {r["label"]: r for r in describe_by_label(spark.createDataFrame(rows, "label string, x double"), ["x"]).collect()}
    assert [got[None][c] for c in ("count", "q25", "q50", "q75")] == [2, 1.5, 2.0, 2.5]
    assert [got["a"][c] for c in ("count", "q25", "q50", "q75")] == [1, 5.0, 5.0, 5.0]
