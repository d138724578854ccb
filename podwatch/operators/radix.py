"""Exact quantiles of many columns at once, by histograms of ordered 64-bit codes.

A double becomes an unsigned code that sorts like the double. Each pass over the
rows counts the next ``DIGIT_BITS`` bits of those values that share the leading bits
of a wanted order statistic; after the last pass all its bits are known. The number
of passes does not depend on the data, and only counts are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._shipping import ship_by_value

ship_by_value(__name__)

DIGIT_BITS = 11
SIGN = np.uint64(1 << 63)


def ordered_codes(values: np.ndarray) -> np.ndarray:
    """Unsigned codes that sort like the doubles: both zeros are equal, NaN is the largest."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.uint64)
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def decoded(code: int) -> float:
    """The double that an ordered code stands for."""
    code = np.uint64(code)
    return float(np.array(code ^ SIGN if code & SIGN else ~code, np.uint64).view(np.float64))


def _histogram(rows: DataFrame, features: Sequence[str], known: int, shift: int, wanted: dict) -> dict:
    """Counts by the bits above ``shift``, of values whose ``known`` leading bits are wanted.

    Returns ``{(group, feature): (leading bits, counts)}`` in ascending order: at most
    ``2 ** DIGIT_BITS`` counts for each wanted prefix.
    """
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).dictionary_encode(null_encoding="encode")
            at, names = labels.indices.to_numpy(), labels.dictionary.to_pylist()
            for i, feature in enumerate(features, 1):
                column = batch.column(i)
                there = column.is_valid().to_numpy(zero_copy_only=False)
                codes = ordered_codes(column.fill_null(0.0).to_numpy(zero_copy_only=False))
                for g, name in enumerate(names):
                    own = codes[there & (at == g)]
                    if known:
                        own = own[np.isin(own >> np.uint64(64 - known), shared.value.get((name, feature), own[:0]))]
                    digits, n = np.unique(own >> np.uint64(shift), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(n), pa.string()), pa.array([feature] * len(n), pa.string()),
                         pa.array(digits.view(np.int64)), pa.array(n.astype(np.int64))], names=["name", "feature", "bits", "n"])

    counts = (rows.mapInArrow(run, "name string, feature string, bits long, n long")
              .groupBy("name", "feature", "bits").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    found = defaultdict(list)
    for name, feature, bits, n in zip(*counts.values()):
        found[name, feature].append((bits & (1 << 64) - 1, n))
    return {key: tuple(np.array(x, t) for x, t in zip(zip(*sorted(pairs)), (np.uint64, np.int64)))
            for key, pairs in found.items()}


def radix_quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float], group: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics: ``group, feature, n, q0, q1, ...``.

    NULL values are skipped, and a feature without values has no row. A NULL group is a
    group like any other. Groups should be few, such as labels: a pass returns up to
    ``2 ** DIGIT_BITS`` counts for each wanted value.
    """
    features = list(features)
    rows = df.select((F.col(group) if group else F.lit(None)).cast("string").alias("name"),
                     *[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)])
    sizes: dict = {}
    places: dict = {}  # for each group and feature: rank -> (leading bits, rank among the values that share them)
    known = 0
    while known < 64:
        bits = min(DIGIT_BITS, 64 - known)
        wanted = {k: np.unique(np.array([p for p, _ in v.values()], np.uint64)) for k, v in places.items()}
        counts = _histogram(rows, features, known, 64 - known - bits, wanted)
        if not known:
            sizes = {k: int(n.sum()) for k, (_, n) in counts.items()}
            places = {k: {r: (0, r) for p in probs for r in (floor(p * (n - 1)), ceil(p * (n - 1)))} for k, n in sizes.items()}
        for key, ranks in places.items():
            code, n = counts[key]
            before = np.append(0, np.cumsum(n))
            for rank, (prefix, left) in ranks.items():
                first = before[np.searchsorted(code, np.uint64(prefix << bits))]
                i = int(np.searchsorted(before, first + left, "right")) - 1
                ranks[rank] = int(code[i]), int(first + left - before[i])
        known += bits
    found = []
    for (name, feature), ranks in places.items():
        row = [name, feature, sizes[name, feature]]
        for p in probs:
            at = p * (sizes[name, feature] - 1)
            low, high = floor(at), ceil(at)
            a, b = (decoded(ranks[r][0]) for r in (low, high))
            row.append(a if low == high else (high - at) * a + (at - low) * b)
        found.append(tuple(row))
    schema = "name string, feature string, n long, " + ", ".join(f"q{i} double" for i in range(len(probs)))
    result = df.sparkSession.createDataFrame(found, schema)
    return result.withColumn("name", F.col("name").cast(df.schema[group].dataType)).withColumnRenamed("name", group) \
        if group else result.drop("name")
