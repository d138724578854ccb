"""Uniform shuffle of a table into shards of exact size.

A random permutation of n rows sends a random number of rows from each partition
to each shard. That matrix of counts follows the multivariate hypergeometric
law; once it is drawn, every partition can permute its rows on its own, cut them
by its counts and send them off, and every shard permutes what arrives. The
result is a uniform permutation of the whole table, and each shard's size is
known before a row moves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

BLOCK_ROWS = 200_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are good, for totals of any size.

    The distribution is summed over all counts within 15 standard deviations.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    share = good / total
    spread = int(15 * (draws * share * (1 - share)) ** 0.5) + 20
    middle = int((draws + 1) * (good + 1) / (total + 2))
    low, high = max(low, middle - spread), min(high, middle + spread)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    odds = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(odds - odds.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], "right"))


def count_matrix(sources: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each source partition sends to each shard; rows and columns add up to the given sizes."""
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for size in sources:
        row, rest, open_rows = [], size, sum(left)
        for room in left:
            row.append(hypergeometric(rng, room, open_rows - room, rest) if rest else 0)
            open_rows -= room
            rest -= row[-1]
        left = [a - b for a, b in zip(left, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0) to every row.

    Shard sizes differ by one row at most, the first shards having the extra rows.
    Content plays no part: equal rows, nulls and empty tables need no special care.
    The locally permuted rows are written once to the shared checkpoint folder, so
    every later step, also one repeated after a lost executor, sees the same
    places. Columns with the added names are replaced.
    """
    shared_dir(rows.sparkSession)
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    # The id's upper bits number the partition, the lower 33 bits the row's place in it.
    drawn = (rows.select(*names).withColumn("__row", F.monotonically_increasing_id())
             .sortWithinPartitions(F.xxhash64(F.lit(seed), "__row"))
             .withColumn("__place", F.monotonically_increasing_id()).checkpoint())
    source = F.shiftright("__place", 33).cast("int")
    sizes = drawn.groupBy(source.alias("source")).count().orderBy("source").collect()
    total = sum(r["count"] for r in sizes)
    wanted = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = count_matrix([r["count"] for r in sizes], wanted, seed)
    cuts = rows.sparkSession.createDataFrame(
        [(r["source"], [int(x) for x in np.cumsum(row)]) for r, row in zip(sizes, matrix)], "__source int, __cuts array<long>")

    place = F.col("__place").bitwiseAND((1 << 33) - 1)
    # One row for each partition: small enough to send to every task.
    sent = (drawn.join(F.broadcast(cuts), source == F.col("__source"))
            .withColumn("shard", F.size(F.filter("__cuts", lambda cut: cut <= place))).drop("__source", "__cuts", "__place"))
    # A shard is permuted in blocks: rows choose a block at random and are ordered at random within it.
    blocks = total // shards // BLOCK_ROWS + 1
    sent = (sent.withColumn("__order", F.xxhash64(F.lit(seed + 1), "__row"))
            .withColumn("__block", F.pmod(F.xxhash64(F.lit(seed + 2), "__row"), F.lit(blocks)).cast("int")))
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy("shard", "__block").count()
              .select("shard", "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    block = Window.partitionBy("shard", "__block").orderBy("__order", "__row")
    return (sent.withColumn("__rank", F.row_number().over(block)).join(F.broadcast(starts), ["shard", "__block"])
            .select(*names, "shard", (F.col("__start") + F.col("__rank") - 1).alias("slot")))
