"""Exact top-k inner products by a three-phase uniform threshold.

The components of the vectors are cut into ``SEGMENTS`` parts, each with its own
partial scores. First every task sends, for each query and part, its best local
entries with their totals; the k-th best total is a safe cutoff. No vector can
reach that cutoff unless one of its partial scores reaches an equal share of it.
The second phase therefore selects entries by their partial scores alone, and the
third adds up and ranks only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..session import run_dir

ship_by_value(__name__)

SEGMENTS = 2
QUERY_BLOCK = 4096
ROWS_AT_ONCE = 512


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of a list column, cut or filled with zeros to ``width``."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.zeros((len(lengths), width))
    inside = place < width
    found[np.repeat(np.arange(len(lengths)), lengths)[inside], place[inside]] = values[inside]
    return found


def _scores(batches: Iterator[pa.RecordBatch], queries: dict) -> Iterator[tuple]:
    """Ids, partial scores (segments x queries x rows) and the pairs of different ids, of a few rows at a time."""
    ids, vectors = queries["ids"], queries["vectors"]
    segments = np.array_split(np.arange(vectors.shape[1]), SEGMENTS)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            own = part.column(0).to_numpy(zero_copy_only=False)
            rows = _matrix(part.column(1), vectors.shape[1])
            partial = np.stack([vectors[:, s] @ rows[:, s].T for s in segments])
            yield own, partial, ids[:, None] != own


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, int)
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return query[rank < k], row[rank < k], score[rank < k]


def _search(rows: DataFrame, queries: dict, cutoffs: np.ndarray | None, k: int) -> DataFrame:
    """Local results of each task: the first phase without cutoffs, the second and third with them.

    The first row of a task for a query tells in ``resolved`` how many totals the task added up for it.
    """
    shared = rows.sparkSession.sparkContext.broadcast((queries, cutoffs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, low = shared.value
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        resolved = np.zeros(len(wanted["ids"]), np.int64)
        for own, partial, other in _scores(batches, wanted):
            if low is None:
                picked = np.zeros(other.shape, bool)
                top = min(k + 1, other.shape[1])  # one more, as a query may meet itself
                for scores in partial:
                    np.put_along_axis(picked, np.argpartition(-scores, top - 1, 1)[:, :top], True, 1)
            else:
                picked = partial.max(0) * SEGMENTS >= low[:, None]
            q, r = np.nonzero(picked & other)
            resolved += np.bincount(q, minlength=len(resolved))
            total = partial[:, q, r].sum(0)
            best = _best(np.append(best[0], q), np.append(best[1], own[r]), np.append(best[2], total), k)
        query = best[0]
        first = np.append(True, query[1:] != query[:-1])[:len(query)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(wanted["ids"][query]), pa.array(best[1]), pa.array(best[2].astype(np.int64)),
             pa.array(np.where(first, resolved[query], 0))],
            names=["query", "query_id", "row_id", "score", "resolved"])

    return rows.mapInArrow(run, "query long, query_id long, row_id long, score long, resolved long")


def exact_top_k(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                scale: float = 256.0) -> DataFrame:
    """The ``k`` highest scores of each query over all other rows: ``query_id``, ``rank``, ``key``, ``score``, ``n_resolved``.

    Components become ``floor(scale * x)``; scores are their integer inner
    products, exact below 2^53. Equal scores go to the smaller key. Vectors that
    are null or hold null or non-finite components take no part, nor do rows with
    a null key; of vectors of unequal length the shorter is filled with zeros, so an empty
    one scores 0 with every row. ``n_resolved`` tells how many rows the threshold left to
    be scored in full for the query; it excluded all others.
    Rows with the query's own key are no candidates. Rows that repeat a key are queries
    and candidates of their own: each gets its ``k`` places under the shared ``query_id``. Queries are sent to the tasks
    in blocks of about ``QUERY_BLOCK``, each of which reads all rows and writes its results
    to the shared folder.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), is_query.alias("query"),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))
    queries = rows.filter("query").select("id", "vector")
    rows = rows.select("id", "vector")
    blocks = queries.count() // QUERY_BLOCK + 1
    schema = f"query_id long, rank int, `{key}` long, score long, n_resolved long"
    folder, written = run_dir(vectors.sparkSession, "top-scores"), []
    for b in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        lists = block.column("vector").combine_chunks()
        width = max(SEGMENTS, int(np.max(lists.value_lengths().to_numpy(zero_copy_only=False))))
        wanted = {"ids": block.column("id").to_numpy(), "vectors": _matrix(lists, width)}
        by_query = Window.partitionBy("query")  # its place in the block: several queries may share an id
        cutoffs = {r["query"]: r["score"] for r in _search(rows, wanted, None, k)
                   .withColumn("rank", F.row_number().over(by_query.orderBy(F.desc("score"))))
                   .filter(F.col("rank") == k).select("query", "score").collect()}
        low = np.array([cutoffs.get(i, -np.inf) for i in range(len(wanted["ids"]))], float)
        (_search(rows, wanted, low, k)
         .withColumn("n_resolved", F.sum("resolved").over(by_query))
         .withColumn("rank", F.row_number().over(by_query.orderBy(F.desc("score"), "row_id")))
         .filter(F.col("rank") <= k).select("query_id", "rank", F.col("row_id").alias(key), "score", "n_resolved")
         .write.parquet(f"{folder}/{b}"))
        written.append(f"{folder}/{b}")
    if not written:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.sparkSession.read.schema(schema).parquet(*written)
