"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Two words are one edit apart exactly when the lengths of their common prefix and
common suffix add up to that of the longer word less one. Words are compared in
tiles: matrices of code points, padded to equal length, whose rows are compared
pair by pair, all at once.

Tiles are dealt out so that far words never meet. The longer word of a pair is cut
into ``PARTS`` equal parts; the edit lies in one of them, so both words agree on
all that stands before and behind that part. A word is sent to one tile for each
part, once as the longer and once as the shorter word of a pair. A tile with more
than ``TILE_WORDS`` words is cut into blocks, and every two blocks are compared by a
task of their own, so a task's memory does not grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..session import run_dir

ship_by_value(__name__)

PARTS = 4
TILE_WORDS = 4096
PAIRS_AT_ONCE = 1 << 18
NEAR = "word string, n_near long, best struct<less:long,word:string>"


def count_words(runs: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Words of at least ``least_length`` characters that occur ``least_count`` times: ``word``, ``n``."""
    return (runs.select(F.col(word).alias("word")).filter(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def _tiles(words: DataFrame) -> DataFrame:
    """Rows (``tile``, ``longest``, ``part``, ``word``, ``n``): every word in the tiles of all parts, as longer and shorter word."""
    size = F.length("word")

    def place(longest: Column, part: int) -> Column:
        start, end = F.floor(longest * part / PARTS), F.floor(longest * (part + 1) / PARTS)
        behind = F.substr("word", (size - (longest - end) + 1).cast("int"), size)
        tile = F.xxhash64(longest, F.lit(part), F.substr("word", F.lit(1), start.cast("int")), behind)
        return F.struct(tile.alias("tile"), longest.alias("longest"), F.lit(part).alias("part"))

    places = F.array(*[place(size + more, part) for more in (0, 1) for part in range(PARTS)])
    return words.select(F.explode(places).alias("at"), "word", "n").select("at.*", "word", "n")


def _matrix(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points of words, one row each, padded with zeros on one side."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.zeros((len(words), width), np.uint32)
    columns = np.arange(width)
    table[columns >= width - sizes[:, None] if right else columns < sizes[:, None]] = codes
    return table


def near_pairs(words: list[str], longest: int, part: int | np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs (left[i], right[i]) of rows are one edit apart, the edit lying in ``part`` of the longer word.

    All words have ``longest`` characters or one less. An edit in a run of equal letters
    fits several places; the first that differs counts, so every pair is found in one tile.
    """
    heads, tails = _matrix(words, longest, False), _matrix(words, longest, True)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    head = (heads[left] != heads[right]).argmax(1)           # common prefix: different words differ somewhere
    tail = (tails[left] != tails[right])[:, ::-1].argmax(1)  # common suffix
    longer = np.maximum(sizes[left], sizes[right])
    bounds = np.array([longest * (i + 1) // PARTS for i in range(PARTS)])
    return (longer == longest) & (head + tail >= longest - 1) & (np.searchsorted(bounds, head, "right") == part)


def _summed(table: pa.Table, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """For each word with near ones: their number and the most frequent of them, the smallest of equals."""
    order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    pairs = np.concatenate([np.stack(p) for p in found], 1) if found else np.zeros((2, 0), np.int64)
    own, other = np.concatenate([pairs, pairs[::-1]], 1)
    count, best = np.bincount(own, minlength=len(order)), np.full(len(order), len(order))
    np.minimum.at(best, own, rank[other])
    hit = np.flatnonzero(count)
    top = table.take(pa.array(order[best[hit]])).combine_chunks()
    less = pa.array(-top["n"].to_numpy(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [table["word"].take(pa.array(hit)).combine_chunks(), pa.array(count[hit]),
         pa.StructArray.from_arrays([less, top["word"].combine_chunks()], ["less", "word"])], names=["word", "n_near", "best"])


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words within each tile; tiles are in a row and may go on in the next batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        tile = table["tile"].to_numpy()
        last = int(np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))[-1])
        rest = table.slice(last)
        if last:
            yield _compare_tiles(table.slice(0, last))
    if rest is not None:
        yield _compare_tiles(rest)


def _compare_tiles(table: pa.Table) -> pa.RecordBatch:
    table = table.combine_chunks()
    tile, longest, part = (table[c].to_numpy() for c in ("tile", "longest", "part"))
    words, found = table["word"].to_pylist(), []
    for width in np.unique(longest).tolist():
        rows = np.flatnonzero(longest == width)
        starts = np.flatnonzero(np.append(True, tile[rows][1:] != tile[rows][:-1]))
        ends = np.repeat(np.append(starts[1:], len(rows)), np.diff(np.append(starts, len(rows))))
        after = ends - np.arange(len(rows)) - 1  # partners further on in the tile
        some = np.cumsum(after)
        step = max(1, PAIRS_AT_ONCE * 16 // max(16, width))
        first = 0
        while first < len(rows):
            last = max(first + 1, int(np.searchsorted(some, (some[first - 1] if first else 0) + step, "right")))
            counts = after[first:last]
            left = np.repeat(np.arange(first, last), counts)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
            if len(left):
                base, top = first, int(right.max()) + 1
                near = near_pairs([words[i] for i in rows[base:top].tolist()], width, part[rows[left]], left - base, right - base)
                found.append((rows[left[near]], rows[right[near]]))
            first = last
    return _summed(table, found)


def _compare_blocks(group: pa.Table) -> pa.Table:
    """Compare two blocks of a large tile, or the words within one block."""
    group = group.combine_chunks()
    words, block = group["word"].to_pylist(), group["block"].to_numpy()
    width, part, found = group["longest"][0].as_py(), group["part"][0].as_py(), []
    i, j = group["i"][0].as_py(), group["j"][0].as_py()
    one, two = np.flatnonzero(block == i), np.flatnonzero(block == j)
    step = max(1, PAIRS_AT_ONCE * 16 // max(16, width) // max(1, len(two)))
    for start in range(0, len(one), step):
        left, right = (x.ravel() for x in np.meshgrid(one[start:start + step], two, indexing="ij"))
        if i == j:
            left, right = left[left < right], right[left < right]
        if len(left):
            near = near_pairs(words, width, part, left, right)
            found.append((left[near], right[near]))
    return pa.Table.from_batches([_summed(group, found)])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with others one edit away: how many, and the most frequent one of them.

    ``words`` holds different ``word`` with their counts ``n``. Returns ``word``,
    ``n_near``, ``near`` and ``near_n``; of equally frequent ones the first in
    code-point order is given.
    """
    whole = Window.partitionBy("tile", "longest", "part")
    sized = _tiles(words).withColumn("size", F.count("*").over(whole)).filter("size > 1")
    small = (sized.filter(F.col("size") <= TILE_WORDS).select("tile", "longest", "part", "word", "n")
             .mapInArrow(_compare_sorted, NEAR))
    blocks = F.ceil(F.col("size") / TILE_WORDS).cast("int")
    large = (sized.filter(F.col("size") > TILE_WORDS)
             .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
             .select("tile", "i", "j", "longest", "part", "word", "n", "block")
             .groupBy("tile", "i", "j").applyInArrow(_compare_blocks, NEAR))
    return (small.union(large).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n")))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Find the usual spelling of each word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` holds different ``word`` with their counts ``n``; extra columns are left
    out. ``form`` is the most frequent word one edit away, if it is at least ``ratio``
    times as frequent, else null. ``root`` follows the forms to the last one. Words
    without a near one have themselves as root. No words give no rows.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    words.select("word", "n").filter("word is not null").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    usual = F.col("near_n") >= ratio * F.col("n")
    (words.join(near_words(words), "word", "left")
     .select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(usual, F.col("near_n")).alias("form_n")).write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    # Counts grow ``ratio`` times with each step, so chains are short; every round doubles the steps taken.
    steps = near.filter("form is not null").select("word", F.col("form").alias("root"))
    rounds = 0
    while True:
        ahead = steps.toDF("root", "next")
        moved = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on"))
        moved.write.parquet(f"{folder}/roots-{rounds}")
        moved = spark.read.parquet(f"{folder}/roots-{rounds}")
        steps, rounds = moved.select("word", "root"), rounds + 1
        if moved.filter("on").isEmpty():
            break
    return near.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
