"""Fuzzy line deduplication: one line of each group of similar lines stays.

Lines (in lower case, without outer white space) are compared by the Jaccard
similarity of their character shingles. MinHash signatures cut into bands
propose pairs, exact similarities verify them, and a union-find over tables
joins verified lines into components. Of each component, and of each group of
equal lines, the occurrence with the smallest (key, line number) stays.

Most lines that share a bucket are not alike. One bit of every MinHash value is kept as
a sketch of the line. In small buckets, which are nearly all, the sketches tell which
pairs are worth comparing before any text is moved.

A large bucket of m lines is not expanded into its m * m pairs. Lines without a partner by
their sketches leave it, and the others are first compared with its smallest line. Jaccard distance obeys the triangle inequality,
so a further pair can only be similar when both lie about as far from that line;
of those pairs only the ones whose lines are not joined yet are compared, block by
block within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..session import run_dir, written
from .batches import pieces
from .components import connected_components

ship_by_value(__name__)

SIMILARITY = 0.8
SHINGLE = 4      # characters, a power of two; short, so that one changed character leaves a line of 40 similar
BANDS, ROWS = 21, 6  # finds 99.8 % of the pairs with similarity 0.8, and more of closer ones
FILTER_BITS = 25
PAIRED_LINES = 32  # largest bucket of which single pairs are listed
BLOCK_LINES = 1000
# Lines of similarity 0.8 differ in 13 of their 126 sketch bits, and one pair in a million in more than 30.
SKETCH_DISTANCE = 30
TURNS = 3  # the bands are sorted into buckets in so many turns, of which only one takes disk for its shuffle
_draw = np.random.default_rng(7)
FACTORS = _draw.integers(1 << 20, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
MIXERS = _draw.integers(1 << 40, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def text_lines(text: str | None) -> list[str]:
    """Lines as they are compared; blank ones are empty strings."""
    return [x.strip() for x in (text or "").lower().split("\n")]


def line_id(line: str) -> int:
    """64-bit identity of a line; different lines share one with probability 2^-64 a pair."""
    return int.from_bytes(xxhash.xxh64_digest(line.encode("utf-8", "surrogatepass")), "big", signed=True)


def band_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each line (of ``SHINGLE`` characters or more) in each band, and its sketch in two numbers."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    found, bits = np.empty((len(lines), BANDS), np.int64), np.zeros((len(lines), 128), bool)
    ends = np.cumsum([len(x) for x in lines])
    first = 0
    while first < len(lines):  # blocks that fit the processor's cache
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + (1 << 16), "right")))
        part = codes[start:ends[last - 1]]
        h, size, factor = part, 1, np.uint32(0x9E3779B1)
        while size < SHINGLE:
            h = h[:-size] * factor + h[size:]
            factor = np.uint32(int(factor) * int(factor) & 0xFFFFFFFF)
            size *= 2
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        h ^= h >> np.uint32(13)
        stops = ends[first:last] - start
        begins = np.concatenate([[0], stops[:-1]])
        # Shingles that cross into the next line lie between the segments and are skipped.
        cuts = np.stack([begins, np.minimum(stops - SHINGLE + 1, len(h))], 1).ravel()
        open_end = cuts[-1] >= len(h)
        lows = np.stack([np.minimum.reduceat(h * f, cuts[:-1] if open_end else cuts)[::2] for f in FACTORS], 1)
        keys = (lows.reshape(-1, BANDS, ROWS).astype(np.uint64) * MIXERS).sum(2, dtype=np.uint64)
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)
        found[first:last] = keys.view(np.int64)
        bits[first:last, :BANDS * ROWS] = lows * np.uint32(0x9E3779B1) >> np.uint32(31)
        first = last
    return found, np.packbits(bits, axis=1).view(np.int64)


def shingle_codes(line: str) -> np.ndarray:
    """Different shingles of a line as sorted 64-bit codes. A line shorter than a shingle is one itself."""
    line = line.ljust(SHINGLE, "\0")
    h, size, factor = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64), 1, int(MIXERS[0])
    while size < SHINGLE:
        h = h[:-size] * np.uint64(factor) + h[size:]
        factor = factor * factor % (1 << 64)
        size *= 2
    h.sort()
    return h[np.append(True, h[1:] != h[:-1])]


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of two sets of shingle codes."""
    both = np.concatenate([x, y])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared)


def _signed(docs: DataFrame) -> DataFrame:
    """Rows (line, s0, s1, buckets) with sketch and buckets, once for each task that holds the line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch, 0):
                fresh = {}
                for text in piece.column(0).to_pylist():
                    for line in text_lines(text):
                        if len(line) >= SHINGLE and (i := line_id(line)) not in seen:
                            seen.add(i)
                            fresh[i] = line
                if fresh:
                    keys, sketch = band_keys(list(fresh.values()))
                    buckets = pa.ListArray.from_arrays(pa.array(np.arange(len(fresh) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(fresh), pa.int64()), pa.array(sketch[:, 0]), pa.array(sketch[:, 1]), buckets],
                        names=["line", "s0", "s1", "buckets"])
                if len(seen) > 1 << 20:
                    seen.clear()

    return docs.select("text").mapInArrow(run, "line long, s0 long, s1 long, buckets array<long>")


def _candidates(signed: DataFrame, folder: str) -> DataFrame:
    """Pairs (line, other) with near sketches from small buckets, and the lines of large buckets.

    Lines of large buckets come as (bucket, line, s0, s1) without ``other``, if a near sketch shares their bucket.
    """
    bucket = Window.partitionBy("bucket")
    found = []
    for turn in range(TURNS):
        some = F.slice("buckets", turn * BANDS // TURNS + 1, (turn + 1) * BANDS // TURNS - turn * BANDS // TURNS)
        shared = (signed.select(F.explode(some).alias("bucket"), "line")
                  .withColumn("low", F.min("line").over(bucket)).withColumn("high", F.max("line").over(bucket))
                  .filter("low < high").select("bucket", "line").distinct())
        found.append(written(shared, f"{folder}/shared-{turn}"))
    sketches = signed.groupBy("line").agg(F.first("s0").alias("s0"), F.first("s1").alias("s1"))
    return (reduce(DataFrame.union, found).join(sketches, "line").select("bucket", "line", "s0", "s1")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_partners, "bucket long, line long, s0 long, s1 long, other long"))


def sketch_distance(s0: np.ndarray, s1: np.ndarray, t0: np.ndarray, t1: np.ndarray) -> np.ndarray:
    """Number of bits in which the sketches (s0, s1) and (t0, t1) differ."""
    return np.bitwise_count((s0 ^ t0).view(np.uint64)) + np.bitwise_count((s1 ^ t1).view(np.uint64))


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sketches within each bucket; buckets are in a row.

    Buckets beyond ``BLOCK_LINES``, or cut by the end of a batch, pass whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, line, s0, s1 = (batch.column(i).to_numpy() for i in range(4))
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        size = np.diff(np.append(starts, len(bucket)))
        place = np.arange(len(bucket)) - np.repeat(starts, size)
        keep = np.repeat(size > BLOCK_LINES, size)
        keep[:size[0]] = keep[len(bucket) - size[-1]:] = True
        paired = np.repeat(size <= PAIRED_LINES, size)
        later, pairs = np.flatnonzero(~keep), []
        for step in range(1, BLOCK_LINES):
            later = later[place[later] >= step]  # compared with the line ``step`` rows before
            if not len(later):
                break
            new = later[~(keep[later] & keep[later - step])]
            hit = new[sketch_distance(s0[new], s1[new], s0[new - step], s1[new - step]) <= SKETCH_DISTANCE]
            pairs.append(np.stack([hit, hit - step])[:, paired[hit]])
            hit = hit[~paired[hit]]
            keep[hit] = keep[hit - step] = True
        rest = batch.filter(pa.array(keep))
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.nulls(rest.num_rows, pa.int64())], names=[*rest.schema.names, "other"])
        if pairs:
            a, b = np.concatenate(pairs, 1)
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(line[a]), none, none, pa.array(line[b])],
                                             names=["bucket", "line", "s0", "s1", "other"])


def _bitmap(ids: DataFrame, column: str) -> DataFrame:
    """A set of ids as a bitmap of fixed size: (__word, __bits), 2^20 rows at most.

    Other ids can share a bit, so it serves to leave out most of the rest before an exact join.
    """
    slot = f"pmod({column}, {1 << FILTER_BITS})"
    return (ids.groupBy(F.expr(f"shiftright({slot}, 5)").alias("__word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast({slot} % 32 as int)))").alias("__bits")))


def _occurrences(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (row, key, number, line, text) for every line that is not blank.

    ``text`` is given once a task for lines in ``wanted`` (and for the few that a
    filter of fixed size takes for them), so that only those texts are moved.
    """
    words = _bitmap(wanted, "line").toArrow()
    table = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    table[words["__word"].to_numpy()] = words["__bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sent = shared.value, set()
        for batch in batches:
            for piece in pieces(batch, 2):
                rows, counts, numbers, ids, texts = [], [], [], [], []
                for text in piece.column(2).to_pylist():
                    before = len(ids)
                    for n, line in enumerate(text_lines(text)):
                        if line:
                            i = line_id(line)
                            at = i % (1 << FILTER_BITS)
                            new = int(bits[at >> 5]) >> (at & 31) & 1 and i not in sent
                            if new:
                                sent.add(i)
                            ids.append(i)
                            numbers.append(n)
                            texts.append(line if new else None)
                    counts.append(len(ids) - before)
                rows = pa.array(np.repeat(np.arange(len(counts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(rows), piece.column(1).take(rows), pa.array(numbers, pa.int32()),
                     pa.array(ids, pa.int64()), pa.array(texts, pa.string())], names=["row", "key", "number", "line", "text"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("row", "key", "text").mapInArrow(run, f"row long, key {kind}, number int, line long, text string")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact similarity of each pair (a, b) of lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (q for batch in batches for p in pieces(batch, 2) for q in pieces(p, 3)):
            a, b, x, y = piece.columns
            codes: dict[str, np.ndarray] = {}  # lines of a large bucket come again and again
            for line in chain(x.to_pylist(), y.to_pylist()):
                if line not in codes:
                    codes[line] = shingle_codes(line)
            found = [similarity(codes[s], codes[t]) for s, t in zip(x.to_pylist(), y.to_pylist())]
            yield pa.RecordBatch.from_arrays([a, b, pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    return (pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(run, "a long, b long, similarity double"))


def _links_between(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between similar lines of a bucket that lie in different components.

    Large buckets are cut into blocks of ``BLOCK_LINES``; each pair of blocks is
    compared on its own, so a task holds two blocks at most and only links leave it.
    """
    bucket = Window.partitionBy("bucket")
    placed = (members.withColumn("block", F.floor((F.row_number().over(bucket.orderBy("line")) - 1) / BLOCK_LINES))
              .withColumn("last", F.max("block").over(bucket))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
              .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "block", "line", "s0", "s1", "near", "component"))

    def compare(group: pa.Table) -> pa.Table:
        line, s0, s1, near, component, block = (
            group[c].to_numpy() for c in ("line", "s0", "s1", "near", "component", "block"))
        codes = lru_cache(None)(lambda k: shingle_codes(group["text"][k].as_py()))
        component = component.copy()
        within = block.min() == block.max()
        found = []
        for k in range(len(line) - 1):
            rest = slice(k + 1, None)
            # Neither distances from the pivot nor sketches of similar lines are far apart.
            near_enough = (np.abs(near[rest] - near[k]) <= 1 - SIMILARITY + 1e-9) & (
                sketch_distance(s0[rest], s1[rest], s0[k], s1[k]) <= SKETCH_DISTANCE)
            for m in (np.flatnonzero(near_enough & (component[rest] != component[k])) + k + 1).tolist():
                if (component[m] != component[k] and (within or block[m] != block[k])
                        and similarity(codes(k), codes(m)) >= SIMILARITY):
                    found.append((line[k], line[m]))
                    component[component == component[m]] = component[k]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return placed.join(texts, "line").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def deduplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line that equals or resembles one that stays.

    Returns all rows and columns with ``text`` rewritten, and adds ``n_lines`` (the
    lines that are not blank) and ``n_kept``. Blank lines stay. Null text stays
    null; text without a line of its own becomes empty or keeps its blank lines.
    Rows that are equal in key and text count as one document and get the same
    text. A null key ranks last. Columns with the added names are replaced.
    """
    folder = run_dir(docs.sparkSession, "lines")
    source = docs.drop("n_lines", "n_kept")
    row = F.xxhash64(F.col(key), F.col(text))
    slim = source.select(row.alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))

    bucket = Window.partitionBy("bucket")
    found = written(_candidates(written(_signed(slim), f"{folder}/signed"), folder), f"{folder}/candidates")
    pairs = found.filter("other is not null")
    lines = written(_occurrences(slim, found.select("line").union(pairs.select("other"))), f"{folder}/lines")
    texts = lines.filter("text is not null").groupBy("line").agg(F.min("text").alias("text"))

    # The smallest line of a large bucket is its pivot.
    met = found.filter("other is null").drop("other").withColumn("pivot", F.min("line").over(bucket)).filter("line != pivot")
    compared = (pairs.select(F.greatest("line", "other").alias("a"), F.least("line", "other").alias("b"))
                .union(met.select("line", "pivot")).distinct())
    close = written(_verified(compared, texts), f"{folder}/close")
    links = close.filter(F.col("similarity") >= SIMILARITY).select("a", "b")
    groups = written(connected_components(links, "a", "b"), f"{folder}/groups")

    # Members of a large bucket that may still resemble each other: apart so far, and about as far from the pivot.
    members = (met.join(close.toDF("line", "pivot", "near"), ["line", "pivot"])
               .join(groups.toDF("line", "component"), "line", "left")
               .select("bucket", "line", "s0", "s1", "near", F.coalesce("component", "line").alias("component")))
    members = (members.withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket))
               .filter("low < high").drop("low", "high"))
    more = _links_between(members, texts)
    groups = connected_components(groups.toDF("a", "b").union(written(more, f"{folder}/links")), "a", "b")

    labelled = (lines.select("row", "key", "number", "line").join(groups.toDF("line", "component"), "line", "left")
                .select("row", "key", "number", F.coalesce("component", "line").alias("component")))
    firsts = (labelled.groupBy("component")
              .agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "row", "number")).alias("first"),
                   F.count("*").alias("n")).filter("n > 1").select("component", "first"))
    dropped = written(
        labelled.join(firsts, "component")
        .filter((F.col("row") != F.col("first.row")) | (F.col("number") != F.col("first.number")))
        .groupBy(F.col("row").alias("__row")).agg(F.collect_set("number").alias("__dropped")), f"{folder}/dropped")
    # Only documents that may lose a line are moved to meet the numbers of those lines.
    slot = F.pmod("__row", F.lit(1 << FILTER_BITS))
    marked = (source.withColumn("__row", row)
              .join(F.broadcast(_bitmap(dropped, "__row")), F.shiftright(slot, 5) == F.col("__word"), "left")
              .withColumn("__hit", F.expr(f"coalesce(shiftright(__bits, cast(pmod(__row, {1 << FILTER_BITS}) % 32 as int)) & 1, 0)"))
              .drop("__word", "__bits"))
    whole = marked.filter("__hit = 0").drop("__hit", "__row").withColumn("__dropped", F.lit(None).cast("array<int>"))
    cut = marked.filter("__hit = 1").drop("__hit").join(dropped, "__row", "left").drop("__row")
    return _rewrite(whole.union(cut), text)


def _rewrite(docs: DataFrame, text: str) -> DataFrame:
    """Leave out the lines numbered in ``__dropped``."""
    names = docs.columns[:-1]
    at = [n.lower() for n in names].index(text.lower())
    schema = docs.drop("__dropped").withColumn("n_lines", F.lit(0)).withColumn("n_kept", F.lit(0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, at):
                texts, counts, lefts = [], [], []
                for value, gone in zip(piece.column(at).to_pylist(), piece.column(len(names)).to_pylist()):
                    gone, lines = set(gone or ()), (value or "").split("\n")
                    counts.append(sum(1 for x in lines if x and not x.isspace()))
                    lefts.append(counts[-1] - len(gone))
                    texts.append("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else value)
                columns = piece.columns[:-1]
                columns[at] = pa.array(texts, columns[at].type)
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(counts, pa.int32()), pa.array(lefts, pa.int32())], names=schema.names)

    return docs.mapInArrow(run, schema)
