"""Token files: ids of a corpus in canonical, length-limited Huffman codes.

A token file is a Parquet table of blocks. Each block holds the codes of some
whole documents in a row, their keys and token counts, the number of ids before
it, and the bit offset of every ``CHECKPOINT``-th id. Blocks are decoded
independently, and within a block all stretches between checkpoints at once. The
code itself is the list of code lengths by id in the folder ``code``.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..session import shared_dir
from .batches import add_columns, pieces

ship_by_value(__name__)

CHECKPOINT = 256
BLOCK_IDS = 1 << 18
CACHED_WORDS = 1 << 19
CLOSING = ".,;:!?"


class WordEncoder:
    """A ``tokenizers`` tokenizer that encodes each blank-separated word once.

    It serves tokenizers that drop white space, for which a text's ids are those of
    its words in a row.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids(["a b"])[0] != self._ids(["a"])[0] + self._ids(["b"])[0] or self._ids([" "])[0]:
            raise ValueError("the tokenizer must drop white space between words")

        parts = json.loads(definition)
        model, self.added = parts["model"], [t["content"] for t in parts["added_tokens"]]
        suffix = model.get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(True), bool)
        if suffix:
            self.ends_word[[i for t, i in model["vocab"].items() if t.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.part: dict[str, bytes] = {}  # ids as int32
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Closing punctuation is a token run of its own, so it is encoded apart from the word."""
        cut = []
        for word in words:
            core = word.rstrip(CLOSING)
            if core != word and not self._normal(core)[-1:].isalpha():  # the run may begin before its closing part
                core = word
            lower = core.lower()
            plain = core.isascii() and not any(t in lower for t in self.added)  # upper case is no added token
            cut.append((lower if plain else core, word[len(core):]))
        parts = list({x for pair in cut for x in pair}.difference(self.part))
        letters = [x for x in parts if x.isalpha()] if self.ends_word.any() else []
        for start in range(0, len(letters), 256):
            # Each run of letters ends with one end-of-word token, by which joint ids are told apart.
            some = letters[start:start + 256]
            ids = np.array(self._ids([" ".join(some)])[0], np.int32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                flat, cuts = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
                self.part.update(zip(some, [flat[a:b] for a, b in zip(cuts, cuts[1:])]))
        rest = [x for x in parts if x not in self.part]
        self.part.update(zip(rest, [array("i", x).tobytes() for x in self._ids(rest)]))
        ids = [self.part[a] + self.part[b] for a, b in cut]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.flat.itemsize
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(ids), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        if len(self.part) > CACHED_WORDS // 4:
            self.part.clear()

    def _normal(self, word: str) -> str:
        """The word as the tokenizer splits it; normalising can put a mark behind its last letter."""
        normalizer = self.tokenizer.normalizer
        return word if word.isascii() or normalizer is None else normalizer.normalize_str(word)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end``, and the number of ids of each text."""
        if len(self.place) > CACHED_WORDS:
            self.forget()
        words, counts = [], []
        for text in texts:
            part = (text or "").replace("\n", " ").split(" ")
            words += part
            counts.append(len(part))
        new = list(set(words).difference(self.place))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        sizes = self.starts[at + 1] - self.starts[at]
        last = np.cumsum(counts)
        ends = np.append(0, np.cumsum(sizes))[last]
        gathered = self.flat[np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(ends[-1])]
        return np.insert(gathered, ends, end), np.diff(np.append(0, ends)) + 1


def id_type(definition: str, end: int) -> str:
    """The narrowest little-endian type (two or four bytes) that holds every id."""
    parts = json.loads(definition)
    top = max([end, *parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"])])
    return "<u2" if top < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, definition: str, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``key``, ``ids``, ``n_tokens``): the ids with ``end`` behind them, as ``id_type`` of the vocabulary."""
    kind = id_type(definition, end)
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def compute(values: list) -> list:
        state = shared.value  # kept as long as the Python worker
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        ids, counts = state["encoder"].encode_all(values, end)
        raw, cuts = ids.astype(kind).tobytes(), np.append(0, np.cumsum(counts) * int(kind[-1])).tolist()
        return [[raw[a:b] for a, b in zip(cuts, cuts[1:])], counts]

    return add_columns(docs, text, "ids binary, n_tokens long", compute, keep=[key])


def count_ids(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for piece in pieces(batch, 0):
                found = np.bincount(np.frombuffer(b"".join(piece.column(0).to_pylist()), kind))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Best code lengths of at most ``limit`` bits, by merging packages of the rarest symbols.

    ``counts`` must be positive. One symbol alone gets one bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes longer than {limit} bits")
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.int64)
    rows, merged = [], single
    leaf = np.ones(n, bool)
    for _ in range(limit - 1):
        rows.append(leaf)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        by = np.argsort(both, kind="stable")
        merged, leaf = both[by], by < n
    rows.append(leaf)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(rows):
        used = int(leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    found = np.empty(n, np.int64)
    found[order] = lengths
    return found


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes that follow from the lengths alone, and the ids in the order of their codes. Length 0: no code."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=0))
    spans = np.left_shift(1, top - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(spans) - spans) >> (top - lengths[order])
    return codes, order


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Codes of the ids in a row of big-endian 32-bit words, and the bit offset of every ``CHECKPOINT``-th id."""
    size = lengths[ids]
    ends = np.cumsum(size)
    begins = ends - size
    word = begins >> 5
    wide = codes[ids] << (64 - size - (begins & 31)).astype(np.uint64)
    # Every word but the last has a code that begins in it; only the last of those reaches into the next word.
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    joined = np.bitwise_or.reduceat(wide, first)
    packed = np.zeros(len(first) + 1, np.uint32)
    packed[:-1] = joined >> np.uint64(32)
    packed[1:] |= (joined & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return packed.astype(">u4").tobytes(), begins[::CHECKPOINT]


def decoding_table(lengths: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Longest code, and for each bit pattern of that length the id it starts with and its code length."""
    top = int(lengths.max(initial=1))
    order = canonical_codes(lengths)[1]
    spans = np.left_shift(1, top - lengths[order])
    ids, sizes = np.zeros(1 << top, np.uint32), np.zeros(1 << top, np.int64)
    filled = int(spans.sum())
    ids[:filled], sizes[:filled] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return top, ids, sizes


def unpack(data: bytes, offsets: np.ndarray, count: int, table: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a block; every checkpoint starts a stretch of its own."""
    top, symbols, sizes = table
    words = np.append(np.frombuffer(data, ">u4"), [0, 0]).astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at, out = offsets.astype(np.int64), np.zeros((CHECKPOINT, len(offsets)), np.uint32)
    for i in range(CHECKPOINT):
        live = at if i < count - (len(offsets) - 1) * CHECKPOINT else at[:-1]  # the last stretch may be shorter
        if not len(live):
            break
        bits = (pairs[live >> 5] >> (64 - top - (live & 31)).astype(np.uint64)).astype(np.int64) & ((1 << top) - 1)
        out[i, :len(live)] = symbols[bits]
        live += sizes[bits]
    return out.T.ravel()[:count]


def write_token_files(tokens: DataFrame, path: str, kind: str, key: str = "doc_id") -> None:
    """Write rows of ``tokenize``, with ids of type ``kind``, as token files in ascending order of ``key`` (nulls first).

    The counts of all ids give the code. Rows are dealt to files by ranges of the
    key; only one number for each file passes through the driver.
    """
    spark = tokens.sparkSession
    counts = count_ids(tokens, kind).toPandas().sort_values("id")  # one row for each id of the vocabulary at most
    ids, sizes = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    lengths[ids] = code_lengths(sizes, max(16, int(np.ceil(np.log2(max(2, len(ids))))) + 1))
    spark.createDataFrame([(lengths.astype(np.uint8).tobytes(),)], "lengths binary").write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared.value
        codes = canonical_codes(lengths)[0]
        names = ["file", "block", "keys", "counts", "size", "offsets", "data"]
        number = 0
        for batch in batches:
            for piece in pieces(batch, 1, BLOCK_IDS * int(kind[-1])):
                ids = np.frombuffer(b"".join(piece.column(1).to_pylist()), kind)
                data, offsets = pack(ids, codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(3).slice(0, 1), pa.array([number], pa.int32()), _one_list(piece.column(0)),
                     _one_list(piece.column(2)), pa.array([len(ids)], pa.int64()), pa.array([offsets.tolist()], pa.list_(pa.int64())),
                     pa.array([data], pa.binary())], names=names)
                number += 1

    key_type = tokens.schema[key].dataType.simpleString()
    ranged = (tokens.select(key, "ids", "n_tokens").repartitionByRange(key).sortWithinPartitions(key, "ids")
              .withColumn("file", F.spark_partition_id()))
    ranged.mapInArrow(run, f"file int, block int, keys array<{key_type}>, counts array<long>, size long, "
                           "offsets array<long>, data binary").write.parquet(f"{path}/blocks")


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Decode token files: rows (``key``, ``start``, ``n_tokens``, ``ids``), ``start`` being the ids before the document."""
    blocks = spark.read.parquet(f"{path}/blocks")
    code = spark.read.parquet(f"{path}/code").first()["lengths"]
    shared = spark.sparkContext.broadcast({"lengths": np.frombuffer(code, np.uint8).astype(np.int64)})
    # One row for each block: a running sum over files, then over the blocks of each file.
    files = (blocks.groupBy("file").agg(F.sum("size").alias("size"))
             .select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before")))
    inside = Window.partitionBy("file").orderBy("block")
    starts = (blocks.select("file", "block", "size")
              .withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(F.broadcast(files), "file")
              .select("file", "block", (F.col("inside") + F.col("before")).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # kept as long as the Python worker
        if "table" not in state:
            state["table"] = decoding_table(state["lengths"])
        for batch in batches:
            for i in range(batch.num_rows):
                keys, counts, size, offsets, data, start = (c[i] for c in batch.columns)
                counts = counts.values.to_numpy()
                ids = unpack(data.as_py(), offsets.values.to_numpy(), size.as_py(), state["table"])
                raw, ends = ids.astype("<u4").tobytes(), np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - counts), pa.array(counts),
                     pa.array([raw[a:b] for a, b in zip(((ends - counts) * 4).tolist(), (ends * 4).tolist())], pa.binary())],
                    names=[key, "start", "n_tokens", "ids"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return (blocks.join(F.broadcast(starts), ["file", "block"]).select("keys", "counts", "size", "offsets", "data", "start")
            .mapInArrow(run, f"{key} {kind}, start long, n_tokens long, ids binary"))


def store_corpus(docs: DataFrame, definition: str, end: int, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize ``docs``, write token files below ``path``, and read them back.

    Null text counts as empty and leaves only the end id. Equal keys stay next to
    each other. An empty table gives files without blocks and no rows.
    """
    shared_dir(docs.sparkSession)
    # The ids are read three times: for their counts, for the ranges of keys and for the files.
    write_token_files(tokenize(docs, definition, end, key, text).checkpoint(), path, id_type(definition, end), key)
    return read_token_files(docs.sparkSession, path, key)
