"""Find benchmark items in documents by greedy string tiling.

Words shared in runs of ``MIN_WORDS`` are the seeds. A seed whose preceding words
differ begins a common run, and running Karp-Rabin hashes tell how far the run goes;
so a run takes one entry however long it is. For each document and item the longest
common run is marked again and again, each word at most once, until none of
``MIN_WORDS`` is left. The marked share of the item is its coverage; as the order of
the runs plays no part, reordered passages are found as well.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from .batches import add_columns

ship_by_value(__name__)

MIN_WORDS = 5
COVERAGE = 0.6
BLOCK_CHARS = 8_000_000
WORD = re.compile(r"\w+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: np.ndarray, size: int = MIN_WORDS) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words."""
    h = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        h = h * FACTOR + words[i:i + len(h)].astype(np.uint64)
    return h


def running_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the first 0, 1, 2, ... words; the difference of two tells what stands between them."""
    return np.append(np.uint64(0), np.cumsum(words.astype(np.uint64) * powers(len(words))))


def powers(size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, size - 1), FACTOR)))[:size]


def build_index(items: list[tuple[object, str]]) -> dict:
    """Word numbers (from 1), the items' words, and the places of every seed.

    Places are ordered by seed and then by the word before the seed (0 at the start
    of an item): ``order = number of the seed * width + word``.
    """
    vocabulary: dict[str, int] = {}
    words = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall((t or "").lower())], np.int64)
             for _, t in items]
    hashes = [window_hashes(w) for w in words]
    seeds, number = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
    before = np.concatenate([np.zeros(0, np.int64), *[np.append(0, w)[:len(h)] for w, h in zip(words, hashes)]])
    width = len(vocabulary) + 2
    key = number * width + before
    order = np.argsort(key, kind="stable")
    owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
    place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(h)) for h in hashes]])
    return {"keys": [k for k, _ in items], "vocabulary": vocabulary, "words": words, "seeds": seeds, "width": width,
            "order": key[order], "owner": owner[order], "place": place[order]}


def run_lengths(item: np.ndarray, text: np.ndarray, text_hashes: np.ndarray, factors: np.ndarray,
                p: np.ndarray, d: np.ndarray) -> np.ndarray:
    """How many words from ``item[p[i]]`` on equal those from ``text[d[i]]`` on, by their hashes."""
    item_hashes, length = running_hashes(item), np.zeros(len(p), np.int64)
    longest = np.minimum(len(item) - p, len(text) - d)
    step = 1 << int(longest.max()).bit_length()
    while step := step >> 1:
        longer = np.minimum(length + step, longest)
        a = (item_hashes[p + longer] - item_hashes[p]) * factors[d]
        b = (text_hashes[d + longer] - text_hashes[d]) * factors[p]
        length = np.where((length + step <= longest) & (a == b), longer, length)
    return length


def covered_words(item: np.ndarray, text: np.ndarray, p: np.ndarray, d: np.ndarray, length: np.ndarray) -> int:
    """Words of ``item`` covered by tiles, given all common runs. Of equally long runs the earliest in the text,
    seen from the item, goes first."""
    covered = 0
    while True:
        enough = length >= MIN_WORDS
        p, d, length = p[enough], d[enough], length[enough]
        if not len(p):
            return covered
        longest = np.flatnonzero(length == length.max())
        i = longest[np.lexsort((p[longest], (d - p)[longest]))[0]]
        start, at, size = int(p[i]), int(d[i]), int(length[i])
        differs = np.flatnonzero(item[start:start + size] != text[at:at + size])
        if len(differs):  # equal hashes of different words
            length[i] = differs[0]
            continue
        covered += size
        # What is left of every run before and behind the marked words, in the item and then in the text.
        for side, first in ((0, start), (1, at)):
            own = (p, d)[side]
            low, high = np.clip(first - own, 0, length), np.clip(first + size - own, 0, length)
            hit = high > low
            rest = hit & (length - high >= MIN_WORDS)
            p, d, length = (np.append(p, (p + high)[rest]), np.append(d, (d + high)[rest]),
                            np.append(np.where(hit, low, length), (length - high)[rest]))


def _common_starts(words: np.ndarray, index: dict) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text and in the index at which a common run begins."""
    known = np.append(0, np.cumsum(words > 0))
    at = np.flatnonzero(known[MIN_WORDS:] - known[:-MIN_WORDS] == MIN_WORDS)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(MIN_WORDS):
        hashes = hashes * FACTOR + words[at + i].astype(np.uint64)
    number = np.minimum(np.searchsorted(index["seeds"], hashes), len(index["seeds"]) - 1)
    shared = index["seeds"][number] == hashes
    at, number = at[shared], number[shared] * index["width"]
    before = np.where(at > 0, words[at - 1], 0)
    before[before == 0] = index["width"] - 1  # the start of the text or a word that no item has
    # All places of the seed but those behind the same word: there the run began earlier.
    low, same, other, high = (np.searchsorted(index["order"], x) for x in
                              (number, number + before, number + before + 1, number + index["width"]))
    first, count = np.concatenate([low, other]), np.concatenate([same - low, high - other])
    hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(np.tile(at, 2), count), hit


def leaks_in(text: str | None, index: dict, coverage: float = COVERAGE) -> list[dict]:
    """Items of which at least ``coverage`` stands in the text, best covered first."""
    found = WORD.findall((text or "").lower())
    words = np.fromiter(map(index["vocabulary"].get, found, repeat(0)), np.int64, len(found))
    if len(words) < MIN_WORDS or not len(index["seeds"]):
        return []
    in_text, hit = _common_starts(words, index)
    if not len(hit):
        return []
    owner = index["owner"][hit]
    order = np.argsort(owner, kind="stable")
    borders = np.flatnonzero(np.diff(owner[order])) + 1
    hashes, factors = running_hashes(words), powers(max(len(words), max(map(len, index["words"]))))
    result = []
    for mine in np.split(order, borders):
        i = owner[mine[0]]
        item, p, d = index["words"][i], index["place"][hit[mine]], in_text[mine]
        length = run_lengths(item, words, hashes, factors, p, d)
        if length.sum() < coverage * len(item):
            continue
        share = covered_words(item, words, p, d, length) / len(item)
        if share >= coverage:
            result.append({"item": index["keys"][i], "coverage": share})
    return sorted(result, key=lambda r: (-r["coverage"], r["item"] is None, r["item"]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", coverage: float = COVERAGE, keep: list[str] | None = None) -> DataFrame:
    """Add ``leaks``, an array of (item, coverage), to every row; it is empty for clean documents.

    The benchmark is a set of queries held against all documents. It is read in
    blocks of about ``BLOCK_CHARS`` characters, each sent to the tasks in turn, so
    that a benchmark of any size fits. Null and empty texts and items of fewer than
    ``MIN_WORDS`` words leak nothing. Very long texts are searched whole; beside the text itself, memory
    grows with the number of common runs, not with their length. Repeated items are reported each. Rows are
    neither dropped nor merged; a column ``leaks`` is replaced.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text"))
    kind = items.schema["item"].dataType.simpleString()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    names = [c for c in (keep if keep is not None else docs.columns) if c.lower() != "leaks"]
    parts = [f"__leaks{b}" for b in range(blocks)]
    for b, part in enumerate(parts):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        docs = _add_block(docs, text, [tuple(r) for r in block], f"{part} array<struct<item:{kind},coverage:double>>",
                          coverage, names + parts[:b] + ([text] if b + 1 < blocks and text not in names else []))
    return docs.select(*names, (F.concat(*parts) if blocks > 1 else F.col(parts[0])).alias("leaks"))


def _add_block(docs: DataFrame, text: str, items: list[tuple], added: str, coverage: float, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast({"items": items})

    def compute(values: list) -> list:
        state = shared.value  # kept as long as the Python worker
        if "index" not in state:
            state["index"] = build_index(state["items"])
        return [[leaks_in(v, state["index"], coverage) for v in values]]

    return add_columns(docs, text, added, compute, keep)
