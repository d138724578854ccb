"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

A ``tokenizers`` definition with byte-level BPE is set against a ``sentencepiece``
model with byte fallback. Both report where in the text a token lies: the one by
character offsets, the other by spans. These are coarse cuts, because several tokens
can share a character. There, the bytes that each token decodes to give the exact cut.

Token ids that lie on the same bytes are linked. How often a pair of ids is linked in
the whole corpus tells how well the pair translates between the vocabularies. The
counts of the most frequent pairs are sent to every task; those of the others reach
their documents by a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from .._shipping import ship_by_value
from ..session import run_dir
from .batches import add_columns, pieces
from .byte_bpe import byte_letters

ship_by_value(__name__)

FREQUENT_PAIRS = 1 << 18   # pairs whose counts are sent to every task
CACHED_LINKS = 1 << 21     # links of known words that a task keeps
COUNTED_PAIRS = 1 << 21    # different pairs that a task counts before it passes them on
PRECEDED = re.compile(r"\s ")
BORDERS = re.compile(r"(?<=\S)(?= )")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def exact_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from coarse ``starts`` and ``ends`` and the ``sizes`` that tokens decode to.

    A token whose span has its decoded size lies exactly there. All others share their
    characters, and count on from the last exact cut by their sizes.
    """
    exact = ends - starts == sizes
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(sizes)), -1))
    known = last >= 0
    shift = np.where(known, ends[last] - total[last], 0)
    return total + shift


class Aligner:
    """Tokens, links and groups of texts; words are encoded once, while they are kept.

    Words begin with the space before them. No token of either vocabulary reaches over
    the border between a visible character and a space, so words can be aligned apart.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        spelled = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size(True))]
        self.bytes_a = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in spelled]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode()
                        for i, t in enumerate(names)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        self.space = self.b.piece_to_id("▁")
        self.decimal = [str(i) for i in range(max(len(spelled), len(names)))]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.ok = np.zeros(0, bool)
        self.uses = np.zeros(0, np.int64)
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def shrink(self) -> None:
        """Keep the most used words, with half of the links that a task keeps at most."""
        words, groups, counts, ok, uses, links, starts = (
            list(self.place), self.groups, self.counts, self.ok, self.uses, self.links, self.starts)
        most = np.argsort(-uses, kind="stable")
        kept = most[:np.searchsorted(np.cumsum(counts[most, 3] + 1), CACHED_LINKS // 2, "right")]
        self.forget()
        self.place = {words[i]: n for n, i in enumerate(kept.tolist())}
        self.groups = [groups[i] for i in kept.tolist()]
        self.counts, self.ok, self.uses = counts[kept], ok[kept], uses[kept] // 2  # what was common long ago may go later
        self.links = links[_ranges(starts[kept], self.counts[:, 3])]
        self.starts = np.append(0, np.cumsum(self.counts[:, 3]))

    def _encode(self, words: list[str]) -> tuple:
        """Ids of both tokenizers, the byte at which each token ends, and the tokens of each word."""
        encoded = self.a.encode_batch(words, add_special_tokens=False)
        count_a = np.array([len(e.ids) for e in encoded])
        a = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int64, count_a.sum())
        spans = _flat_spans(e.offsets for e in encoded)
        # Characters of all words in a row, and the byte at which each begins.
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64)
        byte_at = np.append(0, np.cumsum(width))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(sizes) - sizes
        spans += np.repeat(first, count_a)[:, None]
        ends_a = exact_ends(byte_at[spans[:, 0]], byte_at[spans[:, 1]], self.sizes_a[a])

        # The model puts a space before its text itself; a lone space is that and nothing else.
        parsed = self.b.encode([w[1:] for w in words], return_type="offset_mapping", return_bytes=True, num_threads=1)
        found = [q["ids"] or [self.space] for q in parsed]
        count_b = np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter(chain.from_iterable(found), np.int64, count_b.sum())
        spans = _flat_spans(q["offsets"] or [(0, 0)] for q in parsed) + 1
        spans[np.cumsum(count_b) - count_b, 0] -= 1  # the first token begins with that space
        spans += np.repeat(byte_at[first], count_b)[:, None]
        return a, b, ends_a, exact_ends(spans[:, 0], spans[:, 1], self.sizes_b[b]), count_a, count_b

    def _learn(self, words: list[str]) -> None:
        """Align new words, all at once."""
        a, b, ends_a, ends_b, count_a, count_b = self._encode(words)
        stop_a, stop_b = np.cumsum(count_a), np.cumsum(count_b)
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        ok = _spell(a, count_a, self.bytes_a, raw) & _spell(b, count_b, self.bytes_b, raw)
        if not ok.all():  # a document with such a word has no tokens, so only the others are aligned
            good = [w for w, x in zip(words, ok.tolist()) if x]
            if good:
                self._learn(good)
            bad = [w for w, x in zip(words, ok.tolist()) if not x]
            self._store(bad, [""] * len(bad), np.zeros((len(bad), len(COUNTS)), np.int64), np.zeros(0, np.int64), False)
            return

        starts_a, starts_b = ends_a - self.sizes_a[a], ends_b - self.sizes_b[b]
        low = np.searchsorted(ends_b, starts_a, "right")      # first token of b that ends behind the start
        count = np.searchsorted(starts_b, ends_a, "left") - low
        right = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        links = np.repeat(a, count) * len(self.bytes_b) + b[right]

        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group = np.concatenate([np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        g, s = group[order], side[order]
        after = np.where(g[1:] != g[:-1], 2, np.where(s[1:] != s[:-1], 1, 0)).tolist()
        parts = [""] * (2 * len(order))
        parts[::2] = map(self.decimal.__getitem__, np.concatenate([a, b])[order].tolist())
        parts[1:-1:2] = map((",", "|", ";").__getitem__, after)
        stops = (2 * (stop_a + stop_b)).tolist()
        texts = ["".join(parts[i:j - 1]) for i, j in zip([0, *stops[:-1]], stops)]

        n_links = np.diff(np.append(0, np.cumsum(count)[stop_a - 1]))
        n_groups = np.diff(np.append(0, np.searchsorted(shared, ends_a[stop_a - 1], "right")))
        self._store(words, texts, np.stack([count_a, count_b, n_groups, n_links], 1), links, True)

    def _store(self, words: list[str], texts: list[str], counts: np.ndarray, links: np.ndarray, ok: bool) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.groups += texts
        self.counts = np.concatenate([self.counts, counts])
        self.ok = np.append(self.ok, np.full(len(words), ok))
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))
        self.links = np.concatenate([self.links, links])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts[:, 3])])

    def align_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Counts of each text (rows of ``COUNTS``), the links of all texts in a row, and the groups of each text."""
        if len(self.links) > CACHED_LINKS:
            self.shrink()
        cut = [_words(t) for t in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.place))
        for start in range(0, len(new), 1 << 14):
            self._learn(new[start:start + (1 << 14)])
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        self.uses += np.bincount(at, minlength=len(self.uses))
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        broken = np.zeros(len(texts), bool)
        broken[owner[~self.ok[at]]] = True
        cut = [[] if x else c for c, x in zip(cut, broken.tolist())]
        at, owner = at[~broken[owner]], owner[~broken[owner]]
        counts = np.zeros((len(texts), len(COUNTS)), np.int64)
        for i in range(len(COUNTS)):
            counts[:, i] = np.bincount(owner, self.counts[at, i], len(texts)).astype(np.int64)
        sizes = self.counts[at, 3]
        links = self.links[_ranges(self.starts[at], sizes)]
        return counts, links, [";".join([self.groups[self.place[w]] for w in c]) for c in cut]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _flat_spans(spans: Iterable[list[tuple[int, int]]]) -> np.ndarray:
    """The spans of all words as rows of one array."""
    return np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64).reshape(-1, 2)


def _spell(ids: np.ndarray, counts: np.ndarray, spelling: list[bytes], words: list[bytes]) -> np.ndarray:
    """Which words their tokens (``counts`` for each) give back byte for byte."""
    parts = [spelling[i] for i in ids.tolist()]
    ends = np.append(0, np.cumsum(counts))
    sizes = np.diff(np.append(0, np.cumsum([len(p) for p in parts]))[ends])
    if np.array_equal(sizes, [len(w) for w in words]) and b"".join(parts) == b"".join(words):
        return np.ones(len(words), bool)
    cuts = ends.tolist()
    return np.array([b"".join(parts[i:j]) == w for i, j, w in zip(cuts, cuts[1:], words)], bool)


def _words(text: str | None) -> list[str]:
    """A text with a space before it, cut before each space that follows a visible character."""
    if not text:
        return []
    whole = " " + text
    if PRECEDED.search(whole):
        return BORDERS.split(whole)
    return [" " + w for w in text.split(" ")]


def _link_type(definition_size: int, model_size: int) -> str:
    return "<u4" if definition_size * model_size < 1 << 32 else "<i8"


def _count_pairs(links: DataFrame, kind: str) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: ``pair``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for piece in pieces(batch, 0):
                found, n = np.unique(np.frombuffer(b"".join(piece.column(0).to_pylist()), kind), return_counts=True)
                both, back = np.unique(np.concatenate([known, found.astype(np.int64)]), return_inverse=True)
                total = np.bincount(back, np.concatenate([total, n]), len(both)).astype(np.int64)
                known = both
                if len(known) > COUNTED_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total)], names=["pair", "n"])
                    known, total = known[:0], total[:0]
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total)], names=["pair", "n"])

    return links.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of both tokenizers in every text, and tell how common its links are.

    ``definition`` is the content of a ``tokenizer.json`` (a), ``model`` that of a
    ``sentencepiece`` model (b). Texts are encoded with a space before them, and special
    tokens in them are plain text. Bytes at which tokens of both end cut a text into
    groups; tokens whose bytes overlap are linked. Returns ``key``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent one of
    its b id in the corpus), ``count_sum`` (the corpus counts of all links, added up) and
    ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and texts that a
    tokenizer does not give back byte for byte, have zeros and an empty string. Repeated
    rows stay; long texts are aligned whole.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token-alignment")
    shared = spark.sparkContext.broadcast({"definition": definition, "model": model})

    def aligner() -> Aligner:
        state = shared.value  # kept as long as the Python worker
        if "aligner" not in state:
            state["aligner"] = Aligner(state["definition"], state["model"])
        return state["aligner"]

    own = Aligner(definition, model)
    size_b = len(own.bytes_b)
    kind = _link_type(len(own.bytes_a), size_b)

    def compute(values: list) -> list:
        counts, links, groups = aligner().align_all(values)
        raw, cuts = links.astype(kind).tobytes(), np.append(0, np.cumsum(counts[:, 3]) * int(kind[-1])).tolist()
        digests = [sha256(g.encode()).hexdigest() if g else "" for g in groups]
        return [*counts.T, digests, [raw[i:j] for i, j in zip(cuts, cuts[1:])]]

    aligned = add_columns(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                          "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary", compute, ["key"])
    (aligned.withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{folder}/links"))
    aligned = spark.read.parquet(f"{folder}/links")
    _count_pairs(aligned.select("links"), kind).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    best_of = counts.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("n").alias("best"))
    found = best_of.toArrow()  # one row for each id of the vocabulary at most
    best = np.zeros(size_b, np.int64)
    best[found["b"].to_numpy()] = found["best"].to_numpy()
    top = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    tables = spark.sparkContext.broadcast((top["pair"].to_numpy(), top["n"].to_numpy(), best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers, best = tables.value
        for batch in batches:
            for piece in pieces(batch, 0):
                raw = piece.column(0).to_pylist()
                links = np.frombuffer(b"".join(raw), kind).astype(np.int64)
                owner = np.repeat(np.arange(len(raw)), [len(x) // int(kind[-1]) for x in raw])
                at = np.minimum(np.searchsorted(pairs, links), max(0, len(pairs) - 1))
                known = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
                n = numbers[at[known]]
                is_best = n == best[links[known] % size_b]
                sums = [np.bincount(owner[known], is_best, len(raw)), _exact_sums(owner[known], n, len(raw))]
                # Rare pairs with their multiplicity, to be joined with their counts.
                rest = np.bincount(owner[~known], minlength=len(raw))
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rest)), pa.int32()), pa.array(links[~known]))
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], *[pa.array(s.astype(np.int64)) for s in sums], rare],
                                                 names=[*names, "n_best", "count_sum", "rare"])

    names = ["row", "key", *COUNTS, "groups_sha256"]
    kept = aligned.select("links", *names)
    schema = kept.select(*names).schema.add("n_best", "long").add("count_sum", "long").add("rare", ArrayType(LongType()))
    kept.mapInArrow(weigh, schema).write.parquet(f"{folder}/weighed")
    weighed = spark.read.schema(schema).parquet(f"{folder}/weighed")
    rare = (weighed.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(counts, "pair").join(F.broadcast(best_of), F.col("pair") % size_b == F.col("b"))
            .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("n") * F.col("times")).alias("more")))
    return weighed.join(rare, "row", "left").select(
        F.col("key").alias(key), *COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def _exact_sums(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each owner (ascending), in whole numbers."""
    total = np.append(0, np.cumsum(values))
    ends = np.searchsorted(owner, np.arange(size), "right")
    return np.diff(total[np.append(0, ends)])
