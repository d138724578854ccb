"""Byte-level BPE: propose tokens by longest match, verify, and merge only where that fails.

A sequence of tokens is the BPE encoding of a word exactly when each token
encodes itself and no two neighbours would have been merged across their border.
So an automaton proposes the longest tokens from left to right, all pairs of
neighbours are tested at once in NumPy, and the merge rules are applied one by
one only to words with a failing pair.
"""

from __future__ import annotations

import json
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from .._shipping import ship_by_value
from .batches import add_columns

ship_by_value(__name__)

# How byte-level tokenizers cut text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BETWEEN = "Ā"  # stands between words; no byte has this code point
NEVER = 1 << 40
CACHED_WORDS = 1 << 17
CHARS_AT_ONCE = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for a ``tokenizer.json`` with byte-level BPE."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, before = parts["model"], parts["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), before.get("add_prefix_space"), before.get("use_regex"),
                parts["normalizer"]) != ("BPE", "ByteLevel", False, True, None):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        letters = byte_letters()
        spelled = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()
                   if all(c in letters for c in token)}
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        size = max([*spelled, *self.added.values()]) + 1
        self.spelling = [spelled.get(i, b"") for i in range(size)]
        for content, i in self.added.items():
            self.spelling[i] = content.encode()
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.words = regex.compile(WORDS)
        self.lengths = np.array([len(s) for s in self.spelling])
        self.byte_id = np.zeros(256, np.int64)
        for i, s in spelled.items():
            if len(s) == 1:
                self.byte_id[s[0]] = i
        self._read_merges(model)
        self.automaton = ahocorasick.Automaton()
        for i, s in spelled.items():
            if self.whole[i]:
                self.automaton.add_word(s.decode("latin-1"), (i, len(s)))
        self.automaton.make_automaton()
        # Words used lately, and those before them. The ids in both are the same few objects.
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.ids = np.arange(size).astype(object)

    def _read_merges(self, model: dict) -> None:
        """Rank and halves of every merged token, and whether it encodes itself."""
        vocab, size = model["vocab"], len(self.spelling)
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in pairs], np.int64).reshape(-1, 3)
        self.rank[made[:, 2]] = np.arange(len(made))
        self.left[made[:, 2]], self.right[made[:, 2]] = made[:, 0], made[:, 1]
        keys = made[:, 0] * size + made[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], NEVER * size), np.append(order, NEVER)
        self.pair_made = np.append(made[order, 2], -1)
        clean = self.stay_apart(made[:, 0], made[:, 1], merged=True)
        self.whole = [True] * size
        for (a, b, c), ok in zip(made.tolist(), clean.tolist()):
            self.whole[c] = ok and self.whole[a] and self.whole[b]

    def stay_apart(self, a: np.ndarray, b: np.ndarray, merged: bool = False) -> np.ndarray:
        """Whether no merge crosses the border between tokens ``a`` and ``b``.

        The merges of both tokens are undone, latest first, which shows all pairs
        (last part of a, first part of b) that ever stood side by side. Such a pair
        merges when its rule comes before the rules that use up its parts. With
        ``merged`` the two whole tokens may merge with each other, but no parts.
        """
        size = len(self.spelling)
        apart = np.ones(len(a), bool)
        live = np.arange(len(a))
        x, y = a.copy(), b.copy()
        until_x, until_y = np.full(len(a), NEVER), np.full(len(a), NEVER)
        first = merged
        while len(live):
            key = x * size + y
            at = np.searchsorted(self.pair_keys, key)
            rule = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            crosses = (rule < until_x) & (rule <= until_y) & (rule < NEVER) & (not first)
            first = False
            apart[live[crosses]] = False
            undo_x = self.rank[x] > self.rank[y]
            on = ~crosses & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            until_x, until_y = np.where(undo_x, self.rank[x], until_x)[on], np.where(undo_x, until_y, self.rank[y])[on]
            x, y, live = np.where(undo_x, self.right[x], x)[on], np.where(undo_x, y, self.left[y])[on], live[on]
        return apart

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Encode words by the merge rules: in each round, every word applies its earliest rule."""
        sizes = np.array([len(w) for w in words], np.int64)
        ids = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        rule, made = self._rules(ids, owner, np.arange(len(ids)))
        done: list[tuple[int, ...]] = [()] * len(words)
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            earliest = np.minimum.reduceat(rule, first)
            count = np.diff(np.append(first, len(ids)))
            final = earliest == NEVER
            if final.any():
                flat = self.ids[ids].tolist()
                for w, i, n in zip(owner[first[final]].tolist(), first[final].tolist(), count[final].tolist()):
                    done[w] = tuple(flat[i:i + n])
                left = np.repeat(~final, count)
                ids, owner, rule, made = ids[left], owner[left], rule[left], made[left]
                earliest, count = earliest[~final], count[~final]
                if not len(ids):
                    break
            hit = np.flatnonzero(rule == np.repeat(earliest, count))
            # In a run like "aaa" the rule fits twice; from the left, every other place is merged.
            runs = np.flatnonzero(np.append(True, np.diff(hit) != 1))
            hit = hit[(np.arange(len(hit)) - np.repeat(runs, np.diff(np.append(runs, len(hit))))) % 2 == 0]
            ids[hit] = made[hit]
            stay = np.ones(len(ids), bool)
            stay[hit + 1] = False
            ids, owner, rule, made = ids[stay], owner[stay], rule[stay], made[stay]
            hit = hit - np.arange(len(hit))
            touched = np.unique(np.concatenate([hit, hit[hit > 0] - 1]))
            rule[touched], made[touched] = self._rules(ids, owner, touched)
        return done

    def _rules(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the rule that joins each token in ``at`` with the next one of its word."""
        after = np.minimum(at + 1, len(ids) - 1)
        key = ids[at] * len(self.spelling) + ids[after]
        found = np.searchsorted(self.pair_keys, key)
        fits = (self.pair_keys[found] == key) & (owner[at] == owner[after]) & (after > at)
        return np.where(fits, self.pair_ranks[found], NEVER), self.pair_made[found]

    def learn(self, words: list[str]) -> None:
        """Put the encodings of new words into the cache."""
        spelled = [w.encode("utf-8", "surrogatepass") for w in words]
        text = BETWEEN.join([s.decode("latin-1") for s in spelled])
        proposed = [(end - n[1] + 1, n[0]) for end, n in self.automaton.iter_long(text)]
        place, ids = np.array(proposed, np.int64).reshape(-1, 2).T
        begins = np.cumsum([0, *(len(s) + 1 for s in spelled)])
        word = np.searchsorted(begins, place, "right") - 1
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(ids[inner] * len(self.spelling) + ids[inner + 1], return_inverse=True)
        fits = self.stay_apart(pairs // len(self.spelling), pairs % len(self.spelling))[back]
        failing = set(word[inner[~fits]].tolist())
        # Bytes without a token of their own are left out by the automaton: such words are merged as well.
        failing.update(np.flatnonzero(np.bincount(word, self.lengths[ids], len(words)) != np.diff(begins) - 1).tolist())
        cuts, flat = np.searchsorted(word, np.arange(len(words) + 1)).tolist(), self.ids[ids].tolist()
        for n, w in enumerate(words):
            self.cache[w] = tuple(flat[cuts[n]:cuts[n + 1]])
        again = sorted(failing)
        self.cache.update(zip([words[n] for n in again], self.merge([spelled[n] for n in again])))

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text. Added tokens are recognised in the text; null counts as empty."""
        found, start, chars = [], 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE or end == len(texts):  # the words of few texts are in memory at once
                found += self._encode(texts[start:end])
                start, chars = end, 0
        return found

    def _encode(self, texts: list[str | None]) -> list[list[int]]:
        if len(self.cache) > CACHED_WORDS:
            self.older, self.cache = self.cache, {}
        cut = [self._cut(t or "") for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.cache)
        known = new.intersection(self.older)
        self.cache.update((w, self.older[w]) for w in known)
        if len(new) > len(known):
            self.learn(list(new.difference(known)))
        return [list(chain.from_iterable(map(self.cache.__getitem__, words))) for words in cut]

    def _cut(self, text: str) -> list[str]:
        if not any(t in text for t in self.added):
            return self.words.findall(text)
        found = []
        for part in self.special.split(text):
            if part in self.added:
                self.cache[part] = (self.added[part],)
                found.append(part)
            else:
                found += self.words.findall(part)
        return found

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, added tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")


def _bpe_task(docs: DataFrame, definition: str):
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def coder() -> ByteBpe:
        state = shared.value  # kept as long as the Python worker
        if "coder" not in state:
            state["coder"] = ByteBpe(state["definition"])
        return state["coder"]

    return coder


def encode_text(docs: DataFrame, definition: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``exact``, whether they decode to the very same text.

    ``definition`` is the content of a ``tokenizer.json``. Null and empty text give
    an empty array, which is exact. Rows are neither dropped nor merged; columns
    with the added names are replaced.
    """
    coder = _bpe_task(docs, definition)

    def compute(values: list) -> list:
        ids = coder().encode_all(values)
        return [ids, [coder().decode(i) == (v or "") for i, v in zip(ids, values)]]

    return add_columns(docs, text, "token_ids array<int>, exact boolean", compute, keep)


def decode_and_digest(docs: DataFrame, definition: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode every text, decode its ids, and add digests of both.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8), in hex digits. Null counts as
    empty text. Only the digests leave the task, so that a corpus can be compared
    between tokenizer versions without storing its ids.
    """
    coder = _bpe_task(docs, definition)

    def compute(values: list) -> list:
        bpe = coder()
        decimal = list(map(str, range(len(bpe.spelling))))
        counts, ids_hash, text_hash = [], [], []
        for ids in bpe.encode_all(values):
            counts.append(len(ids))
            ids_hash.append(sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
            text_hash.append(sha256(bpe.decode(ids).encode()).hexdigest())
        return [counts, ids_hash, text_hash]

    return add_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute, keep)
