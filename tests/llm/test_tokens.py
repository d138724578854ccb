"""Encoders that work word by word against the libraries they stand for, on made-up texts with odd characters."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from podwatch.llm import byte_bpe, token_alignment
from podwatch.llm.queries import tokenizer
from podwatch.llm.token_files import WordEncoder

PARTS = [" ", " ", " ", "\n", "\t", "\r", "a", "b", "e", "th", "ing", "Z", "9", "0", "é", "ß", "中", "文", "\U0001F600",
         "\U0001F9FF", "́", "\x00", "\x1c", "\xa0", "　", "<s>", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'", ".", ",", "!!",
         "-", "ſ", "İ", "​", "﻿", "ក", "\U00010348", "BELEDİYESİ.", "TARİHİ,", "x:", "Ω;"]


def texts(count: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    found = ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(count)]
    return [*found, None, "", " ", "  ", "a ", "a  ", "word " * 3000, "a▁ b", "▁"]


def need_tokenizers() -> None:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_word_encoder_equals_the_library():
    need_tokenizers()
    encoder, some = WordEncoder(tokenizer("word_bpe_49k.json")), texts(4000, 1)
    ids, counts = encoder.encode_all(some, 2)
    for text, got in zip(some, np.split(ids, np.cumsum(counts)[:-1])):
        assert got.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2], repr(text)


def aligned_by_loops(some: list[str | None], aligner: token_alignment.Aligner) -> list[tuple]:
    """Whole texts encoded at once, tokens placed by the bytes they decode to, all pairs compared."""
    docs = []
    for text in some:
        raw = (" " + (text or "")).encode()
        a = aligner.a.encode(raw.decode(), add_special_tokens=False).ids
        b = aligner.b.encode(text or "")
        spans = []
        for ids, spelling in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
            ends = np.cumsum([len(spelling[i]) for i in ids]).tolist()
            spans.append(list(zip(ids, [0, *ends[:-1]], ends)))
        if not text or any(b"".join(s[i] for i in ids) != raw for ids, s in ((a, aligner.bytes_a), (b, aligner.bytes_b))):
            docs.append((0, 0, 0, [], ""))
            continue
        shared = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans)
                  for low, high in zip([0, *shared], shared)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        docs.append((len(a), len(b), len(shared), links, sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for d in docs for link in d[3])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(*d[:3], len(d[3]), sum(counts[x] == best[x[1]] for x in d[3]), sum(counts[x] for x in d[3]), d[4]) for d in docs]


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_alignment_equals_plain_loops(spark, monkeypatch, frequent):
    need_tokenizers()
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    definition = tokenizer("byte_bpe_50k.json")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    some = [t for t in texts(1500, 2) if t is None or len(t) < 1000]
    want = aligned_by_loops(some, token_alignment.Aligner(definition, model))
    docs = spark.createDataFrame(list(enumerate(some)), "row long, text string").repartition(5)
    got = token_alignment.align_tokenizers(docs, definition, model, key="row").orderBy("row").collect()
    assert [tuple(r)[1:] for r in got] == want
    assert token_alignment.align_tokenizers(docs.filter("row < 0"), definition, model, key="row").count() == 0


def test_aligner_encodes_common_words_once(monkeypatch):
    need_tokenizers()
    monkeypatch.setattr(token_alignment, "CACHED_LINKS", 60)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        parts = tokenizer("byte_bpe_50k.json"), file.read()
    aligner, learnt = token_alignment.Aligner(*parts), Counter()
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: (learnt.update(words), learn(words)))
    for i in range(40):
        some = [f"common word word{i} rare{i * 7919}", "word common common"]
        got, want = aligner.align_all(some), token_alignment.Aligner(*parts).align_all(some) if i % 13 == 12 else None
        if want:
            assert (got[0] == want[0]).all() and (got[1] == want[1]).all() and got[2] == want[2]
        assert len(aligner.links) < 100
    assert learnt[" common"] == learnt[" word"] == 1


def test_byte_bpe_keeps_few_words_and_equals_the_library(monkeypatch):
    need_tokenizers()
    from tokenizers import Tokenizer
    monkeypatch.setattr(byte_bpe, "CACHED_WORDS", 50)
    monkeypatch.setattr(byte_bpe, "CHARS_AT_ONCE", 100)
    definition, some = tokenizer("byte_bpe_50k.json"), texts(2000, 3)
    coder, library = byte_bpe.ByteBpe(definition), Tokenizer.from_str(definition)
    for start in range(0, len(some), 500):
        part = some[start:start + 500]
        assert coder.encode_all(part) == [library.encode(t or "", add_special_tokens=False).ids for t in part]
        assert len(coder.cache) < 300 and len(coder.older) < 300
