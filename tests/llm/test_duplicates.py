"""Near-duplicate operators against brute force over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from podwatch.llm.components import connected_components
from podwatch.llm.line_dedup import PAIRED_LINES, SHINGLE, _partners, band_keys, deduplicate_lines, shingle_codes
from podwatch.llm.line_dedup import similarity as code_similarity
from podwatch.llm.simhash import fingerprint, link_fingerprints, near_duplicates

DOCS = "doc_id long, text string, component_id string, simhash int"


def groups(nodes, links):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    links += [(900, i) for i in range(901, 960)]
    want = groups({n for p in links for n in p}, links)
    table = spark.createDataFrame(links + [(5, None), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(table, "a", "b").collect()}
    loops = {a for a, b in links if a == b}
    assert got == {n: c for n, c in want.items() if n in got} and set(want) - set(got) <= loops
    assert connected_components(table.filter("a < 0"), "a", "b").count() == 0


def plain_fingerprint(text):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).encode().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = words(rng, 400)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "Changed"
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "one", "One", "two words", "É é É", "x " * 5000, texts[0], texts[0]]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    prints = {i: plain_fingerprint(t or "") for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = groups(prints, links)
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == \
        {(i, f"{p:016x}", want[i]) for i, p in prints.items()}
    assert len(got) == len(rows)


def test_fingerprints_within_two_bits_are_joined(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = set(base)
    for v in base:
        for _ in range(12):  # chains of small steps, which only links in between hold together
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in values], "simhash long")
    got = groups(values, [(r["a"], r["b"]) for r in link_fingerprints(table).collect()])
    mask = (1 << 64) - 1
    want = groups(values, [(a, b) for a in values for b in values if ((a ^ b) & mask).bit_count() <= 2])
    assert got == want


def test_near_duplicates_of_odd_tables(spark):
    rows = [(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, None), (None, "lonely text of some words")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["component_id"]) for r in got}
    assert len(got) == 5 and found == {(None, 1), (1, 1), (2, 2), (None, None)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        link_fingerprints(spark.createDataFrame([], "simhash long"), 8)


def similarity(a, b):
    x, y = ({s[i:i + SHINGLE] for i in range(max(1, len(s) - SHINGLE + 1))} for s in (a, b))
    assert code_similarity(shingle_codes(a), shingle_codes(b)) == len(x & y) / len(x | y)
    return len(x & y) / len(x | y)


def test_similar_lines_share_a_bucket():
    rng = random.Random(4)
    pairs, shared = 0, 0
    while pairs < 1000:
        line = " ".join(words(rng, 30))
        other = list(line)
        for _ in range(2):
            other[rng.randrange(len(other))] = "#"
        if similarity(line, "".join(other)) >= 0.8:
            pairs += 1
            keys = band_keys([line, "".join(other)])[0]
            shared += bool((keys[0] == keys[1]).any())
    assert shared / pairs > 0.99


def plain_dedup(rows):
    """Keep the first line of each group of lines with a similarity of 0.8, in order of id and place."""
    lines = [(i, n, x.strip().lower()) for i, t in rows for n, x in enumerate((t or "").split("\n")) if x.strip()]
    distinct = sorted({x for *_, x in lines})
    links = [(a, b) for a in distinct for b in distinct
             if a < b and len(a) >= SHINGLE and len(b) >= SHINGLE and similarity(a, b) >= 0.8]
    label, first = groups(distinct, links), {}
    for i, n, x in sorted(lines):
        first.setdefault(label[x], (i, n))
    kept = set(first.values())
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if not x.strip() or (i, n) in kept)
            for i, t in rows}


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(5)
    pool = [" ".join(words(rng, 25)) for _ in range(40)]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = rng.choice(pool)
            if rng.random() < 0.6:  # one changed letter leaves lines well above the threshold
                at = rng.randrange(len(line))
                line = line[:at] + "#" + line[at + 1:]
            lines.append(rng.choice([line, line.upper(), f"  {line} ", "", "ab"]))
        rows.append((i, "\n".join(lines)))
    rows += [(80, None), (81, ""), (82, "\n\n"), (83, "only here"), (84, "y" * 50000)]
    got = deduplicate_lines(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_kept int"))
    assert got.columns == ["doc_id", "text", "n_lines", "n_kept"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == plain_dedup(rows)


def test_short_lines_that_differ_in_a_character_or_word_leave_one(spark):
    rows = ["Copyright 2019 Harbour Lane Media Ltd. All rights reserved.",
            "Copyright 2018 Harbour Lane Media Ltd. All rights reserved.",
            "Please sign in to read the other comments on this article or to write one",
            "Please sign in to read the 27 comments on this article or to write one",
            "The ferry to the island leaves at noon from the old pier"]
    got = deduplicate_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["n_kept"]} == {0, 2, 4}


def test_line_dedup_of_odd_tables(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a line that stands twice"), (3, "a line that stands twice"), (4, "x\nx"), (5, None), (5, None)]
    got = deduplicate_lines(spark.createDataFrame(rows, schema)).select("doc_id", "text", "n_kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, "", 0), (3, "a line that stands twice", 1), (4, "x", 1), (5, None, 0), (5, None, 0)], key=str)
    assert deduplicate_lines(spark.createDataFrame([], schema)).count() == 0


def test_large_group_of_similar_lines_leaves_one(spark):
    base = " ".join(words(random.Random(6), 60))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit(base[:150]), (F.col("id") % 1500).cast("string"), F.lit(base[150:])).alias("text"))
    assert deduplicate_lines(docs).agg(F.sum("n_kept")).first()[0] == 1


def test_small_buckets_list_pairs_and_large_ones_their_lines():
    size = PAIRED_LINES + 8
    # Invented sketches: buckets 1 and 5 are cut by the batch, 2 has one near pair, 3 is large and has one near pair.
    bucket = [1, 2, 2, 2] + [3] * size + [5]
    far = np.random.default_rng(3).integers(-1 << 62, 1 << 62, (2, len(bucket)))
    far[:, 2] = far[:, 1] ^ 5
    far[:, 10] = far[:, 20] ^ 9
    batch = pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(range(len(bucket))), *map(pa.array, far)],
                                       names=["bucket", "line", "s0", "s1"])
    rows = pa.Table.from_batches(_partners([batch])).to_pylist()
    assert [(r["line"], r["other"]) for r in rows if r["other"] is not None] == [(2, 1)]
    assert [(r["bucket"], r["line"]) for r in rows if r["other"] is None] == [(1, 0), (3, 10), (3, 20), (5, len(bucket) - 1)]
