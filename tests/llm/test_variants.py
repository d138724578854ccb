"""Spelling variants and document fingerprints against plain loops, on made-up words and texts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from podwatch.llm import fingerprints, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("tile", [4096, 3])
def test_variants_equal_plain_loops(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    draw = random.Random(tile)
    words = {"".join(draw.choices("abé\U0001F600", k=draw.randint(1, 7))) for _ in range(300)} | {"a" * 3000, "a" * 2999, "b" * 9}
    counts = {w: draw.choice([1, 1, 2, 10, 20, 100, 1000]) for w in sorted(words)}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda x: (-counts[x], x), default=None)
        if top and counts[top] >= 10 * counts[w]:
            form[w] = top

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    rows = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, tile int").repartition(3)
    got = spelling.group_variants(rows).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    assert spelling.group_variants(rows.filter("n < 0")).count() == 0


def prints(spark, texts: list) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "range long, pieces string")
    found = fingerprints.add_fingerprints(rows, {"pieces": "print"}, keep=["range"])
    return [r["print"] for r in found.orderBy("range").collect()]


def test_fingerprints_follow_the_multiset_of_paragraphs(spark):
    one, two, three = "First paragraph\nwith two lines", "Second one.", "A third"
    got = prints(spark, [f"{one}\n{two}\n{three}", f"{three}\n\n{one}\n{two}\n", one, f"{two}\n{three}", None, "", " \n ",
                         f"{one}\n{two}\n{two}\n{three}", f"{one}\n{two}", "x. " * 200_000])
    assert got[0] == got[1] and len(set(got)) == 7 and len(set(map(len, got))) == 1
    assert set(got[4]) == {"0"} and got[4] == got[5] == got[6]
    pair = spark.createDataFrame([(got[2], got[3], got[0], got[7])], "x string, y string, whole string, twice string")
    joined, left, back = pair.select(fingerprints.joined(F.col("x"), F.col("y")), fingerprints.without(F.col("whole"), F.col("y")),
                                     fingerprints.without(fingerprints.joined(F.col("twice"), F.col("y")), F.col("y"))).first()
    assert joined == got[0] and left == got[2] and back == got[7]


def test_likeness_estimates_what_texts_share(spark):
    lines = [f"line number {i} of the test" for i in range(200)]
    whole = "\n".join(lines)
    got = prints(spark, [whole, "\n".join(lines[:100]), "\n".join(lines[100:]), "\n".join(lines[:150] + ["other"] * 1), ""])
    pairs = spark.createDataFrame([(i, got[0], x) for i, x in enumerate(got)] + [(5, got[1], got[2]), (6, got[4], got[4])],
                                  "i int, x string, y string")
    near = [r[0] for r in pairs.orderBy("i").select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()]
    for value, want in zip(near, [1, 2 / 3, 2 / 3, 300 / 351, 0, 0, 1]):
        assert abs(value - want) < 0.2
    assert near[0] == near[6] == 1 and near[4] == 0


def test_shards_keep_columns_of_any_name(spark):
    from podwatch.llm.sharding import shuffle_into_shards
    rows = spark.range(100).select("id", *[F.col("id").alias(c) for c in ("source", "cuts", "count", "place")])
    got = shuffle_into_shards(rows, 3).collect()
    assert sorted((r["source"], r["cuts"]) for r in got) == [(i, i) for i in range(100)]
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, i) for s, n in enumerate((34, 33, 33)) for i in range(n)]
