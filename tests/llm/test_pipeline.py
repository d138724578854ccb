"""Stages of the corpus pipeline and the whole of it, over a few documents made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from podwatch.llm.queries import documents_without_repeated_lines, document_shards, nearest_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(rng, n=40):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(20)
    found = {i: "\n".join(sentence(rng) for _ in range(6)) for i in range(12)}
    found[20] = None
    found[21] = ""
    found[22] = "123 !?"
    found[23] = found[0]                                     # an exact copy
    found[24] = "\n".join(sentence(rng) for _ in range(900))  # a long text
    leaked = sentence(rng, 60).split()
    found[25] = " ".join(leaked[30:] + leaked[:30]) + "\n" + found[5].split("\n")[0]
    found["item"] = " ".join(leaked)
    return found


@pytest.fixture()
def docs(spark, scratch, texts):
    rows = [(i, t, "en" if i != 3 else None, "web", len(t or "")) for i, t in texts.items() if i != "item"]
    spark.createDataFrame(rows + [(None, texts[1], "en", None, None)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, texts["item"]), (2, None), (3, "short")], "item_id long, text string") \
        .write.parquet(f"{scratch}/benchmark.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet")


def ids(df, docs):
    assert df.columns == docs.columns and df.dtypes == docs.dtypes
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


def test_language_stage_drops_only_texts_without_letters(spark, docs, scratch):
    left = corpus_pipeline.keep_languages(spark, docs, scratch)
    assert ids(left, docs) == [*range(12), 23, 24, 25, None]
    assert {r["lang"] for r in left.collect()} == {"en"}  # also for the one without a label


def test_line_stage_keeps_one_of_each_line(spark, docs, scratch, texts):
    left = corpus_pipeline.drop_repeated_lines(spark, docs, scratch)
    assert ids(left, docs) == [*range(12), 20, 21, 22, 24, 25]  # the copies have no line left
    found = {r["doc_id"]: r for r in left.collect()}
    assert found[24]["text"] == texts[24] and found[25]["text"] == texts[25].split("\n")[0]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found.values())


def test_copies_stage_keeps_the_smallest_id(spark, docs, scratch):
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, scratch), docs) == [*range(12), 20, 22, 24, 25]


def test_leak_stage_drops_reordered_items_only(spark, docs, scratch):
    assert ids(corpus_pipeline.drop_leaks(spark, docs, scratch), docs) == [*range(12), 20, 21, 22, 23, 24, None]


def test_whole_pipeline(spark, docs, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(got) == [*range(12), 24] and all(r["token_ids"] and r["exact"] for r in got.values())
    empty = f"{scratch}/empty"
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{scratch}/benchmark.parquet").limit(0).write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_registered_functions_return_their_columns(spark, docs, scratch):
    lines = documents_without_repeated_lines(spark, scratch)
    assert lines.columns == ["doc_id", "text", "n_lines", "n_kept"] and lines.count() == docs.count()
    shards = document_shards(spark, scratch)
    assert {"doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"} <= set(shards.columns)
    assert len({(r["shard"], r["slot"]) for r in shards.collect()}) == docs.count()
    spark.createDataFrame([(i, [i / 8.0, 1.0]) for i in range(60)], "vec_id long, embedding array<double>") \
        .write.parquet(f"{scratch}/embeddings.parquet")
    found = nearest_vectors(spark, scratch)
    assert found.columns[:4] == ["query_id", "rank", "vec_id", "score"] and found.count() == 10
