"""Corpus jobs: each applies one operator to a whole table below ``tables_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .byte_bpe import decode_and_digest
from .decontaminate import find_leaks
from .html_text import extract_text
from .language import identify_language, reference_texts
from .line_dedup import deduplicate_lines
from .sharding import shuffle_into_shards
from .simhash import near_duplicates
from .token_alignment import align_tokenizers
from .token_files import store_corpus
from .top_scores import exact_top_k
from .url_filter import judge_urls, train
from .url_table import labelled_urls

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
SHARDS = 16
END_OF_DOCUMENT = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the other fifth, on which the accuracy can be judged.
    """
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"))
    references = reference_texts(docs.filter(~F.col("held_out")))
    return identify_language(docs, references, keep=["doc_id", "held_out"])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page."""
    return extract_text(read(spark, tables_dir, "pages"), keep=["page_id", "url"])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every document without the lines that equal or resemble one that stays elsewhere."""
    return deduplicate_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or by a classifier trained on a table of labelled URLs."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, train(*labelled_urls())).drop("url")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into shards with equal numbers of rows."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"))
    return shuffle_into_shards(rows, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, one row for each such pair."""
    found = find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return exact_top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return decode_and_digest(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), keep=["doc_id"])


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    stored = store_corpus(read(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT,
                          run_dir(spark, "token-files"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokenizers(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), model)
