"""Clean and tokenize a corpus: language, repeated lines, near copies, benchmark leaks, token ids.

Every stage takes all that the one before it kept and writes its result to the
shared folder, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podwatch.llm.byte_bpe import encode_text
from podwatch.llm.decontaminate import find_leaks
from podwatch.llm.language import UNDETERMINED, identify_language, reference_texts
from podwatch.llm.line_dedup import deduplicate_lines
from podwatch.llm.queries import read, tokenizer
from podwatch.llm.simhash import near_duplicates
from podwatch.session import run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null text and text without letters.

    The languages are learned from a bounded sample of the labelled documents; a
    missing label is filled with the language found.
    """
    found = identify_language(docs, reference_texts(docs))
    learned = F.col("phrase_cost").isNotNull() | ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (found.filter((F.col("lang_pred") != UNDETERMINED) | ~learned)
            .withColumn("lang", F.coalesce("lang", F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))))
            .select(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rewrite texts without repeated lines; documents that had lines and keep none go."""
    left = deduplicate_lines(docs).filter((F.col("n_kept") > 0) | (F.col("n_lines") == 0))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows are told apart by id and text, so that null and repeated ids do no harm.
    """
    keyed = docs.withColumn("__key", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id",
                                              F.xxhash64("text").alias("text")))
    firsts = near_duplicates(keyed, key="__key").select(F.col("component_id").alias("__key")).distinct()
    copy = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.join(firsts, "__key", "left_semi").withColumn("__copy", copy).filter("__copy = 1").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return find_leaks(docs, read(spark, tables_dir, "benchmark")).filter(F.size("leaks") == 0).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return encode_text(docs, tokenizer("byte_bpe_50k.json"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result of each is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
