"""SimHash near-duplicates: fingerprints that differ in few bits, found by shared bytes.

A 64-bit fingerprint has eight bytes, each with its position. Two fingerprints
that differ in at most two bits share at least six positional bytes, the
guaranteed minimum. A plain inverted index on single bytes would list a 256th of
all fingerprints under each key; here its postings are intersected beforehand:
the key of a posting is a set of six positions with their bytes. Two
fingerprints meet under a key exactly when their tally of shared bytes reaches
the minimum, and the bit distance is then verified. The other two bytes leave at
most 65,536 different fingerprints to a posting, whatever the size of the table.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..session import shared_dir
from .batches import add_columns
from .components import connected_components

ship_by_value(__name__)

SHINGLE_WORDS = 3
MAX_BITS = 2
PLACE = np.arange(0, 2048, 256, dtype=np.int64)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """64-bit SimHash over all word shingles, as a signed integer; 0 for text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A bit is set where more than half of the shingles' hashes have it.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed)))
    # How often each byte value stands at each of the eight positions gives the count of every bit.
    places = np.frombuffer(digests, np.uint8).reshape(-1, 8) + PLACE
    values = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits(2 * (values @ BYTE_BITS).ravel() > len(places)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, seed: int = 42,
                     keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of the whole text as a long column ``simhash``."""
    return add_columns(docs, text, "simhash long",
                       lambda values: [[fingerprint(v, words, seed) for v in values]], keep)


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` into the same components.

    Within a posting every fingerprint is linked to the smallest one that it
    reaches there, not to each of its partners, so the number of links stays in
    proportion to the postings' entries.
    """
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must lie between 1 and 7, so that two similar fingerprints share a byte")
    shared = 8 - max_bits
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), shared)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    entries = fingerprints.select("simhash", F.explode(F.array(*[
        F.struct(F.lit(i).cast("byte").alias("positions"), F.col("simhash").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)])).alias("key"))
    posting = Window.partitionBy("key")
    postings = (entries.filter(F.col("simhash").isNotNull())
                .withColumn("low", F.min("simhash").over(posting)).withColumn("high", F.max("simhash").over(posting))
                .filter("low < high").groupBy("key").agg(F.collect_set("simhash").alias("members")).select("members"))

    def verify(batches):
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            found = [joined_within(values[s:e], max_bits) for s, e in zip([0, *ends[:-1]], ends)]
            pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return postings.mapInArrow(verify, "a long, b long")


def joined_within(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs (value, smallest value it reaches) for steps of at most ``max_bits`` differing bits."""
    values = np.sort(values)
    bits = values.view(np.uint64)
    label = np.arange(len(values))
    left = label.copy()
    while len(left):  # each pass grows one component from its smallest member
        start, left = left[0], left[1:]
        frontier = [start]
        while frontier and len(left):
            near = np.bitwise_count(bits[left] ^ bits[frontier.pop()]) <= max_bits
            label[left[near]] = start
            frontier.extend(left[near])
            left = left[~near]
    moved = label != np.arange(len(values))
    return np.stack([values[moved], values[label[moved]]], 1)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, seed: int = 42) -> DataFrame:
    """Fingerprint and component of every row: ``key``, ``fingerprint`` (16 hex digits), ``component_id``.

    Rows are linked where their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key that can be reached. Null, empty and
    blank texts have the fingerprint zero and are linked like any other. Rows
    with a null key keep their fingerprint and component, but never name one; a
    component with no other rows has a null id. Repeated keys stay repeated.
    """
    shared_dir(docs.sparkSession)
    prints = add_fingerprints(docs, text, words, seed, keep=[key]).checkpoint()
    # Equal fingerprints are one node, so copies cost one row each whatever their number.
    nodes = prints.groupBy("simhash").agg(F.min(key).alias("first"))
    groups = connected_components(link_fingerprints(nodes.select("simhash"), max_bits), "a", "b")
    labelled = nodes.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left") \
        .withColumn("component", F.coalesce("component", "simhash"))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(labelled.join(firsts, "component").select("simhash", "component_id"), "simhash")
            .select(key, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))
