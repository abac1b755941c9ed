"""Near-duplicate removal by SimHash fingerprints and ball hashing.

A document's 64-bit fingerprint has a bit set where more than half of its
word-shingle hashes have it set. Two fingerprints that differ in at most r
bits always meet halfway: some value lies within floor(r/2) bits of one and
ceil(r/2) bits of the other. So every distinct fingerprint is sent to all
values in the ball around it, and fingerprints that arrive at the same value
are linked. The method is exact: no pair within r bits is missed.

Equal fingerprints collapse before anything is sent out, and a value can be
reached by no more fingerprints than its own ball holds (65 for r = 2), so
very large groups of copies cost no more than single documents.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.shared import (connected_components, land, map_batches, read_corpus,
                                with_row_key)

HASH_SEED = 42
BYTES_AT_ONCE = 1 << 20
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, ::-1].astype(np.int64)
_COLUMN = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: ASCII letters lower-cased, words split at ASCII
    white space, shingles hashed with XXH64. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    first = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1].tolist()
    last = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    tally = np.zeros(2048, np.int64)
    for at in range(0, len(first), BYTES_AT_ONCE // 8):
        stop = at + BYTES_AT_ONCE // 8
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(first[at:stop], last[at:stop])], dtype="<u8")
        tally += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _COLUMN).ravel(),
                             minlength=2048)
    counts = np.einsum("cv,vb->cb", tally.reshape(8, 256), _BITS).ravel()
    bits = (2 * counts > len(first)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) per document, ``bits`` as a signed 64-bit integer."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                        dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(bits)],
                                          ["doc_id", "bits"])

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, bits long")


def _masks(radius: int) -> Column:
    """All 64-bit values with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in chosen) for size in range(radius + 1)
             for chosen in combinations(range(64), size)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.array(*[F.lit(m) for m in signed])


def ball_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each
    other, directly or through others that are linked to both.

    ``codes`` has one row per distinct fingerprint ``bits``. Of the
    fingerprints that meet at a value, one within floor(max_bits / 2) bits is
    the centre. All others are within ``max_bits`` of it, which is verified,
    and each is linked to it, so no group is expanded into all its pairs.
    """
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    sent = codes.select("bits", F.explode(_masks(outer)).alias("mask")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("value"))
    met = Window.partitionBy("value")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("value"))) <= inner
    arrived = sent.select("bits", F.count("*").over(met).alias("n"),
                          F.min(F.when(near, F.col("bits"))).over(met).alias("centre"))
    return arrived.filter(
        (F.col("n") > 1) & (F.col("bits") != F.col("centre"))
        & (F.bit_count(F.col("bits").bitwiseXOR(F.col("centre"))) <= max_bits)
    ).select(F.col("centre").alias("a"), F.col("bits").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer
    differing bits, directly or through other documents.

    Returns (doc_id, bits, component_id) for every row; ``component_id`` is
    the smallest doc_id of the group. Null and empty texts have fingerprint 0
    and are linked like any other. Other columns of ``docs`` are ignored.
    """
    prints = land(fingerprints(docs, shingle_words))
    codes = land(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = connected_components(ball_links(codes, max_bits)).withColumnRenamed("node", "bits")
    rooted = codes.join(groups, "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its three-word SimHash fingerprint in hex and the
    smallest doc_id linked to it at two or fewer differing bits."""
    groups = near_copies(read_corpus(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                         "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row, the one with the smallest doc_id, left of each
    group of near copies. A row without a doc_id stays only if its whole group
    has none."""
    rows = with_row_key(docs)
    groups = near_copies(rows.select(F.col("row_key").alias("doc_id"), "text"), shingle_words,
                         max_bits).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key"))
    kept = (groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id")
            .agg(first.alias("first")).select("first.row_key"))
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)
