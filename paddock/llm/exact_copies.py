"""Exact duplicate removal by deterministic block naming.

Every text is cut into fixed-size blocks. The distinct blocks are sorted and
numbered, so a block has one integer name and a name stands for one block.
Adjacent names are then paired and the distinct pairs numbered in the same
way, round after round, until each document is left with a single name. Two
documents share it exactly when their texts are identical: names come from
comparing contents, so no hash collision can merge two texts.

Block contents cross the network once, grouped under a 64-bit fingerprint and
merged before the shuffle, so a block that millions of documents share costs
no more than any other. Contents travel a second time only for the few blocks
whose fingerprints collide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import land, read_corpus, with_row_key

BLOCK_BYTES = 4096

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '')
                          ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Number rows in sorted order within each partition; ids of different
    partitions never meet."""
    return distinct.sortWithinPartitions(*order).withColumn(
        "name", F.monotonically_increasing_id())


def name_blocks(blocks: DataFrame, mark: Column | None = None) -> DataFrame:
    """Replace the binary column ``block`` by its integer ``name``.

    ``mark`` is the fingerprint that blocks are grouped by (default: a 64-bit
    hash). Any function of the block gives right names; a poor one is slower.
    """
    marked = blocks.withColumn("mark", F.xxhash64("block") if mark is None else mark)
    groups = land(marked.groupBy("mark").agg(F.min("block").alias("low"),
                                             F.max("block").alias("high"))
                  .select("mark", (F.col("low") != F.col("high")).alias("shared")))
    single = groups.filter("not shared").select("mark")
    names = land(_numbered(single, ["mark"]))
    # The fingerprints that several different blocks share are few; their blocks are compared whole.
    shared = groups.filter("shared").select("mark")
    rest = [c for c in blocks.columns if c != "block"]
    named = marked.select(*rest, "mark").join(names, "mark").select(*rest, "name")
    if shared.isEmpty():
        return named
    clashing = marked.join(shared, "mark", "left_semi")
    own = land(_numbered(clashing.select("mark", "block").distinct(), ["mark", "block"])
               .withColumn("name", -1 - F.col("name")))
    return named.union(clashing.join(own, ["mark", "block"]).select(*rest, "name"))


def name_pairs(names: DataFrame) -> DataFrame:
    """Join neighbours (positions 2k and 2k+1) of each document under the
    integer name of their pair. A last name without a neighbour pairs with
    null, which no other name equals."""
    even = F.col("pos") % 2 == 0
    pairs = land(names.groupBy("doc_id", F.shiftright("pos", 1).alias("pos")).agg(
        F.max(F.when(even, F.col("name"))).alias("left"),
        F.max(F.when(~even, F.col("name"))).alias("right")))
    known = land(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]))
    same = (pairs["left"] == known["left"]) & pairs["right"].eqNullSafe(known["right"])
    return pairs.join(known, same).select("doc_id", "pos", "name")


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
               mark: Column | None = None) -> DataFrame:
    """One row (doc_id, rounds, name) per document; equal (rounds, name)
    means equal text. Null texts count as empty."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("data") - 1, F.lit(0)),
                        F.lit(block_bytes))
    cut = docs.select("doc_id", data.alias("data")).select("doc_id", F.posexplode(F.transform(
        starts, lambda at: F.substring("data", at + 1, F.lit(block_bytes)))).alias("pos", "block"))
    names = land(name_blocks(cut, mark))
    most = names.agg(F.max("pos")).first()[0] or 0
    done = None
    for step in range(math.ceil(math.log2(most + 1)) + 1):
        # Documents that are down to one name leave; the others go on.
        longer = names.filter("pos = 1").select("doc_id")
        one = names.join(longer, "doc_id", "left_anti").select(
            "doc_id", F.lit(step).alias("rounds"), "name")
        done = one if done is None else done.union(one)
        if (most >> step) == 0:
            break
        names = land(name_pairs(names.join(longer, "doc_id", "left_semi")))
    return done


def copy_groups(rows: DataFrame, block_bytes: int = BLOCK_BYTES,
                mark: Column | None = None) -> DataFrame:
    """``exact_copies`` of rows that have a ``row_key``, which is returned too."""
    names = text_names(rows.select(F.col("row_key").alias("doc_id"), "text"), block_bytes, mark)
    named = land(names.withColumnRenamed("doc_id", "row_key")
                 .join(rows.select("row_key", "doc_id"), "row_key"))
    groups = named.groupBy("rounds", "name").agg(
        F.max(F.struct("doc_id", "row_key")).alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, ["rounds", "name"]).select(
        "row_key", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("keep.row_key")).alias("kept"))


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                 mark: Column | None = None) -> DataFrame:
    """Group identical texts and keep the largest doc_id of each group.

    Returns one row per document: doc_id, keep_id, group_size, kept. Texts
    are compared without any change; a null text equals an empty one. Exactly
    one row of each group is kept, also where rows repeat a doc_id; one
    without a doc_id only if the whole group has none. Extra columns of
    ``docs`` are ignored, and an empty table gives no rows.
    """
    return copy_groups(with_row_key(docs.select("doc_id", "text")), block_bytes,
                       mark).drop("row_key")


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the
    SHA-256 digest of its text."""
    rows = with_row_key(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    digests = rows.select("row_key",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return copy_groups(rows).join(digests, "row_key").drop("row_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row repeats."""
    rows = with_row_key(docs)
    kept = copy_groups(rows).filter("kept").select("row_key")
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)
